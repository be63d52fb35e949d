"""Staffing office jobs. Each takes the session and the folder holding the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.keys import stable_uuid
from opsledger.plans import project_ledger, rate_history
from opsledger.plans import workforce as wf
from opsledger.sources.store import TableStore
from opsledger.sources.tables import Inputs

AS_OF = dt.date(2024, 7, 1)
PAYROLL_BEGIN = dt.date(2024, 4, 1)
PAYROLL_END = dt.date(2024, 4, 30)


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore.new_run(spark, job)


def _changes(inp: Inputs) -> DataFrame:
    return wf.parse_rate_requests(inp.rate_requests)[0]


def rate_change_parse(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One row per change; payloads that are not JSON arrays go to quarantine."""
    changes, quarantine = wf.parse_rate_requests(Inputs(spark, root).rate_requests)
    _store(spark, "rate_change_parse", store).write(quarantine, "rate_request_quarantine")
    return changes


def apply_rate_changes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the new staff snapshot and the rows written for the history."""
    inp = Inputs(spark, root)
    store = _store(spark, "apply_rate_changes", store)
    staff, written = wf.apply_rate_changes(inp.employees, _changes(inp))
    written = store.write(written, "staff_writes")
    return store.write(wf.apply_written_rates(inp.employees, written), "employees")


def index_rates(spark: SparkSession, root: str, store: TableStore | None = None,
                percent: int = 10) -> DataFrame:
    inp = Inputs(spark, root)
    store = _store(spark, "index_rates", store)
    staff = store.write(wf.index_rates(inp.employees, percent), "employees")
    store.write(staff.select(F.col("id").alias("employee_id"), "rate", F.lit(AS_OF).alias("from_date")),
                "staff_writes")
    return staff


def rate_history_backfill(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Record every employee's opening rate."""
    store = _store(spark, "rate_history_backfill", store)
    rate_history.record(store, wf.history_backfill(Inputs(spark, root).employees), "backfill")
    return rate_history.recorded(store, "backfill").select("employee_id", "rate", "from_date")


def rate_history_capture(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Record every change of a rate."""
    inp = Inputs(spark, root)
    store = _store(spark, "rate_history_capture", store)
    rate_history.record(store, wf.fold_rate_changes(inp.employees, _changes(inp)), "change")
    return wf.history_rows(rate_history.recorded(store, "change"))


def staff_rate_periods(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Record opening rates, those of new staff included, and changes; return the periods of each rate."""
    inp = Inputs(spark, root)
    store = _store(spark, "staff_rate_periods", store)
    history = store.write(wf.staff_rate_history(inp.employees, _changes(inp)), "staff_rate_history")
    source = F.when(F.col("request_id").isNull(), "hired").otherwise("change since hired")
    rate_history.record(store, history.withColumn("source", source))
    return wf.rate_periods(history)


def project_labour_cost(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return wf.project_labour_cost(inp.work_logs, wf.rate_periods(wf.staff_rate_history(inp.employees, _changes(inp))))


def rate_history_rebuild(spark: SparkSession, root: str, store: TableStore | None = None,
                         percent: int = 10, as_of: dt.date = AS_OF) -> DataFrame:
    """Record opening rates, every change, and the rates after one indexing run; write the staff snapshot."""
    inp = Inputs(spark, root)
    store = _store(spark, "rate_history_rebuild", store)
    staff, written = wf.apply_rate_changes(inp.employees, _changes(inp))
    indexed = store.write(wf.index_rates(staff, percent), "employees").select(
        F.col("id").alias("employee_id"), "rate", F.lit(as_of).alias("from_date"), F.lit("index").alias("source"))
    opening = wf.history_backfill(inp.employees).withColumn("source", F.lit("backfill"))
    rate_history.record(store, written.withColumn("source", F.lit("change")).unionByName(
        opening.unionByName(indexed), allowMissingColumns=True))
    return rate_history.recorded(store, "backfill", "change", "index").filter(
        (F.col("source") != "index") | (F.col("from_date") == F.lit(as_of))).select("employee_id", "rate", "from_date", "source")


def close_projects(spark: SparkSession, root: str, store: TableStore | None = None,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Write the projects snapshot, append bonus logs (once per request and log), write rejects."""
    inp = Inputs(spark, root)
    store = _store(spark, "close_projects", store)
    result = wf.close_projects(inp.projects, inp.work_logs, inp.close_requests, as_of)
    detail = store.write(result["detail"], "close_outcome")
    store.write(result["projects"], "projects")
    store.append_new(wf.bonus_logs(detail), "work_log_additions", ["id"])
    store.write(wf.close_rejects(detail), "close_rejects")
    return wf.close_outcome(detail)


def validate_work_entries(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append accepted entries to the work logs as unpaid and write the rejected ones."""
    inp = Inputs(spark, root)
    store = _store(spark, "validate_work_entries", store)
    judged = store.write(wf.validate_work_entries(inp.work_entries, inp.projects), "entry_results")
    store.append_new(wf.accepted_as_logs(judged), "work_log_additions", ["id"])
    store.write(judged.filter(F.col("status") == "rejected"), "rejected_entries")
    return judged.select(*wf.VALIDATION_COLUMNS)


def project_time_ledger(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Handle time entries and close requests in the order they came in; return the logs this adds.

    Writes the projects snapshot, the refused entries and requests, and appends the new logs to the
    work logs, each once however often the job runs.
    """
    inp = Inputs(spark, root)
    store = _store(spark, "project_time_ledger", store)
    judged = store.write(project_ledger.judge_entries(inp.projects, inp.work_entries, inp.close_requests), "entry_results")
    result = project_ledger.close_after_entries(inp.projects, inp.work_logs, judged, inp.close_requests)
    closed = store.write(result["detail"], "close_outcome")
    store.write(result["projects"], "projects")
    store.append_new(wf.accepted_as_logs(judged).unionByName(wf.bonus_logs(closed)), "work_log_additions", ["id"])
    refused = judged.filter("status = 'rejected'").select(
        F.lit("entry").alias("source"), F.col("entry_id").alias("source_id"), "project_id", "message")
    store.write(refused.unionByName(wf.close_rejects(closed).select(
        F.lit("close request").alias("source"), F.col("request_id").alias("source_id"), "project_id", "message")), "refusals")
    return project_ledger.ledger(judged, closed)


def best_project_workers(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return wf.best_project_workers(inp.work_logs, inp.employees)


def monthly_payroll(spark: SparkSession, root: str, begin: dt.date = PAYROLL_BEGIN,
                    end: dt.date = PAYROLL_END) -> DataFrame:
    inp = Inputs(spark, root)
    return wf.monthly_payroll(inp.work_logs, inp.employees, begin, end)


def payroll_with_new_entries(spark: SparkSession, root: str, store: TableStore | None = None,
                             begin: dt.date = PAYROLL_BEGIN, end: dt.date = PAYROLL_END) -> DataFrame:
    """Append the accepted new entries to the logs, then run the month payroll on them."""
    inp = Inputs(spark, root)
    store = _store(spark, "payroll_with_new_entries", store)
    judged = store.write(wf.validate_work_entries(inp.work_entries, inp.projects), "entry_results")
    store.append_new(wf.accepted_as_logs(judged), "work_log_additions", ["id"])
    store.write(judged.filter(F.col("status") == "rejected"), "rejected_entries")
    logs = inp.work_logs.unionByName(store.read("work_log_additions"))
    return wf.monthly_payroll(logs, inp.employees, begin, end)


def work_log_audit(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write clean and quarantined logs; return each log id with its reason."""
    inp = Inputs(spark, root)
    store = _store(spark, "work_log_audit", store)
    audited = wf.work_log_audit(inp.work_logs, inp.employees, inp.projects).persist()
    try:
        clean = store.write(audited.filter(F.col("reason").isNull()).drop("reason"), "clean_logs")
        quarantined = store.write(audited.filter(F.col("reason").isNotNull()), "quarantined_logs")
    finally:
        audited.unpersist()
    return clean.select("id", F.lit(None).cast("string").alias("reason")).unionByName(
        quarantined.select("id", "reason"))


def project_bonus_preview(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return wf.project_bonus_preview(inp.projects, inp.work_logs)


def approx_project_workers(spark: SparkSession, root: str) -> DataFrame:
    return wf.approx_project_workers(Inputs(spark, root).work_logs)


def monthly_pay_runs(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """What each monthly pay run pays; payments are appended once, however often the job runs."""
    inp = Inputs(spark, root)
    store = _store(spark, "monthly_pay_runs", store)
    periods = wf.rate_periods(wf.staff_rate_history(inp.employees, _changes(inp)))
    runs = wf.monthly_pay_runs(inp.work_logs, inp.employees, periods)
    payment = stable_uuid("run_date", "employee_id", "work_month", "required_review").alias("payment_id")
    store.append_new(runs.select(payment, "*"), "payments", ["payment_id"])
    return store.read("payments").drop("payment_id")


def project_estimate_overruns(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return wf.project_estimate_overruns(inp.projects, inp.work_logs)
