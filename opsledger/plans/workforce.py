"""Staffing office: rate changes, indexing, project closing, time entries, payroll and the
rate history.

The office's stored procedures acted on one call at a time; here each is a set-based job
over a table of requests that returns the next snapshot of the tables it changes plus the
rows it writes. Work logs sharing an id are copies of one log and are read once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.keys import stable_uuid
from opsledger.functions.numeric import percent_factor
from opsledger.functions.timeutil import date_lit, next_month, utc_date, utc_midnight
from opsledger.operators import quality
from opsledger.operators.fold import ordered_rate_fold
from opsledger.operators.ranking import top_n_per_group
from opsledger.operators.rows import attach_scalars, computed_once

RATE_FLOOR = 500
BONUS_CAP_HOURS = 16
OVERTIME_THRESHOLD = 160
OVERTIME_FACTOR = Decimal("1.25")
BONUS_SHARE = Decimal("0.75")
HISTORY_START = dt.date(2020, 12, 26)
MSG_PROJECT_CLOSED = "Project closed"
MSG_HOURS = "Hours out of bounds"
MSG_NOT_FOUND = "Project not found"

_CHANGE_SCHEMA = "array<struct<employee_id:string,rate_change:string>>"


def distinct_logs(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Work logs with copies collapsed, keeping `columns` (default: all) besides the id.

    Rows sharing an id are equal copies, so a distinct over the id and the wanted columns
    is the same as keeping one row per id; it plans as a hash aggregate and shuffles only
    the columns the job reads.
    """
    cols = logs.columns if columns is None else ["id"] + [c for c in columns if c != "id"]
    return logs.select(*cols).distinct()


# Rate changes ----------------------------------------------------------------------------


def parse_rate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, quarantine): one row per change of every payload that is a JSON array of
    objects; payloads that are not valid JSON arrays go to quarantine whole."""
    # In brackets, text after the array or a cut-off one makes the whole malformed.
    whole = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), f"array<{_CHANGE_SCHEMA}>",
                        {"allowSingleQuotes": "false"})
    items = F.when(F.json_array_length("payload").isNotNull() & (F.size("_whole") == 1), F.get("_whole", F.lit(0)))
    parsed = requests.select("request_id", "requested_at", "payload", computed_once(whole).alias("_whole")) \
        .select("request_id", "requested_at", "payload", computed_once(items).alias("_items"))
    quarantine = parsed.filter(F.col("_items").isNull()).select(
        "request_id", "requested_at", "payload", F.lit("invalid payload").alias("reason"))
    changes = parsed.filter(F.col("_items").isNotNull()).select(
        "request_id", "requested_at", F.posexplode("_items").alias("position", "_c"))
    changes = changes.select(
        "request_id", "requested_at", F.col("position").cast("int"),
        F.col("_c.employee_id").alias("employee_id"),
        F.col("_c.rate_change").cast("decimal(12,4)").alias("rate_change"))
    return changes, quarantine


CHANGE_ORDER = ["requested_at", "request_id", "position"]


def fold_rate_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change that names an existing employee, with the rate right after it.

    Ids compare as UUIDs (case ignored). Columns: request_id, position, employee_id (the
    staff id), rate, from_date (UTC date of the request), requested_at.
    """
    staff = employees.select(F.lower("id").alias("_key"), F.col("id").alias("staff_id"),
                             F.col("rate").alias("start_rate"))
    applied = changes.withColumn("_key", F.lower("employee_id")).join(staff, "_key")
    folded = ordered_rate_fold(applied, "_key", CHANGE_ORDER, "start_rate", "rate_change", "rate", RATE_FLOOR)
    return folded.select("request_id", "position", F.col("staff_id").alias("employee_id"), "rate",
                         utc_date("requested_at").alias("from_date"), "requested_at", "rate_change", "rate_before")


def apply_written_rates(employees: DataFrame, written: DataFrame) -> DataFrame:
    """The staff table after the writes: each employee's rate from its last written row."""
    last = written.groupBy(F.col("employee_id").alias("id")).agg(
        F.max_by("rate", F.struct(*CHANGE_ORDER)).alias("_last"), F.lit(True).alias("_changed"))
    joined = employees.join(last, "id", "left")
    return joined.select("id", "name",
                         F.when(F.col("_changed"), F.col("_last")).otherwise(F.col("rate")).cast("int")
                         .alias("rate"), "hired_on")


def apply_rate_changes(employees: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staff snapshot, written rows) after applying all changes in order."""
    written = fold_rate_changes(employees, changes)
    return apply_written_rates(employees, written), written


def index_rates(staff: DataFrame, percent: int = 10) -> DataFrame:
    """Raise every rate by `percent`, by percent + 2 for rates strictly below the mean.

    The comparison with the mean is exact: rate * count < sum.
    """
    stats = staff.agg(F.sum(F.col("rate").cast("decimal(38,0)")).alias("_total"),
                      F.count("rate").alias("_n"))
    joined = attach_scalars(staff, stats)
    below = F.col("rate").cast("decimal(38,0)") * F.col("_n") < F.col("_total")
    raised = F.when(below, F.col("rate") * percent_factor(percent + 2)) \
        .otherwise(F.col("rate") * percent_factor(percent))
    return joined.select("id", "name", F.round(raised, 0).cast("int").alias("rate"), "hired_on")


def history_backfill(employees: DataFrame, from_date: dt.date = HISTORY_START) -> DataFrame:
    return employees.select(F.col("id").alias("employee_id"), "rate",
                            F.lit(from_date).alias("from_date"))


def history_rows(written: DataFrame, changed_only: bool = False) -> DataFrame:
    """Rate history rows recorded for written staff rows: one per write, as the original
    trigger fired on every update; `changed_only=True` keeps only writes that changed the rate."""
    if changed_only:
        written = written.filter(~F.col("rate").eqNullSafe(F.col("rate_before")))
    return written.select("request_id", "position", "employee_id", "rate", "from_date")


# Projects ---------------------------------------------------------------------------------


def project_log_stats(logs: DataFrame) -> DataFrame:
    """Per project: hours logged (NULLs skipped) and distinct workers."""
    return _log_stats(distinct_logs(logs, ["project_id", "employee_id", "work_hours"]))


def _log_stats(unique_logs: DataFrame) -> DataFrame:
    return unique_logs.groupBy("project_id").agg(
        F.sum("work_hours").alias("logged_hours"),
        F.count_distinct("employee_id").alias("workers"))


def _bonus(estimate: Column, logged: Column, workers: Column) -> Column:
    """floor(0.75 * (estimate - logged) / workers) capped at 16 hours; NULL when not positive.

    `least` would skip a NULL and return the cap, so the cap applies only to positive values.
    """
    raw = F.floor(F.lit(BONUS_SHARE) * (estimate - logged) / F.nullif(workers, F.lit(0)))
    return F.when(raw > 0, F.least(raw, F.lit(BONUS_CAP_HOURS))).cast("int")


def project_bonus_preview(projects: DataFrame, logs: DataFrame) -> DataFrame:
    stats = project_log_stats(logs)
    joined = projects.select(F.col("id").alias("project_id"), "estimated_time").join(stats, "project_id", "left")
    bonus = _bonus(F.col("estimated_time"), F.col("logged_hours"), F.col("workers"))
    return joined.select("project_id", F.col("logged_hours").cast("bigint"),
                         F.coalesce("workers", F.lit(0)).cast("bigint").alias("workers"),
                         bonus.alias("bonus"))


CLOSE_COLUMNS = ["kind", "request_id", "project_id", "employee_id", "work_date", "work_hours", "message"]


def close_projects(projects: DataFrame, logs: DataFrame, requests: DataFrame,
                   as_of: dt.date | None = dt.date(2024, 7, 1), per_worker: bool = False,
                   reject_unknown: bool = False) -> dict[str, DataFrame]:
    """Close requested projects in request order.

    The first request of a project that is not inactive closes it (unknown projects and
    NULL status count as active); every other request is rejected as "Project closed".
    A closed project books floor(0.75 * (estimate - logged) / workers) hours, capped at 16,
    once per log of the project when positive, on `as_of` or, without it, on the UTC day of the
    request. Returns the outcome rows, the projects snapshot, the bonus work-log rows and the rejects.

    Options give the evident intent where the original procedure differs from it:
    `per_worker=True` books one bonus row per distinct worker instead of one per log, and
    `reject_unknown=True` rejects requests for projects that do not exist ("Project not found").
    """
    reqs = requests.distinct()
    first = reqs.groupBy("project_id").agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("_first"))
    status = projects.select(F.col("id").alias("project_id"), "is_active", "estimated_time")
    judged = reqs.join(first, "project_id").join(status, "project_id", "left")
    known = F.lit(True)
    if reject_unknown:
        judged = judged.join(projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_known")),
                             "project_id", "left")
        known = F.col("_known").isNotNull()
    closes = (F.col("request_id") == F.col("_first")) & F.coalesce(F.col("is_active"), F.lit(True)) & known
    closing = judged.filter(closes)
    rejects = judged.filter(~closes).select(
        F.lit("reject").alias("kind"), "request_id", "project_id",
        F.lit(None).cast("string").alias("employee_id"), F.lit(None).cast("date").alias("work_date"),
        F.lit(None).cast("int").alias("work_hours"),
        F.when(known, F.lit(MSG_PROJECT_CLOSED)).otherwise(F.lit(MSG_NOT_FOUND)).alias("message"))

    requested = logs.join(reqs.select("project_id").distinct(), "project_id", "left_semi")
    unique_logs = distinct_logs(requested, ["project_id", "employee_id", "work_hours"])
    stats = _log_stats(unique_logs)
    bonus = _bonus(F.col("estimated_time"), F.col("logged_hours"), F.col("workers"))
    payable = closing.join(stats, "project_id").select(
        "project_id", "request_id", (F.lit(as_of) if as_of else utc_date("requested_at")).alias("work_date"),
        bonus.alias("_hours")) \
        .filter(F.col("_hours").isNotNull())
    per_log = unique_logs.select(F.col("id").alias("_log_id"), "project_id", "employee_id")
    if per_worker:
        per_log = per_log.groupBy("project_id", "employee_id").agg(F.min("_log_id").alias("_log_id"))
    per_log = per_log.join(payable, "project_id")
    bonus_rows = per_log.select(
        F.lit("bonus").alias("kind"), "request_id", "project_id", "employee_id",
        "work_date", F.col("_hours").alias("work_hours"),
        F.lit(None).cast("string").alias("message"), "_log_id")
    detail = bonus_rows.unionByName(rejects.withColumn("_log_id", F.lit(None).cast("string")))

    closed_ids = closing.select(F.col("project_id").alias("id"), F.lit(True).alias("_closed"))
    snapshot = projects.join(closed_ids, "id", "left").select(
        "id", "name",
        F.when(F.col("_closed"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "estimated_time")
    return {"detail": detail, "outcome": close_outcome(detail), "projects": snapshot,
            "bonus_logs": bonus_logs(detail), "rejects": close_rejects(detail)}


def close_outcome(detail: DataFrame) -> DataFrame:
    """The outcome rows of a closing run (bonus and reject rows)."""
    return detail.select(*CLOSE_COLUMNS)


def bonus_logs(detail: DataFrame) -> DataFrame:
    """Bonus rows as work-log rows. A project closes once, so ids derive from the source log
    alone: whichever request closes it, a log has one bonus."""
    return detail.filter(F.col("kind") == "bonus").select(
        stable_uuid(F.lit("bonus"), "_log_id").alias("id"), "employee_id", "project_id", "work_date",
        "work_hours", F.lit(False).alias("required_review"), F.lit(False).alias("is_paid"),
        utc_midnight("work_date").alias("logged_at"))


def close_rejects(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("kind") == "reject").select("request_id", "project_id", "message")


# Time entries -------------------------------------------------------------------------------


def validate_work_entries(entries: DataFrame, projects: DataFrame, reject_unknown: bool = False) -> DataFrame:
    """Judge each entry: rejected with a reason, or accepted with a review flag.

    Rules in order: the project is inactive ("Project closed"; unknown projects and NULL
    status pass); hours below 1 or above 24 ("Hours out of bounds"; NULL passes). Accepted
    entries need review when hours > 16 or the work date is after the submission day or more
    than 7 days before it. Columns: the entry's own plus status, message, required_review.
    If `projects` has a column closed_at, a project is inactive for entries submitted after it as well.
    `reject_unknown=True` also rejects entries for projects that do not exist.
    """
    unique = entries.distinct()
    closed_at = F.col("closed_at") if "closed_at" in projects.columns else F.lit(None).cast("timestamp")
    status = projects.select(F.col("id").alias("project_id"), "is_active", F.lit(True).alias("_known"),
                             closed_at.alias("_closed_at"))
    joined = unique.join(status, "project_id", "left")
    today = utc_date("submitted_at")
    closed = (F.coalesce(F.col("is_active") == F.lit(False), F.lit(False))
              | F.coalesce(F.col("submitted_at") > F.col("_closed_at"), F.lit(False)))
    bad_hours = F.coalesce((F.col("hours") < 1) | (F.col("hours") > 24), F.lit(False))
    review = (F.coalesce(F.col("hours") > 16, F.lit(False))
              | F.coalesce(F.col("work_date") > today, F.lit(False))
              | F.coalesce(F.col("work_date") < F.date_sub(today, 7), F.lit(False)))
    message = F.when(closed, MSG_PROJECT_CLOSED)
    if reject_unknown:
        message = message.when(F.col("_known").isNull(), MSG_NOT_FOUND)
    message = message.when(bad_hours, MSG_HOURS)
    return joined.select(
        *unique.columns, F.when(message.isNull(), "accepted").otherwise("rejected").alias("status"),
        message.alias("message"), F.when(message.isNull(), review).alias("required_review"))


VALIDATION_COLUMNS = ["entry_id", "status", "message", "required_review"]


def accepted_as_logs(judged: DataFrame) -> DataFrame:
    """Accepted entries as unpaid work-log rows (ids derived from the entry id)."""
    return judged.filter(F.col("status") == "accepted").select(
        stable_uuid("entry_id").alias("id"), "employee_id", "project_id", "work_date",
        F.col("hours").alias("work_hours"), "required_review", F.lit(False).alias("is_paid"),
        F.col("submitted_at").alias("logged_at"))


# Reports -------------------------------------------------------------------------------------


def best_project_workers(logs: DataFrame, employees: DataFrame, n: int = 3, by_id: bool = False) -> DataFrame:
    """Per project, the n staff names with the most hours (then most logs).

    Namesakes merge, as the original function grouped by name; `by_id=True` ranks
    employees instead (the result then also carries employee_id).
    """
    named = distinct_logs(logs, ["project_id", "employee_id", "work_hours"]).join(
        employees.select(F.col("id").alias("employee_id"), "name"), "employee_id")
    group = ["project_id", "employee_id", "name"] if by_id else ["project_id", "name"]
    totals = named.groupBy(*group).agg(
        F.sum("work_hours").alias("total_hours"), F.count(F.lit(1)).alias("_logs"))
    top = top_n_per_group(totals, ["project_id"],
                          [F.desc_nulls_first("total_hours"), F.desc("_logs"), F.asc("name")], n)
    keep = ["project_id", "employee_id", "name"] if by_id else ["project_id", "name"]
    return top.select(*keep, F.col("total_hours").cast("bigint"))


def monthly_payroll(logs: DataFrame, employees: DataFrame, begin: dt.date = dt.date(2024, 4, 1),
                    end: dt.date = dt.date(2024, 4, 30), merge_review: bool = False) -> DataFrame:
    """Pay for unpaid hours in [begin, end] at the current rate, hours above 160 at 1.25.

    One row per (employee, review flag): flagged hours have their own threshold. The filter
    runs before copies are collapsed (copies are equal, so they pass or fail together).
    `merge_review=True` pays each employee's hours together, with one 160-hour threshold,
    and flags the row when any of its hours need review.
    """
    in_range = logs.filter(F.col("work_date").between(date_lit(begin), date_lit(end))
                           & (F.col("is_paid") == F.lit(False)))
    unique = distinct_logs(in_range, ["employee_id", "required_review", "work_hours"])
    if merge_review:
        hours = unique.groupBy("employee_id").agg(
            F.sum("work_hours").alias("worked_hours"),
            F.coalesce(F.bool_or("required_review"), F.lit(False)).alias("required_review"))
    else:
        hours = unique.groupBy("employee_id", "required_review").agg(F.sum("work_hours").alias("worked_hours"))
    rates = employees.select(F.col("id").alias("employee_id"), "rate")
    paid = hours.join(rates, "employee_id")
    worked = F.col("worked_hours").cast("decimal(20,0)")
    extra = F.when(worked > OVERTIME_THRESHOLD, worked - OVERTIME_THRESHOLD).otherwise(F.lit(0))
    salary = F.col("rate").cast("decimal(12,0)") * ((worked - extra) + F.lit(OVERTIME_FACTOR) * extra)
    return paid.select(F.col("employee_id").alias("id"), "required_review",
                       F.col("worked_hours").cast("bigint"), salary.cast("decimal(38,2)").alias("salary"))


def work_log_audit(logs: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Each log with the first rule it breaks (NULL when clean)."""
    known_emp = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_emp"))
    known_prj = projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_prj"))
    joined = distinct_logs(logs).join(known_emp, "employee_id", "left").join(known_prj, "project_id", "left")
    reason = quality.first_failed_rule([
        ("unknown employee", F.col("_emp").isNull()),
        ("unknown project", F.col("_prj").isNull()),
        ("hours missing", F.col("work_hours").isNull()),
        ("hours out of bounds", (F.col("work_hours") < 1) | (F.col("work_hours") > 24)),
    ])
    return joined.select(*logs.columns, reason.alias("reason"))


def approx_project_workers(logs: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct employees per project (theta sketches, exact for small counts; copies do not matter)."""
    return logs.groupBy("project_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("employee_id", lg_k)).cast("bigint").alias("workers"))


# Rates over time --------------------------------------------------------------------------


def staff_rate_history(employees: DataFrame, changes: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """History rows of the whole staff: the rate each employee joined with, and every change since.

    Employees join on the day they were hired, or on `start` if that is later; changes requested before
    are not for them. The first row has no request_id, position and requested_at.
    """
    joined = employees.select("id", F.greatest("hired_on", F.lit(start)).alias("from_date"), "rate")
    since = joined.select(F.lower("id").alias("_key"), F.col("from_date").alias("_since"))
    known = (F.lower(changes["employee_id"]) == since["_key"]) & (utc_date(changes["requested_at"]) >= since["_since"])
    written = fold_rate_changes(employees, changes.join(since, known, "left_semi"))
    return joined.select(F.col("id").alias("employee_id"), "from_date", "rate").unionByName(
        written.select("employee_id", "from_date", "rate", *CHANGE_ORDER), allowMissingColumns=True)


def rate_periods(history: DataFrame) -> DataFrame:
    """Periods without gaps in which each rate was in force; the last change of a day counts."""
    # A struct of missing values sorts before all others, so a change on the first day wins over the first row.
    daily = history.groupBy("employee_id", F.col("from_date").alias("valid_from")).agg(
        F.max_by("rate", F.struct(*CHANGE_ORDER)).alias("rate"))
    following = F.lead("valid_from").over(Window.partitionBy("employee_id").orderBy("valid_from"))
    return daily.select("employee_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "rate")


def project_labour_cost(logs: DataFrame, periods: DataFrame) -> DataFrame:
    """Hours and cost per project and month, each day at the rate its employee had then.

    Hours are summed per project, employee and day before they meet the rates.
    """
    days = distinct_logs(logs, ["project_id", "employee_id", "work_date", "work_hours"]).groupBy(
        "project_id", F.lower("employee_id").alias("_key"), "work_date").agg(F.sum("work_hours").alias("hours"))
    rates = periods.select(F.lower("employee_id").alias("_rated"), "valid_from", "valid_to", "rate")
    in_force = (F.col("_key") == F.col("_rated")) & (F.col("work_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("work_date") <= F.col("valid_to")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return days.join(rates, in_force, "left").groupBy("project_id", F.trunc("work_date", "MM").alias("month")).agg(
        total(F.col("hours")).alias("hours"), total(F.col("hours") * F.col("rate")).alias("cost"),
        total(F.when(F.col("rate").isNull(), F.col("hours"))).alias("uncosted_hours"))


def monthly_pay_runs(logs: DataFrame, employees: DataFrame, periods: DataFrame) -> DataFrame:
    """What each monthly pay run pays for every past month, hours booked late included.

    A log is first paid by the run after both its month and its booking. Each run pays the worth
    of the hours known by then less what the runs before it paid.
    """
    group = ["employee_id", "work_month", "required_review"]
    known = distinct_logs(logs, ["employee_id", "work_date", "work_hours", "required_review", "logged_at"]).select(
        "employee_id", F.trunc("work_date", "MM").alias("work_month"), "required_review", "work_hours",
        F.greatest(next_month(utc_date("logged_at")), next_month(F.col("work_date"))).alias("run_date"))
    new = known.groupBy("run_date", *group).agg(F.sum("work_hours").alias("hours")).filter("hours <> 0").join(
        employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi")
    so_far = Window.partitionBy(*group).orderBy("run_date")
    new = new.withColumn("_after", F.sum("hours").over(so_far))
    worth = lambda hours: hours + (OVERTIME_FACTOR - 1) * F.greatest(hours - OVERTIME_THRESHOLD, F.lit(0))
    owed = (worth(F.col("_after")) - worth(F.col("_after") - F.col("hours"))).cast("decimal(22,2)")
    rates = periods.select(F.col("employee_id").alias("_rated"), "valid_from", "valid_to", "rate")
    month_end = F.last_day("work_month")
    in_force = (F.col("employee_id") == F.col("_rated")) & (month_end >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (month_end <= F.col("valid_to")))
    return new.join(rates, in_force, "left").select(
        "run_date", *group, "hours", (owed * F.col("rate").cast("decimal(10,0)")).cast("decimal(38,2)").alias("pay"))


def project_estimate_overruns(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """For each project its logged hours, and the first day on which they exceeded the estimate.

    Hours are summed per day first, so the running sum sees one row per project and day.
    """
    days = distinct_logs(logs, ["project_id", "work_date", "work_hours"]).groupBy("project_id", "work_date").agg(
        F.sum("work_hours").alias("hours"))
    running = days.withColumn("_so_far", F.sum("hours").over(Window.partitionBy("project_id").orderBy("work_date")))
    joined = projects.select(F.col("id").alias("project_id"), "estimated_time").join(running, "project_id", "left")
    return joined.groupBy("project_id", "estimated_time").agg(
        F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint").alias("logged_hours"),
        F.min(F.when(F.col("_so_far") > F.col("estimated_time"), F.col("work_date"))).alias("overrun_on"))
