"""Time entries and requests to close projects, handled together in the order they came in.

Each feed changes what the other meets: an entry is refused once its project is closed, and a closing
project pays a bonus for the entries accepted until then. No loop over the events is needed, because
a project closes only once: the moment of its closing follows from the requests alone. It tells
which entries came in time, and those are all the logs that the closing finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.plans import workforce as wf


def closing_moments(projects: DataFrame, requests: DataFrame) -> DataFrame:
    """The projects with closed_at: when the first request closes them, if one does.

    At equal times, entries come before requests; so an entry is late if submitted after closed_at.
    """
    first = requests.groupBy(F.col("project_id").alias("id")).agg(F.min("requested_at").alias("_first"))
    active = F.coalesce("is_active", F.lit(True))
    return projects.join(first, "id", "left").select(*projects.columns, F.when(active, F.col("_first")).alias("closed_at"))


def judge_entries(projects: DataFrame, entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Each entry accepted or refused by the state of its project at that moment."""
    return wf.validate_work_entries(entries, closing_moments(projects, requests))


def close_after_entries(projects: DataFrame, logs: DataFrame, judged: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Close projects on the logs booked before and the entries accepted until then.

    Returns what `close_projects` does. Requests for unknown projects change nothing and are not refused.
    """
    known = requests.join(projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
    return wf.close_projects(projects, logs.unionByName(wf.accepted_as_logs(judged)), known, as_of=None)


def ledger(judged: DataFrame, closed: DataFrame) -> DataFrame:
    """One row for each log that the entries and closings add."""
    columns = ["project_id", "employee_id", "work_date", "work_hours"]
    entries = judged.filter("status = 'accepted'").withColumnRenamed("hours", "work_hours")
    bonuses = closed.filter("kind = 'bonus'")
    return entries.select(F.lit("entry").alias("source"), F.col("entry_id").alias("source_id"), *columns).unionByName(
        bonuses.select(F.lit("bonus").alias("source"), F.col("request_id").alias("source_id"), *columns))
