"""Event-feed, exercise and audit jobs. Each takes the session and the input folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans import audit, timeline
from opsledger.sources.store import TableStore
from opsledger.sources.tables import Inputs

DIVIDEND_AS_OF = dt.datetime(2024, 7, 1)


def nearest_dividend(spark: SparkSession, root: str, as_of: dt.datetime = DIVIDEND_AS_OF) -> DataFrame:
    return timeline.nearest_event(Inputs(spark, root).dividends, "client_id", "dividend_time", as_of)


def dividend_ledger(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every dividend payment with the total paid so far to its client and to all clients."""
    return timeline.dividend_ledger(Inputs(spark, root).dividends, store or TableStore.new_run(spark, "dividend_ledger"))


def daily_post_running_count(spark: SparkSession, root: str) -> DataFrame:
    return timeline.daily_running_count(Inputs(spark, root).posts)


def letter_checksum(spark: SparkSession, root: str) -> DataFrame:
    return timeline.letter_checksum(Inputs(spark, root).documents)


def max_pronic_below(spark: SparkSession, root: str) -> DataFrame:
    return timeline.project_max_pronic(Inputs(spark, root).projects)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return audit.constraint_audit(inp.car_sales_raw, inp.cafe_reports, inp.cafe_menus, inp.work_logs,
                                  inp.work_entries, inp.employees, inp.projects)


def raw_column_completeness(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return audit.raw_column_completeness({
        "car_sales_raw": inp.car_sales_raw, "cafe_reports": inp.cafe_reports,
        "work_logs": inp.work_logs, "work_entries": inp.work_entries})
