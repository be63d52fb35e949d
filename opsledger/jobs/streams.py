"""Stream jobs over the input folder: each reads its feed as a stream, processes everything
available, and returns the job's output table. Outputs and checkpoints live in a store
under the shared work folder, so a restarted job resumes where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans import cafes
from opsledger.sources.store import TableStore
from opsledger.sources.tables import SCHEMAS, Inputs, table_path
from opsledger.streaming import jobs as sj
from opsledger.streaming.feeds import read_feed, run_available


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore.new_run(spark, job)


def _feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_feed(spark, table_path(root, table), SCHEMAS[table])


def post_feed_dedup_stream(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = _store(spark, "post_feed_dedup_stream", store)
    run_available(sj.post_writer(_feed(spark, root, "posts"), store))
    return sj.post_dedup_result(store)


def post_daily_count_stream(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = _store(spark, "post_daily_count_stream", store)
    run_available(sj.post_writer(_feed(spark, root, "posts"), store))
    return sj.daily_post_count_result(store)


def work_entry_stream_validation(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = _store(spark, "work_entry_stream_validation", store)
    run_available(sj.entry_validation_writer(_feed(spark, root, "work_entries"), Inputs(spark, root).projects, store))
    return sj.entry_validation_result(store)


def cafe_report_stream_upsert(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    inp = Inputs(spark, root)
    store = _store(spark, "cafe_report_stream_upsert", store)
    venues = store.write(cafes.venue_dimension(inp.cafe_reports, inp.cafe_menus), "venues")
    run_available(sj.sales_upsert_writer(_feed(spark, root, "cafe_reports"), store))
    return sj.sales_upsert_result(store, venues)


def rate_history_stream(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = _store(spark, "rate_history_stream", store)
    run_available(sj.rate_history_writer(_feed(spark, root, "rate_requests"), Inputs(spark, root).employees, store))
    return sj.rate_history_result(store)


def close_request_stream(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    inp = Inputs(spark, root)
    store = _store(spark, "close_request_stream", store)
    run_available(sj.close_request_writer(_feed(spark, root, "close_requests"), inp.projects, inp.work_logs, store))
    return sj.close_request_result(store)
