"""Stream versions of the feed jobs.

Each `*_writer` function takes a streaming DataFrame of the feed, the static tables the job
joins with, and the `TableStore` that holds its outputs and checkpoints; it returns a
`DataStreamWriter` the caller starts with the trigger it wants. Each `*_result` function
reads the current state of the job's output tables.

Four patterns keep the outputs exact under restarts and late arrivals:

* Streaming state: time entries are deduplicated by id in the state store.
* Change logs: every micro-batch writes its rows to its own `batch=N` folder (a replay
  rewrites that folder only).
* Stored results: daily counts, sales and the rate history are updated in the parts that a batch
  touches, so its cost follows what it brings.
* Recompute by key: close requests must be applied in request order even when a batch arrives
  late, so each batch re-derives the rows of the projects it touches from all their requests,
  and the newest batch wins for those projects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from opsledger.functions.timeutil import utc_date
from opsledger.plans import cafes, rate_history
from opsledger.plans import workforce as wf
from opsledger.plans.timeline import running_total
from opsledger.sources.keyed import KeyedTable
from opsledger.sources.store import TableStore


# Request logs are hash-partitioned into this many buckets by the key they update, so a
# micro-batch re-reads only the buckets of the keys it touches.
LOG_BUCKETS = 64


def _checkpoint(store: TableStore, name: str) -> str:
    return store.path(f"_checkpoints/{name}")


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LOG_BUCKETS)).cast("int")


def _touched_log(store: TableStore, table: str, fresh: DataFrame) -> DataFrame:
    """The request log restricted to the buckets `fresh` writes to (partition pruning)."""
    buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    if not buckets:  # the table may have no rows, and so no files, yet
        return fresh.drop("bucket")
    return store.read_batches(table).filter(F.col("bucket").isin(buckets)).drop("batch", "bucket")


def _latest_batch_per_group(store: TableStore, table: str, group: list[str]) -> DataFrame:
    """All rows of the newest batch that wrote each group.

    The newest batch per group is a map-side combined max (one row per group), joined
    back on (group, batch); a group with very many rows never gathers in one task.
    """
    log = store.read_batches(table)
    newest = log.groupBy(*group).agg(F.max("batch").alias("batch"))
    return log.join(newest, group + ["batch"], "left_semi").drop("batch")


# Posts ------------------------------------------------------------------------------------


def _posts(store: TableStore) -> DataFrame:
    schema = "post_id long, created_at timestamp, author_id long, received_at timestamp, day string, batch int"
    return store.read_batches("posts", schema)


def _daily_counts(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "daily_counts", "dt date, cnt long, batch long", F.date_format("dt", "yyyy-MM"))


def post_writer(posts: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each new post to the posts table and add it to its day's count.

    Copies of a post share its day, however late they arrive, so a batch reads only the stored posts of its own days.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_date("created_at").cast("string"), F.lit("none"))
        new = batch.dropDuplicates(["post_id"]).withColumn("day", day).persist()
        if store.exists("posts"):
            days = [r.day for r in new.select("day").distinct().collect()]
            earlier = _posts(store).filter(F.col("day").isin(days) & (F.col("batch") < batch_id))
            fresh = new.join(earlier.select("post_id"), "post_id", "left_anti")
        else:
            fresh = new
        store.append_batch(fresh, "posts", batch_id, partition_by=["day"])
        counts = fresh.groupBy(utc_date("created_at").alias("dt")).agg(F.count("*").alias("cnt"))
        # A replayed batch finds its own number in the days it has counted, and leaves them.
        counted = F.max("known") >= batch_id
        _daily_counts(store).merge(
            counts.withColumn("batch", F.lit(batch_id).cast("long")),
            lambda old, add: old.withColumn("known", F.col("batch")).unionByName(add, allowMissingColumns=True)
            .groupBy("dt").agg(F.when(counted, F.max(F.when(F.col("known").isNotNull(), F.col("cnt"))))
                               .otherwise(F.sum("cnt")).alias("cnt"), F.max("batch").alias("batch")))
        new.unpersist()

    return (posts.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "posts")))


def post_dedup_result(store: TableStore) -> DataFrame:
    return _posts(store).select("post_id", "created_at", "author_id", "received_at")


def daily_post_count_result(store: TableStore) -> DataFrame:
    """Posts per UTC day of creation with their running total."""
    return running_total(_daily_counts(store).read())


# Time entries --------------------------------------------------------------------------------


def entry_validation_writer(entries: DataFrame, projects: DataFrame, store: TableStore,
                            copies_within: str | None = None) -> DataStreamWriter:
    """Judge each entry once and append accepted ones to the work logs as unpaid.

    By default every entry id seen is kept in the state store, so a copy arriving at any
    later time is still recognised. When copies are known to arrive within a bounded time
    of each other, `copies_within` (e.g. "7 days", by submission time) bounds that state.
    """
    if copies_within:
        unique = entries.withWatermark("submitted_at", copies_within).dropDuplicatesWithinWatermark(["entry_id"])
    else:
        unique = entries.dropDuplicates(["entry_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = wf.validate_work_entries(batch, projects).persist()
        store.append_batch(judged, "entry_results", batch_id)
        store.append_new(wf.accepted_as_logs(judged), "work_log_additions", ["id"])
        store.append_batch(judged.filter(F.col("status") == "rejected"), "rejected_entries", batch_id)
        judged.unpersist()

    return (unique.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "entries")))


def entry_validation_result(store: TableStore) -> DataFrame:
    return store.read_latest("entry_results", ["entry_id"]).select(*wf.VALIDATION_COLUMNS)


# Cafe reports ---------------------------------------------------------------------------------


def _sales(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "sales", "cafe_name string, report_date date, avg_check decimal(18,2), loaded_at timestamp",
                      F.date_format("report_date", "yyyy-MM"))


def sales_upsert_writer(reports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each batch's daily checks into the sales table (the latest load of a name and day wins); quarantine the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        refused = batch.filter(~F.col("type").isin(cafes.VENUE_TYPES) | (F.col("avg_check") < 0))
        reason = F.when(~F.col("type").isin(cafes.VENUE_TYPES), "invalid type").otherwise("negative check")
        store.append_batch(refused.withColumn("reason", reason), "report_quarantine", batch_id)
        _sales(store).merge(cafes.latest_daily_checks(cafes.counting_reports(batch)),
                            lambda old, new: cafes.latest_daily_checks(old.unionByName(new)))

    return (reports.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "sales")))


def sales_upsert_result(store: TableStore, venues: DataFrame) -> DataFrame:
    """The sales of known venues, with their type.

    Names meet the venues only here, so reports sent before their venue was known count once it is.
    """
    return _sales(store).read().join(venues.select(F.col("name").alias("cafe_name"), "type"), "cafe_name").select(
        F.col("cafe_name").alias("name"), "type", F.col("report_date").alias("sales_date"), "avg_check")


# Rate changes ----------------------------------------------------------------------------------


def rate_history_writer(requests: DataFrame, employees: DataFrame, store: TableStore) -> DataStreamWriter:
    """Fold each batch's changes into the rate history and the staff's rates; quarantine invalid payloads."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes, quarantine = wf.parse_rate_requests(batch)
        store.append_batch(quarantine, "rate_request_quarantine", batch_id)
        rate_history.fold_new_changes(store, employees, changes)

    return (requests.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "rates")))


def rate_history_result(store: TableStore) -> DataFrame:
    return wf.history_rows(rate_history.recorded(store, "change"))


def staff_result(store: TableStore, employees: DataFrame) -> DataFrame:
    return rate_history.current_staff(store, employees)


# Close requests ----------------------------------------------------------------------------------


def close_request_writer(requests: DataFrame, projects: DataFrame, logs: DataFrame, store: TableStore,
                         as_of: dt.date = dt.date(2024, 7, 1)) -> DataStreamWriter:
    """Log requests; re-decide every project a batch touches from all its requests so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        logged = batch.dropDuplicates(["request_id"]).withColumn("bucket", _bucket(F.col("project_id"))).persist()
        store.append_batch(logged, "close_requests", batch_id, partition_by=["bucket"])
        log = _touched_log(store, "close_requests", logged).dropDuplicates(["request_id"])
        touched = logged.select("project_id").distinct()
        result = wf.close_projects(projects, logs, log.join(touched, "project_id", "left_semi"), as_of)
        store.append_batch(result["detail"], "close_outcome", batch_id)
        detail = store.read(f"close_outcome/batch={int(batch_id)}")
        store.append_new(wf.bonus_logs(detail), "work_log_additions", ["id"])
        store.append_batch(wf.close_rejects(detail), "close_rejects", batch_id)
        status = result["projects"].join(touched.select(F.col("project_id").alias("id")), "id", "left_semi")
        store.append_batch(status, "projects", batch_id)
        logged.unpersist()

    return (requests.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "close")))


def close_request_result(store: TableStore) -> DataFrame:
    """Outcome rows, each project's from the newest batch that decided it."""
    return _latest_batch_per_group(store, "close_outcome", ["project_id"]).select(*wf.CLOSE_COLUMNS)
