"""The one table of rate history that all jobs write, and folding new changes into it.

A row tells by its `source` what set the rate: "backfill" (the rate on the first day of the history),
"hired" (the rate an employee joined with), "change", "change since hired" (changes for those who had joined by
then) and "index". Each source's rows are told apart by their own keys, so jobs may run in any order and again.
Changes keep the rate before them, so that a late one is followed up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.plans import workforce as wf
from opsledger.sources.keyed import KeyedTable
from opsledger.sources.store import TableStore

SCHEMA = ("source string, request_id long, position int, employee_id string, rate int, from_date date, "
          "requested_at timestamp, rate_change decimal(12,4), rate_before int")
STAFF_SCHEMA = "id string, rate int, last struct<requested_at: timestamp, request_id: long, position: int>"
STAFF_PARTS = 64


def _history(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "rate_history", SCHEMA, F.date_format("from_date", "yyyy-MM"))


def _staff(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "staff_rates", STAFF_SCHEMA, F.pmod(F.xxhash64("id"), F.lit(STAFF_PARTS)))


def record(store: TableStore, rows: DataFrame, source: str | None = None) -> None:
    """Put rows into the history, each once; `source` may be a column of theirs instead."""
    named = rows if source is None else rows.withColumn("source", F.lit(source))
    shaped = store.spark.createDataFrame([], SCHEMA).unionByName(
        named.select(*[c for c in named.columns if f"{c} " in SCHEMA]), allowMissingColumns=True)
    _history(store).upsert(shaped, ["source", "request_id", "position", "employee_id", "from_date"])


def recorded(store: TableStore, *sources: str) -> DataFrame:
    return _history(store).read().filter(F.col("source").isin(*sources))


def fold_new_changes(store: TableStore, employees: DataFrame, changes: DataFrame) -> None:
    """Fold newly arrived changes into the history and the staff's current rates.

    An employee's changes resume from the current rate if they follow all known ones. If one is late, the known
    changes after it are folded again from the rate that stood before them; only months since then are read. Folding the
    same changes again gives the same rows.
    """
    changes = changes.dropDuplicates(["request_id", "position"])
    first = changes.groupBy(F.lower("employee_id").alias("_key")).agg(F.min(F.struct(*wf.CHANGE_ORDER)).alias("first"))
    current = (employees.join(first, F.lower("id") == F.col("_key"))
               .join(_staff(store).read().select("id", F.col("rate").alias("known_rate"), "last"), "id", "left")
               .select("id", "first", "last", F.when(F.col("last").isNull(), F.col("rate")).otherwise(F.col("known_rate")).alias("rate"))
               .persist())
    written = None
    try:
        since = current.filter("last >= first").agg(F.date_format(F.min(wf.utc_date("first.requested_at")), "yyyy-MM")).first()[0]
        if since:
            later = _history(store).read(since=since).filter("source = 'change'").join(
                current.select(F.col("id").alias("employee_id"), "first"), "employee_id").filter(F.struct(*wf.CHANGE_ORDER) >= F.col("first"))
            before = later.groupBy(F.col("employee_id").alias("id")).agg(
                F.struct(F.min_by("rate_before", F.struct(*wf.CHANGE_ORDER)).alias("rate")).alias("resumed"))
            changes = changes.unionByName(later.select(*changes.columns)).dropDuplicates(["request_id", "position"])
            start = current.join(before, "id", "left").select(
                "id", F.when(F.col("resumed").isNull(), F.col("rate")).otherwise(F.col("resumed.rate")).alias("rate"))
        else:
            start = current.select("id", "rate")
        written = wf.fold_rate_changes(start, changes).persist()
        record(store, written, "change")
        _staff(store).upsert(written.groupBy(F.col("employee_id").alias("id")).agg(
            F.max_by("rate", F.struct(*wf.CHANGE_ORDER)).alias("rate"), F.max(F.struct(*wf.CHANGE_ORDER)).alias("last")), ["id"])
    finally:
        current.unpersist()
        if written is not None:
            written.unpersist()


def current_staff(store: TableStore, employees: DataFrame) -> DataFrame:
    """The staff table with the rates that the changes so far have led to."""
    known = _staff(store).read().select("id", F.struct("rate").alias("known"))
    return employees.join(known, "id", "left").select(
        "id", "name", F.when(F.col("known").isNull(), F.col("rate")).otherwise(F.col("known.rate")).alias("rate"), "hired_on")
