"""Results that are kept and updated: parts, replays, and one rate history for all jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from opsledger.jobs import streams, workforce
from opsledger.plans import rate_history
from opsledger.plans import workforce as wf
from opsledger.sources.keyed import KeyedTable
from opsledger.sources.store import TableStore
from opsledger.sources.tables import SCHEMAS, Inputs
from opsledger.streaming import jobs as sj
from opsledger.streaming.feeds import read_feed, run_available


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch):
    table = KeyedTable(TableStore(spark, scratch), "t", "k int, g string, v string", F.col("g"))
    rows = lambda data: spark.createDataFrame(data, "k int, g string, v string")
    assert table.read().count() == 0
    table.upsert(rows([(1, "a", "x"), (2, "b", "x"), (None, None, "x")]), ["k"])
    before = table._newest()
    table.upsert(rows([(2, "b", "y"), (3, "b", "y"), (None, None, "y")]), ["k"])
    assert table._newest() == {**before, "b": 2, "none": 2}
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows(
        [(1, "a", "x"), (2, "b", "y"), (3, "b", "y"), (None, None, "y")]).collect()))
    try:  # a merge that fails leaves the table as it was
        table.merge(rows([(9, "a", "z")]), lambda old, new: new.withColumn("v", F.raise_error(F.lit("refused")).cast("string")))
    except Exception:
        pass
    assert table.read().count() == 4


def test_replayed_posts_count_once(spark, scratch):
    """A lost checkpoint makes the stream read all files again."""
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    posts = [(1, at(1), 7, at(1)), (2, at(1), 7, at(1)), (2, at(1), 7, at(1)), (3, None, 7, at(2))]
    spark.createDataFrame(posts, SCHEMAS["posts"]).coalesce(1).write.parquet(f"{scratch}/feed")
    store = TableStore(spark, f"{scratch}/store")
    for checkpoint in ("one", "two"):
        writer = sj.post_writer(read_feed(spark, f"{scratch}/feed", SCHEMAS["posts"]), store)
        run_available(writer.option("checkpointLocation", f"{scratch}/{checkpoint}"))
        assert [tuple(r) for r in sj.daily_post_count_result(store).collect()] == [(dt.date(2024, 1, 1), 2, 2), (None, 1, 3)]
        assert sj.post_dedup_result(store).count() == 3


def test_rate_jobs_share_one_history_in_any_order(spark, data_dir, scratch):
    root, store = str(data_dir / "sf0.001"), TableStore(spark, scratch)
    jobs = [workforce.rate_history_rebuild, workforce.rate_history_backfill, workforce.staff_rate_periods,
            workforce.rate_history_capture, streams.rate_history_stream, workforce.rate_history_rebuild, workforce.rate_history_backfill]
    for job in jobs:
        alone = Counter(map(tuple, job(spark, root).collect()))
        assert Counter(map(tuple, job(spark, root, store).collect())) == alone, job.__name__


def test_late_changes_resume_from_the_rate_before_them(spark, data_dir, scratch, monkeypatch):
    inp, store = Inputs(spark, str(data_dir / "sf0.001")), TableStore(spark, scratch)
    changes = wf.parse_rate_requests(inp.rate_requests)[0].persist()
    late = F.pmod("request_id", F.lit(5)) == 0
    folded, fold = [], wf.fold_rate_changes
    monkeypatch.setattr(wf, "fold_rate_changes", lambda staff, new: (folded.append(new.count()), fold(staff, new))[1])
    rate_history.fold_new_changes(store, inp.employees, changes.filter(~late))
    last = changes.filter(late).orderBy(F.desc("requested_at")).first().request_id
    rate_history.fold_new_changes(store, inp.employees, changes.filter(late & (F.col("request_id") != last)))
    rate_history.fold_new_changes(store, inp.employees, changes.filter(F.col("request_id") == last))
    want = wf.history_rows(fold(inp.employees, changes))
    assert Counter(map(tuple, sj.rate_history_result(store).collect())) == Counter(map(tuple, want.collect()))
    assert folded[2] < changes.count() / 2
