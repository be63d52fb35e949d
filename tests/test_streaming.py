"""Stream jobs end equal to their batch counterparts, across a stop and restart, with files
arriving in several micro-batches and (for request feeds) out of request order."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsledger.compare import diff_spark_with_rows
from opsledger.plans import cafes
from opsledger.plans import workforce as wf
from opsledger.plans.timeline import daily_running_count
from opsledger.sources.store import TableStore
from opsledger.sources.tables import SCHEMAS, Inputs
from opsledger.streaming import jobs as sj
from opsledger.streaming.feeds import read_feed, run_available

PARTS = 4


def _split_feed(df, order_col, folder, descending=False):
    """Write the table as PARTS files, in `order_col` order; returns the file folders in order."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order)))
    paths = []
    for part in range(1, PARTS + 1):
        path = f"{folder}/part{part}"
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_halves(spark, scratch, table, paths, make_writer):
    """Stream the first half of the files, stop, let the rest arrive, restart from the checkpoint."""
    feed_dir = f"{scratch}/feed_{table}"
    for i, path in enumerate(paths[: PARTS // 2]):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{feed_dir}/f{i}")
    feed = lambda: read_feed(spark, f"{feed_dir}/*/*.parquet", SCHEMAS[table], max_files_per_trigger=1)
    run_available(make_writer(feed()))
    for i, path in enumerate(paths[PARTS // 2:], start=PARTS // 2):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{feed_dir}/f{i}")
    run_available(make_writer(feed()))


@pytest.fixture()
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.01"))


def test_post_streams_survive_restart(spark, scratch, inputs):
    posts = inputs.posts
    paths = _split_feed(posts, "received_at", f"{scratch}/src")
    store = TableStore(spark, f"{scratch}/store")
    _run_in_two_halves(spark, scratch, "posts", paths, lambda s: sj.post_writer(s, store))
    got = sj.post_dedup_result(store)
    assert got.count() == posts.select("post_id").distinct().count() == got.select("post_id").distinct().count()

    counts = TableStore(spark, f"{scratch}/counts")
    _run_in_two_halves(spark, f"{scratch}/c", "posts", paths, lambda s: sj.post_writer(s, counts))
    expected = [r.asDict() for r in daily_running_count(posts).collect()]
    assert diff_spark_with_rows(sj.daily_post_count_result(counts), expected) == []


def test_entry_stream_handles_each_entry_once(spark, scratch, inputs):
    entries = inputs.work_entries
    # Copies of one entry land in different files: order by a column the copies share only by id.
    paths = _split_feed(entries.withColumn("_o", F.rand(7)), "_o", f"{scratch}/src")
    paths_clean = []
    for i, p in enumerate(paths):
        out = f"{scratch}/clean{i}"
        spark.read.parquet(p).drop("_o").write.parquet(out)
        paths_clean.append(out)
    store = TableStore(spark, f"{scratch}/store")
    _run_in_two_halves(spark, scratch, "work_entries", paths_clean,
                       lambda s: sj.entry_validation_writer(s, inputs.projects, store))
    expected = [r.asDict() for r in wf.validate_work_entries(entries, inputs.projects)
                .select(*wf.VALIDATION_COLUMNS).collect()]
    assert diff_spark_with_rows(sj.entry_validation_result(store), expected) == []
    assert store.read_batches("work_log_additions").count() == \
        wf.accepted_as_logs(wf.validate_work_entries(entries, inputs.projects)).count()


def test_report_stream_upsert_equals_batch(spark, scratch, inputs):
    reports, menus = inputs.cafe_reports, inputs.cafe_menus
    venues = cafes.venue_dimension(reports, menus)
    paths = _split_feed(reports, "loaded_at", f"{scratch}/src")
    store = TableStore(spark, f"{scratch}/store")
    _run_in_two_halves(spark, scratch, "cafe_reports", paths, lambda s: sj.sales_upsert_writer(s, store))
    expected = [r.asDict() for r in cafes.daily_sales(reports, venues).select(*cafes.SALES_COLUMNS).collect()]
    assert diff_spark_with_rows(sj.sales_upsert_result(store, venues), expected) == []


def test_rate_stream_applies_late_batches_in_request_order(spark, scratch, inputs):
    requests, employees = inputs.rate_requests, inputs.employees
    paths = _split_feed(requests, "requested_at", f"{scratch}/src", descending=True)
    store = TableStore(spark, f"{scratch}/store")
    _run_in_two_halves(spark, scratch, "rate_requests", paths, lambda s: sj.rate_history_writer(s, employees, store))
    changes = wf.parse_rate_requests(requests)[0]
    staff, written = wf.apply_rate_changes(employees, changes)
    expected = [r.asDict() for r in wf.history_rows(written).collect()]
    assert diff_spark_with_rows(sj.rate_history_result(store), expected) == []
    assert diff_spark_with_rows(sj.staff_result(store, employees), [r.asDict() for r in staff.collect()]) == []


def test_close_stream_applies_late_requests_in_order(spark, scratch, inputs):
    requests = inputs.close_requests
    paths = _split_feed(requests, "requested_at", f"{scratch}/src", descending=True)
    store = TableStore(spark, f"{scratch}/store")
    _run_in_two_halves(spark, scratch, "close_requests", paths,
                       lambda s: sj.close_request_writer(s, inputs.projects, inputs.work_logs, store))
    expected = [r.asDict() for r in wf.close_projects(inputs.projects, inputs.work_logs, requests)["outcome"].collect()]
    assert diff_spark_with_rows(sj.close_request_result(store), expected) == []


def test_reports_of_later_venues_and_late_posts_count(spark, scratch, inputs):
    store = TableStore(spark, f"{scratch}/store")
    names = [r.cafe_name for r in inputs.cafe_menus.select("cafe_name").distinct().orderBy("cafe_name").limit(2).collect()]
    reports = inputs.cafe_reports.filter(F.col("cafe_name").isin(names))
    paths = _split_feed(reports, "loaded_at", f"{scratch}/src")
    _run_in_two_halves(spark, scratch, "cafe_reports", paths, lambda s: sj.sales_upsert_writer(s, store))
    for known in (names[:1], names):
        venues = cafes.venue_dimension(reports, inputs.cafe_menus.filter(F.col("cafe_name").isin(known)))
        expected = [r.asDict() for r in cafes.daily_sales(reports, venues).select(*cafes.SALES_COLUMNS).collect()]
        assert diff_spark_with_rows(sj.sales_upsert_result(store, venues), expected) == []

    paths = _split_feed(inputs.posts, "received_at", f"{scratch}/p", descending=True)
    posts = TableStore(spark, f"{scratch}/posts")
    _run_in_two_halves(spark, f"{scratch}/q", "posts", paths, lambda s: sj.post_writer(s, posts))
    assert sj.post_dedup_result(posts).count() == inputs.posts.select("post_id").distinct().count()


def test_rate_stream_starts_with_invalid_payloads(spark, scratch, inputs):
    # Made-up payload, cut off on purpose.
    broken = inputs.rate_requests.limit(1).withColumn("payload", F.lit('[{"employee_id": '))
    broken.write.parquet(f"{scratch}/feed")
    store = TableStore(spark, f"{scratch}/store")
    run_available(sj.rate_history_writer(read_feed(spark, f"{scratch}/feed", SCHEMAS["rate_requests"]), inputs.employees, store))
    assert sj.rate_history_result(store).count() == 0


def test_late_earlier_close_request_books_each_bonus_once(spark, scratch):
    day = lambda d: dt.datetime(2024, 6, d)
    projects = spark.createDataFrame([("p", "n", True, 100)], SCHEMAS["projects"])
    logs = spark.createDataFrame([("l", "e", "p", dt.date(2024, 1, 1), 8, False, False, day(1))], SCHEMAS["work_logs"])
    store = TableStore(spark, f"{scratch}/store")
    for request, at in ((2, 9), (1, 3)):
        spark.createDataFrame([(request, "p", day(at))], SCHEMAS["close_requests"]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        run_available(sj.close_request_writer(read_feed(spark, f"{scratch}/feed", SCHEMAS["close_requests"]), projects, logs, store))
    assert store.read("work_log_additions").count() == 1
