"""Feed and exercise jobs on small hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsledger.plans import timeline
from opsledger.sources.tables import SCHEMAS, Inputs

UTC = dt.timezone.utc


def test_max_pronic_examples_and_brute_force(spark):
    bounds = list(range(-3, 3000)) + [1_999_999, 2_000_000, 2_000_001, None]
    df = spark.createDataFrame([(b,) for b in bounds], "b int")
    got = {r.b: r.v for r in df.select("b", timeline.max_pronic_below(F.col("b")).alias("v")).collect()}
    for b in bounds:
        expected, k = 0, 0
        while b is not None and k * (k + 1) < b:
            expected, k = k * (k + 1), k + 1
        assert got[b] == expected, b


def test_letter_checksum_example(spark):
    docs = spark.createDataFrame([(1, "abc", "s1"), (2, "ycb", "s1"), (3, "", "s2"), (4, None, None)],
                                 "doc_id long, text string, source string")
    per_doc = {r.doc_id: r.f for r in docs.select("doc_id", timeline.text_letter(F.col("text")).alias("f")).collect()}
    assert per_doc == {1: "f", 2: "d", 3: "z", 4: "z"}
    got = {r.source: r.letter for r in timeline.letter_checksum(docs).collect()}
    assert got == {"s1": "j", "s2": "z", None: "z"}


def test_nearest_event(spark):
    now = dt.datetime(2024, 7, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    rows = [(1, now - day), (1, now + 2 * day), (1, now + 5 * day), (2, now - 3 * day), (2, now - day),
            (3, None), (4, now), (4, now)]
    df = spark.createDataFrame([(c, t, None) for c, t in rows], SCHEMAS["dividends"])
    got = {r.client_id: r.dividend_time for r in timeline.nearest_event(df, "client_id", "dividend_time", now).collect()}
    naive = lambda t: t.astimezone(UTC).replace(tzinfo=None)
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == {
        1: naive(now + 2 * day), 2: naive(now - day), 3: dt.datetime(1970, 1, 1), 4: naive(now)}


def test_daily_running_count_counts_posts_once_and_null_last(spark):
    t = dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
    rows = [(1, t), (1, t), (2, t + dt.timedelta(hours=1)), (3, None), (4, t + dt.timedelta(days=3))]
    df = spark.createDataFrame([(p, c, 0, c or t) for p, c in rows], SCHEMAS["posts"])
    got = [(r.dt, r.cnt, r.running_cnt) for r in timeline.daily_running_count(df).collect()]
    assert sorted(got, key=lambda x: (x[0] is None, x[0])) == [
        (dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 2), 1, 2), (dt.date(2024, 1, 4), 1, 3), (None, 1, 4)]


def test_options_all_keys_and_letters_only(spark):
    df = spark.createDataFrame([(1, None, None)], SCHEMAS["dividends"])
    keys = spark.createDataFrame([(1,), (2,)], "client_id long")
    now = dt.datetime(2024, 7, 1, tzinfo=UTC)
    got = {r.client_id for r in timeline.nearest_event(df, "client_id", "dividend_time", now, all_keys=keys).collect()}
    assert got == {1, 2}
    docs = spark.createDataFrame([(1, "A b!", "s")], "doc_id long, text string, source string")
    assert timeline.letter_checksum(docs, letters_only=True).first().letter == "b"


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from opsledger.functions.timeutil import utc_date

    t = dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(t,)], "ts timestamp")
    posts = timeline.daily_running_count(Inputs(spark, str(data_dir / "sf0.01")).posts)
    before = sorted(posts.collect(), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2024, 1, 1)
        assert sorted(posts.collect(), key=str) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
