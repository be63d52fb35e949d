"""Cafe rules on small hand-built feeds. Venue names, managers and menus are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from opsledger.plans import cafes
from opsledger.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _menus(spark, rows):
    return spark.createDataFrame([(n, m, T0 + dt.timedelta(days=d)) for n, m, d in rows], SCHEMAS["cafe_menus"])


def _venues(spark, menus):
    return spark.createDataFrame([(f"v{i}", name, 37.5, 55.7, "pizzeria", menu) for i, (name, menu) in enumerate(menus)],
                                 "venue_id string, name string, lon double, lat double, type string, menu string")


def test_menu_items_last_repeated_key_wins_and_numbers_are_read(spark):
    menu = ('{"Пицца": {"A": 100, "B": "250", "A": 200.5}, "Empty": {}, "Text": "none", '
            '"Soup": {"C": 10}}')
    items = cafes.menu_items(_menus(spark, [("Cafe", menu, 0), ("Cafe", '{"Old": {"X": 1}}', -1)]))
    got = {(r.section, r.item): r.price for r in items.collect()}
    assert got == {("Пицца", "A"): Decimal("200.50"), ("Пицца", "B"): Decimal("250.00"),
                   ("Soup", "C"): Decimal("10.00")}


def test_largest_pizza_menu_keeps_ties_and_counts_distinct_keys(spark):
    venues = _venues(spark, [
        ("One", json.dumps({"Пицца": {"a": 1, "b": 2}})),
        ("Two", '{"Пицца": {"a": 1, "b": 2, "b": 3}}'),
        ("Three", json.dumps({"Пицца": {"a": 1}})),
        ("Null", '{"Пицца": null}'),
        ("None", json.dumps({"Супы": {"a": 1, "b": 1, "c": 1}})),
    ])
    got = {(r.name, r.cnt) for r in cafes.largest_pizza_menu(venues).collect()}
    assert got == {("One", 2), ("Two", 2)}


def test_priciest_pizza_rounds_and_uses_last_value(spark):
    venues = _venues(spark, [
        ("One", '{"Пицца": {"a": 100, "b": 99.5, "a": 50}}'),
        ("Empty", '{"Пицца": {}}'),
    ])
    rows = cafes.priciest_pizza(venues).collect()
    assert [(r.restaurant, r.type, r.pizza, r.price) for r in rows] == [("One", "Пицца", "b", 100)]


def _sales(spark, rows):
    return spark.createDataFrame(
        [("v-" + n, n, t, d, Decimal(c) if c is not None else None, T0) for n, t, d, c in rows],
        "venue_id string, name string, type string, sales_date date, avg_check decimal(18,2), loaded_at timestamp")


def test_yearly_change_first_year_null_then_percent(spark):
    sales = _sales(spark, [("A", "bar", dt.date(2021, 5, 1), "100.00"), ("A", "bar", dt.date(2022, 5, 1), "110.00"),
                           ("A", "bar", dt.date(2023, 5, 1), "500.00"), ("A", "bar", dt.date(2024, 5, 1), "121.00")])
    got = [(r.year_sales, r.prev_year, r.pct_change) for r in cafes.yearly_check_change(sales, 2023)
           .orderBy("year_sales").collect()]
    assert got == [(2021, None, None), (2022, Decimal("100.00"), Decimal("10.00")),
                   (2024, Decimal("110.00"), Decimal("10.00"))]


def test_top_venues_null_mean_ranks_first_and_three_per_type(spark):
    rows = [("N", "bar", dt.date(2021, 1, 1), None)]
    rows += [(f"B{i}", "bar", dt.date(2021, 1, d), f"{i}.0{d - 1}") for i in range(1, 6) for d in (1, 2)]
    top = cafes.top_venues_per_type(_sales(spark, rows)).collect()
    assert [(r.name, r.avg_check) for r in top] == [("N", None), ("B5", Decimal("5.01")), ("B4", Decimal("4.01"))]


def test_daily_sales_latest_load_wins_and_negative_is_left_out(spark):
    reports = spark.createDataFrame([
        (dt.date(2021, 1, 1), "A", "bar", Decimal("10"), "M", "1", 37.5, 55.7, T0),
        (dt.date(2021, 1, 1), "A", "bar", Decimal("20"), "M", "1", 37.5, 55.7, T0 + dt.timedelta(days=30)),
        (dt.date(2021, 1, 2), "A", "bar", Decimal("-5"), "M", "1", 37.5, 55.7, T0 + dt.timedelta(days=60)),
        (dt.date(2021, 1, 2), "A", "bar", None, "M", "1", 37.5, 55.7, T0),
        (dt.date(2021, 1, 3), "A", "Bar", Decimal("7"), "M", "1", 37.5, 55.7, T0),
    ], SCHEMAS["cafe_reports"])
    venues = cafes.venue_dimension(reports, _menus(spark, [("A", "{}", 0)]))
    got = {(r.sales_date, r.avg_check) for r in cafes.daily_sales(reports, venues).collect()}
    assert got == {(dt.date(2021, 1, 1), Decimal("20.00")), (dt.date(2021, 1, 2), None)}


def test_compare_tables_verdicts_and_nulls(spark):
    from opsledger.operators.compare import compare_tables

    left = spark.createDataFrame([(1, "a", 2, [1, 2, 3]), (2, None, 1, [1])], "k int, t string, n int, arr array<int>")
    right = spark.createDataFrame([(1, "b", 1, [1, 2, 2, 4]), (2, "x", 1, [1])], "k int, t string, n int, arr array<int>")
    got = {(r.k, r.column): r.verdict for r in compare_tables(left, right, ["k"], ["t", "n", "arr"]).collect()}
    assert got == {(1, "t"): "Less", (1, "n"): "Greater", (1, "arr"): "Greater",
                   (2, "t"): None, (2, "n"): "Equal", (2, "arr"): "Equal"}


def test_manager_stints_split_on_return(spark):
    day = lambda d: dt.date(2021, 1, d)
    rows = [(day(1), "A", "bar", Decimal("1"), "Ann", "1", 37.5, 55.7, T0),
            (day(2), "A", "bar", Decimal("1"), "Ann", "1", 37.5, 55.7, T0),
            (day(3), "A", "bar", Decimal("1"), "Bob", "2", 37.5, 55.7, T0),
            (day(3), "A", "bar", Decimal("1"), "Ann", "1", 37.5, 55.7, T0 + dt.timedelta(days=1)),
            (day(5), "A", "bar", Decimal("1"), "Bob", "2", 37.5, 55.7, T0),
            (day(9), "A", "bar", Decimal("1"), "Ann", "1", 37.5, 55.7, T0)]
    reports = spark.createDataFrame(rows, SCHEMAS["cafe_reports"])
    venues = cafes.venue_dimension(reports, _menus(spark, [("A", "{}", 0)]))
    got = sorted((r.manager_name, r.date_begin.day, r.date_end.day, r.report_days)
                 for r in cafes.manager_stints(reports, venues).collect())
    assert got == [("Ann", 1, 3, 3), ("Ann", 9, 9, 1), ("Bob", 5, 5, 1)]


def test_menu_jobs_on_real_menus_equal_python_json(spark, data_dir):
    from decimal import ROUND_HALF_UP

    from opsledger.jobs import cafes as cafe_jobs
    from opsledger.sources.tables import Inputs

    root = str(data_dir / "sf0.1")
    inp = Inputs(spark, root)
    latest = {}
    for r in inp.cafe_menus.collect():
        if r.cafe_name not in latest or r.updated_at > latest[r.cafe_name][0]:
            latest[r.cafe_name] = (r.updated_at, json.loads(r.menu))
    expected_items = {(n, s, i): Decimal(str(p)).quantize(Decimal("0.01"))
                      for n, (_, m) in latest.items() for s, sec in m.items() if isinstance(sec, dict)
                      for i, p in sec.items()}
    got_items = {(r.cafe_name, r.section, r.item): r.price for r in cafe_jobs.menu_items(spark, root).collect()}
    assert got_items == expected_items

    venues = {r.name: json.loads(r.menu) for r in cafes.venue_dimension(inp.cafe_reports, inp.cafe_menus).collect()}
    counts = {n: len(m["Пицца"]) for n, m in venues.items() if m.get("Пицца") is not None}
    top = max(counts.values())
    assert {(r.name, r.cnt) for r in cafe_jobs.largest_pizza_menu(spark, root).collect()} == \
        {(n, c) for n, c in counts.items() if c == top}
    best = {n: max(int(Decimal(str(p)).quantize(Decimal(1), ROUND_HALF_UP)) for p in m["Пицца"].values())
            for n, m in venues.items() if m.get("Пицца")}
    got = {r.restaurant: r.price for r in cafe_jobs.priciest_pizza(spark, root).collect()}
    assert got == best


def test_cafe_reports_do_not_depend_on_partitioning(spark, data_dir):
    from opsledger.sources.tables import Inputs

    inp = Inputs(spark, str(data_dir / "sf0.01"))
    results = []
    for parts in (1, 13):
        reports, menus = inp.cafe_reports.repartition(parts), inp.cafe_menus.repartition(parts)
        venues = cafes.venue_dimension(reports, menus)
        sales = cafes.daily_sales(reports, venues)
        results.append((sorted(venues.collect()), sorted(cafes.top_venues_per_type(sales).collect()),
                        sorted(cafes.report_snapshot_compare(reports).collect(), key=str)))
    assert results[0] == results[1]


def test_menu_upsert_depends_only_on_rows_seen(spark, data_dir):
    from opsledger.sources.tables import Inputs

    menus = Inputs(spark, str(data_dir / "odd")).cafe_menus
    newest_first = menus.filter(menus.updated_at >= "2020-01-01"), menus.filter(menus.updated_at < "2020-01-01")
    stepwise = cafes.upsert_menus(cafes.upsert_menus(None, newest_first[0]), newest_first[1])
    at_once = cafes.upsert_menus(None, menus)
    assert sorted(stepwise.collect()) == sorted(at_once.collect())
