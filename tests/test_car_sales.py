"""Car dealer rules on small hand-built exports. All names, phones and cars are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from opsledger.plans import car_sales as car
from opsledger.sources.sales_export import SALES_SCHEMA, enforce_schema, read_sales_csv

D = dt.date(2022, 3, 4)


def _raw(spark, rows):
    full = [(i, auto, Decimal("7.5") if cons else None, Decimal(price), D, person, phone, disc, origin)
            for i, (auto, cons, price, person, phone, disc, origin) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_repeat_buyer_is_dropped_with_all_purchases(spark):
    raw = _raw(spark, [
        ("Acme Road Star, red", True, "100.00", "Ann Lee", "+1-555-0001", 0, "USA"),
        ("Acme Road Star, red", True, "120.00", "Ann Lee", "+1-555-0001", 0, "USA"),
        ("Acme Road Star, blue", True, "90.00", "Bob Kim", "+1-555-0002", 10, "USA"),
    ])
    parsed = car.parse_sales(raw)
    buyers = {(r.name, r.surname) for r in car.buyer_dimension(parsed).collect()}
    assert buyers == {("Bob", "Kim")}
    purchases = car.purchase_fact(parsed).collect()
    assert [p.purchase_id for p in purchases] == [3]


def test_model_keeps_leading_space_and_color_follows_comma(spark):
    parsed = car.parse_sales(_raw(spark, [("Acme Road Star, red", True, "1", "A B", "1", 0, "X")])).first()
    assert (parsed.brand, parsed.model, parsed.color) == ("Acme", " Road Star", " red")


def test_rows_without_comma_are_rejected_and_unmatched(spark):
    raw = _raw(spark, [
        ("Acme Nova", True, "1", "Ann Lee", "1", 0, "USA"),
        ("Acme Volt, red", True, "1", "Cy Dee", "2", 0, None),
        ("Acme Nova, red", True, "1", " Eve Fox", "3", 0, "USA"),
        ("Acme Nova, red", True, "1", "Gil Ho Jr.", "4", 0, "USA"),
        ("Acme Nova, red", True, "1", "Ida Jo", "5", 0, "USA"),
    ])
    parsed = car.parse_sales(raw)
    assert [r.id for r in car.car_rejects(parsed).collect()] == [1]
    reasons = {r.id: r.reason for r in car.unmatched_sales(parsed, car.purchase_fact(parsed)).collect()}
    assert reasons == {1: "no comma", 2: "no origin", 3: "no buyer", 4: "no buyer"}


def test_a_sale_without_origin_takes_that_of_its_car(spark):
    raw = _raw(spark, [
        ("Acme Nova, red", True, "1", "Ann Lee", "1", 0, "USA"),
        ("Acme Nova, blue", True, "1", "Bob Kim", "2", 0, None),
        ("Acme Volt, blue", True, "1", "Cy Dee", "3", 0, None),
    ])
    parsed = car.parse_sales(raw)
    assert {r.purchase_id: r.origin for r in car.resolved_purchases(parsed).collect()} == {1: "USA", 2: "USA"}
    lost = car.unmatched_sales(parsed, car.purchase_fact(parsed)).collect()
    assert [(r.id, r.reason) for r in lost] == [(3, "no origin")]


def test_repeated_brand_and_model_fails(spark):
    raw = _raw(spark, [
        ("Acme Nova, red", True, "1", "Ann Lee", "1", 0, "USA"),
        ("Acme Nova, red", False, "1", "Bob Kim", "2", 0, "USA"),
    ])
    with pytest.raises(ValueError, match="one car"):
        car.assert_unique_cars(car.car_dimension(car.parse_sales(raw)))


def test_list_price_and_hundred_percent_discount(spark):
    ok = _raw(spark, [("Acme Nova, red", True, "900.00", "Ann Lee", "1", 10, "USA"),
                      ("Acme Nova, red", True, "500.00", "Bob Kim", "2", None, "USA")])
    row = car.origin_list_price_range(car.resolved_purchases(car.parse_sales(ok))).first()
    assert (row.max_price, row.min_price) == (Decimal("1000.00"), Decimal("1000.00"))
    bad = _raw(spark, [("Acme Nova, red", True, "900.00", "Ann Lee", "1", 100, "USA")])
    with pytest.raises(Exception):
        car.origin_list_price_range(car.resolved_purchases(car.parse_sales(bad))).collect()


def test_stable_ids_do_not_depend_on_partitioning(spark):
    raw = _raw(spark, [("Acme Nova, red", True, "1", f"N{i} S{i}", str(i), 0, "USA") for i in range(50)])
    one = {r.buyer_id for r in car.buyer_dimension(car.parse_sales(raw.coalesce(1))).collect()}
    many = {r.buyer_id for r in car.buyer_dimension(car.parse_sales(raw.repartition(7))).collect()}
    assert one == many and len(one) == 50


def test_csv_export_reads_null_token_and_fails_on_bad_value(spark, scratch):
    good = f"{scratch}/good.csv"
    with open(good, "w") as fh:
        fh.write("id,auto,gasoline_consumption,price,date,person,phone,discount,brand_origin\n")
        fh.write("1,\"Acme Nova, red\",null,100.5,2022-01-02,Ann Lee,+1-555,0,null\n")
    row = enforce_schema(read_sales_csv(spark, good)).first()
    assert row.gasoline_consumption is None and row.brand_origin is None and row.price == Decimal("100.50000")
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as fh:
        fh.write("id,auto,gasoline_consumption,price,date,person,phone,discount,brand_origin\n")
        fh.write("1,\"Acme Nova, red\",7.5,not-a-price,2022-01-02,Ann Lee,+1-555,0,USA\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, bad).collect()


def test_enforce_schema_refuses_unreadable_text(spark):
    df = spark.createDataFrame([Row(id="x1")])
    with pytest.raises(Exception):
        enforce_schema(df, SALES_SCHEMA.__class__([SALES_SCHEMA["id"]])).collect()


def test_options_keep_repeats_trim_missing_and_by_id(spark):
    raw = _raw(spark, [
        ("Acme Road Star, red", True, "100.00", "Ann Lee", "1", 0, "USA"),
        ("Acme Road Star, red", False, "120.00", "Ann Lee", "1", 0, "USA"),
        ("Acme Road Star, red", True, "90.00", "Ann Lee", "2", 0, "USA"),
    ])
    parsed = car.parse_sales(raw, trim=True)
    assert {(r.model, r.color) for r in parsed.collect()} == {("Road Star", "red")}
    assert car.buyer_dimension(parsed, keep_repeats=True).count() == 2
    assert car.resolved_purchases(parsed, keep_repeats=True).count() == 3
    lists = car.buyer_car_lists(car.resolved_purchases(parsed, keep_repeats=True), by_id=True).collect()
    assert sorted(r.cars for r in lists) == ["Acme Road Star", "Acme Road Star,Acme Road Star"]
    assert car.consumption_completeness(raw, missing=True).first().share == Decimal("0.33")


def test_grouped_unique_checks_equal_single_checks(spark):
    from opsledger.operators import quality

    # Made-up keyed rows with repeats and NULL key parts.
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (2, "a", None), (3, None, "y"), (3, "c", "y")],
                               "k int, p string, q string")
    rules = {"k": ["k"], "p": ["p"], "pq": ["p", "q"], "q": ["q"]}
    many = {r.rule: r.violations for r in quality.unique_violations_many(df, "t", rules).collect()}
    single = {name: quality.unique_violations(df, "t", name, keys).first().violations for name, keys in rules.items()}
    assert many == single == {"k": 4, "p": 2, "pq": 0, "q": 2}
