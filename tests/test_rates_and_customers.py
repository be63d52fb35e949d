"""Customers, CSV files, manager changes, peers and rates over time, on small rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from opsledger.plans import cafes, car_sales, workforce
from opsledger.sources.sales_export import parse_records, without_faulty_files

D = dt.date
HEADER = "id,auto,gasoline_consumption,price,date,person,phone,discount,brand_origin\n"


def test_files_load_whole_or_not_at_all(spark):
    good = '1,"Aro ""X"", red\nmatt",null,10.000005,2020-01-02, Ann ,"null",5,null\r\n2,A" b,1.25,1,2020-01-03,,1,0,\n'
    rest = "A,1,1,2020-01-02,b,1,0,c"
    faulty = [f"1,{rest}\n1,{rest}", f"null,{rest}", f"1,{rest},x", "1,A", f"x,{rest}", "1,A,1,1,2020-1-2,b,1,0,c", f'1,"{rest}\n',
              f"1,{rest}\n\n2,{rest}", '1,"A"b,1,1,2020-01-02,b,1,0,c', "1,A,,1,2020-01-02,b,1,0,c"]
    files = [(0, HEADER + good), (1, HEADER), (2, "")] + [(i, HEADER + text) for i, text in enumerate(faulty, 10)]
    rows, refused = without_faulty_files(parse_records(spark.createDataFrame(files, "file_id long, content string")))
    assert {tuple(r) for r in rows.collect()} == {
        (0, 1, 'Aro "X", red\nmatt', None, Decimal("10.00001"), D(2020, 1, 2), " Ann ", "null", 5, None),
        (0, 2, 'A" b', Decimal("1.3"), Decimal("1.00000"), D(2020, 1, 3), "", "1", 0, "")}
    assert {r.file_id for r in refused.collect()} == set(range(10, 10 + len(faulty)))


def test_customers_are_names_and_phone_digits(spark):
    raw = spark.createDataFrame([(" Ann  Lee ", "+1-555-100", Decimal("1.005"), D(2020, 1, 2)), ("Ann Lee", "+1 (555) 100", Decimal("2"), D(2019, 1, 2))],
                                "person string, phone string, price decimal(12,5), date date")
    assert [tuple(r) for r in car_sales.customer_purchase_history(raw).collect()] == [
        ("Ann Lee", "1555100", 2, Decimal("3.01"), D(2019, 1, 2), D(2020, 1, 2))]


def test_manager_changes_per_year(spark):
    days = [(D(2021, 1, 1), "A"), (D(2021, 1, 2), "A"), (D(2021, 3, 1), "B"), (D(2022, 1, 1), "A"), (D(2022, 1, 2), "A")]
    reports = spark.createDataFrame([("x", d, dt.datetime(2023, 1, 1), m, "1", "bar") for d, m in days],
                                    "cafe_name string, report_date date, loaded_at timestamp, manager string, manager_phone string, type string")
    menus = spark.createDataFrame([("x",)], "cafe_name string")
    assert {tuple(r) for r in cafes.venue_manager_changes(reports, menus).collect()} == {("x", 2021, 1), ("x", 2022, 1)}


def test_venues_beside_their_peers(spark):
    sales = spark.createDataFrame([(n, "bar", Decimal(c)) for n, c in [("a", 100), ("b", 200), ("c", 300), ("d", 5)]],
                                  "name string, type string, avg_check decimal(18,2)")
    located = spark.createDataFrame([("a", "bar", "n"), ("b", "bar", "n"), ("c", "bar", "n"), ("d", "bar", "s"), ("d", "bar", None)],
                                    "name string, type string, district_name string")
    got = {(r.name, r.peers, r.peer_avg, r.pct_diff) for r in cafes.venue_peer_comparison(sales, located).select(
        "name", "peers", "peer_avg", "pct_diff").toPandas().itertuples(index=False)}
    assert got == {("a", 2, 250, -60), ("b", 2, 200, 0), ("c", 2, 150, 100), ("d", 0, None, None)}


def test_rates_over_time_price_the_hours(spark):
    employees = spark.createDataFrame([("A1", "n", 1000, D(2021, 3, 1))], "id string, name string, rate int, hired_on date")
    at = lambda day, hour: dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([(1, at(5, 1), 0, "a1", Decimal(10)), (2, at(5, 2), 0, "A1", Decimal(10)),
                                     (0, dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc), 0, "A1", Decimal(50))],
                                    "request_id long, requested_at timestamp, position int, employee_id string, rate_change decimal(12,4)")
    periods = workforce.rate_periods(workforce.staff_rate_history(employees, changes))
    assert {(r.valid_from, r.valid_to, r.rate) for r in periods.collect()} == {
        (D(2021, 3, 1), D(2021, 3, 4), 1000), (D(2021, 3, 5), None, 1210)}
    logs = spark.createDataFrame([("l1", "p", "a1", D(2021, 3, 4), 2), ("l1", "p", "a1", D(2021, 3, 4), 2), ("l2", "p", "A1", D(2021, 3, 5), 1),
                                  ("l3", "p", "A1", D(2021, 2, 5), 4), ("l4", "p", "zz", D(2021, 3, 5), None)],
                                 "id string, project_id string, employee_id string, work_date date, work_hours int")
    assert {tuple(r) for r in workforce.project_labour_cost(logs, periods).collect()} == {
        ("p", D(2021, 3, 1), 3, 3210, 0), ("p", D(2021, 2, 1), 4, 0, 4)}


def test_texts_are_parsed_once(spark):
    """Each use of a parsed value would otherwise repeat the parsing."""
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    files = parse_records(spark.createDataFrame([(1, HEADER)], "file_id long, content string"))
    assert plan(files).count("regexp_extract_all") <= 2
    requests = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "[]")], "request_id long, requested_at timestamp, payload string")
    assert all(plan(part).count("from_json") == 1 for part in workforce.parse_rate_requests(requests))
