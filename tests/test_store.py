"""Output tables: reruns into the same store add nothing twice and keep ids stable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opsledger.jobs import cafes, car_sales, workforce
from opsledger.sources.store import TableStore


def test_reruns_into_one_store_add_nothing_twice(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    store = TableStore(spark, f"{scratch}/store")
    first = sorted(workforce.validate_work_entries(spark, root, store).collect())
    added = store.read("work_log_additions").count()
    second = sorted(workforce.validate_work_entries(spark, root, store).collect())
    assert first == second and store.read("work_log_additions").count() == added

    workforce.close_projects(spark, root, store)
    booked = store.read("work_log_additions").count()
    workforce.close_projects(spark, root, store)
    assert store.read("work_log_additions").count() == booked > added


def test_model_load_gives_the_same_ids_in_a_new_run(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    one = TableStore(spark, f"{scratch}/one")
    two = TableStore(spark, f"{scratch}/two")
    car_sales.car_sales_model_load(spark, root, one)
    car_sales.car_sales_model_load(spark, root, two)
    for table in ("buyers", "origins", "colors", "cars", "purchases"):
        assert sorted(one.read(table).collect()) == sorted(two.read(table).collect()), table


def test_replayed_batch_rewrites_only_its_folder_and_newest_row_wins(spark, scratch):
    store = TableStore(spark, f"{scratch}/log")
    rows = lambda data: spark.createDataFrame(data, "k int, v string")
    store.append_batch(rows([(1, "a"), (2, "a")]), "log", 0)
    store.append_batch(rows([(2, "b")]), "log", 1)
    store.append_batch(rows([(2, "b"), (3, "b")]), "log", 1)  # a replay of batch 1
    assert store.read_batches("log").count() == 4
    assert sorted((r.k, r.v) for r in store.read_latest("log", ["k"]).collect()) == [(1, "a"), (2, "b"), (3, "b")]


def _feeds(spark, tables, folder):
    """Write made-up feeds as the input folder of one load."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_second_load_updates_the_menus(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    feed = lambda rows: spark.createDataFrame(rows, "cafe_name string, menu string, day string").selectExpr(
        "cafe_name", "menu", "timestamp(day) AS updated_at")
    first = _feeds(spark, {"cafe_menus": feed([("a", "1", "2023-01-01"), ("b", "1", "2023-01-01")])}, f"{scratch}/1")
    second = _feeds(spark, {"cafe_menus": feed([("b", "2", "2023-02-01"), ("c", "1", "2023-02-01")])}, f"{scratch}/2")
    cafes.menu_latest_upsert(spark, first, store)
    for _ in range(2):  # repeating a load adds nothing
        cafes.menu_latest_upsert(spark, second, store)
        assert sorted((r.cafe_name, r.menu) for r in store.read("menus").collect()) == [("a", "1"), ("b", "2"), ("c", "1")]


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write(spark.range(3), "t")
    with pytest.raises(Exception):
        store.write(spark.range(3).selectExpr("raise_error('refused') AS id"), "t")
    assert store.read("t").count() == 3
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_tables_of_a_load_become_current_together(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write(spark.range(1), "a")
    load = store.load()
    assert load.write(spark.range(2), "a").count() == 2 and load.write(spark.range(2), "b").count() == 2
    assert store.read("a").count() == 1
    load.publish()
    assert store.read("a").count() == store.read("b").count() == 2
    store.write(spark.range(3), "a")
    assert store.read("a").count() == 3


def _without_key(spark, source, target, tables, table, column, row):
    """Copy input tables; in one row of `table`, a key column becomes NULL."""
    for name in tables:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == table:
            df = df.withColumn(column, F.when(~F.expr(row), F.col(column)))
        df.write.parquet(f"{target}/{name}.parquet")


def test_a_load_with_a_missing_key_publishes_nothing(spark, data_dir, scratch):
    root, bad, store = str(data_dir / "sf0.001"), f"{scratch}/bad", TableStore(spark, f"{scratch}/store")
    bought = car_sales.car_sales_model_load(spark, root, store).first().purchase_id
    tables = ("buyers", "origins", "colors", "cars", "purchases", "purchases_resolved")
    before = {t: store.current(t) for t in tables}
    _without_key(spark, root, bad, ["car_sales_raw"], "car_sales_raw", "id", f"id = {bought}")
    with pytest.raises(ValueError, match="pk_purchase_id=1"):
        car_sales.car_sales_model_load(spark, bad, store)
    assert {t: store.current(t) for t in tables} == before

    sold = cafes.cafe_model_load(spark, root, store).first()
    tables = ("venues", "managers", "work_dates", "sales")
    before = {t: store.current(t) for t in tables}
    row = f"cafe_name = '{sold.name}' and report_date = date'{sold.sales_date}'"
    _without_key(spark, root, bad, ["cafe_reports", "cafe_menus"], "cafe_reports", "report_date", row)
    with pytest.raises(ValueError, match="pk_date_venue=1"):
        cafes.cafe_model_load(spark, bad, store)
    assert {t: store.current(t) for t in tables} == before
