"""Car dealer jobs. Each takes the session and the folder holding the input tables.

Jobs that own tables write them into a `TableStore` (a new run folder under the shared
work folder unless one is passed) and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans import car_sales as car
from opsledger.sources.sales_export import enforce_schema, parse_records, without_faulty_files
from opsledger.sources.store import TableStore
from opsledger.sources.tables import read_table
from opsledger.operators import quality


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_sales_raw")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return car.parse_sales(_raw(spark, root))


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore.new_run(spark, job)


def car_sales_ingest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Check the export against its declared schema and store it as the raw sales table."""
    checked = enforce_schema(_raw(spark, root))
    return _store(spark, "car_sales_ingest", store).write(checked, "car_sales_raw")


def car_sales_csv_ingest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load whole CSV files as the raw sales table; a file with any fault is reported and adds nothing."""
    store = _store(spark, "car_sales_csv_ingest", store)
    rows, refused = without_faulty_files(store.write(parse_records(read_table(spark, root, "car_sales_csv")), "parsed_records"))
    store.write(refused, "refused_files")
    return store.write(rows, "car_sales_raw")


def customer_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return car.customer_purchase_history(_raw(spark, root))


def buyer_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    buyers = car.buyer_dimension(_parsed(spark, root))
    return _store(spark, "buyer_dimension", store).write(buyers, "buyers")


def origin_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    origins = car.origin_dimension(_parsed(spark, root))
    return _store(spark, "origin_dimension", store).write(origins, "origins")


def color_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    colors = car.color_dimension(_parsed(spark, root))
    return _store(spark, "color_dimension", store).write(colors, "colors")


def car_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the cars table and the rows whose description has no comma; fail on a repeated
    brand and model."""
    parsed = _parsed(spark, root)
    store = _store(spark, "car_dimension", store)
    car.assert_unique_cars(car.car_dimension(parsed))
    store.write(car.car_rejects(parsed), "car_rejects")
    return store.write(car.car_dimension(parsed), "cars")


def purchase_fact(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the purchases table and check that (car, buyer, date, colour) is unique."""
    purchases = car.purchase_fact(_parsed(spark, root))
    store = _store(spark, "purchase_fact", store)
    written = store.write(purchases, "purchases")
    check = quality.unique_violations(written, "purchases", "unique_car_buyer_date_color",
                                      ["car_id", "buyer_id", "date", "color_id"])
    store.write(check, "purchase_key_check")
    return written


def car_sales_model_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Whole load: the five tables, the rejects and the key report; returns the purchases
    with the values their ids stand for. Ids are hashes of natural keys, so a rerun writes
    the same ids. The tables are written aside, and become current together if their keys hold."""
    parsed = _parsed(spark, root)
    store = _store(spark, "car_sales_model_load", store)
    load = store.load()
    store.write(car.car_rejects(parsed), "car_rejects")
    buyers = load.write(car.buyer_dimension(parsed), "buyers")
    origins = load.write(car.origin_dimension(parsed), "origins")
    colors = load.write(car.color_dimension(parsed), "colors")
    cars = load.write(car.car_dimension(parsed), "cars")
    columns = dict.fromkeys([*car.PURCHASE_COLUMNS, *car.RESOLVED_COLUMNS])
    resolved = load.write(car.resolved_purchases(parsed).select(*columns), "purchases_resolved")
    purchases = load.write(resolved.select(*car.PURCHASE_COLUMNS), "purchases")
    report = store.write(car.model_key_checks(buyers, origins, colors, cars, purchases), "key_checks")
    quality.assert_no_violations(report, car.BLOCKING_RULES)
    load.publish()
    return resolved.select(*car.RESOLVED_COLUMNS)


def consumption_completeness(spark: SparkSession, root: str) -> DataFrame:
    return car.consumption_completeness(_raw(spark, root))


def brand_year_price(spark: SparkSession, root: str) -> DataFrame:
    return car.brand_year_price(car.resolved_purchases(_parsed(spark, root)))


def monthly_price(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    return car.monthly_price(car.resolved_purchases(_parsed(spark, root)), year)


def buyer_car_lists(spark: SparkSession, root: str) -> DataFrame:
    return car.buyer_car_lists(car.resolved_purchases(_parsed(spark, root)))


def origin_list_price_range(spark: SparkSession, root: str) -> DataFrame:
    return car.origin_list_price_range(car.resolved_purchases(_parsed(spark, root)))


def phone_prefix_buyers(spark: SparkSession, root: str, prefix: str = "+1") -> DataFrame:
    return car.phone_prefix_buyers(car.buyer_dimension(_parsed(spark, root)), prefix)


def unmatched_sales_report(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root)
    return car.unmatched_sales(parsed, car.purchase_fact(parsed))
