"""Declared schemas of the raw input tables and a reader that enforces them.

Each input lives as Parquet under one folder: `<root>/<name>.parquet` (a file or a folder of
part files). Reading with the declared schema skips schema inference and fails fast when a
feed changes a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()
_F = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POINT = T.StructType([T.StructField("lon", _F), T.StructField("lat", _F)])

SCHEMAS: dict[str, T.StructType] = {
    # Car dealer export: one row per sale.
    "car_sales_raw": _schema(
        ("id", _L), ("auto", _S), ("gasoline_consumption", T.DecimalType(3, 1)),
        ("price", T.DecimalType(12, 5)), ("date", _D), ("person", _S), ("phone", _S),
        ("discount", _I), ("brand_origin", _S)),
    # The export's files as they arrive: one whole CSV file per row.
    "car_sales_csv": _schema(("file_id", _L), ("content", _S)),
    # Cafe chain: daily report rows, menu feed and the city districts.
    "cafe_reports": _schema(
        ("report_date", _D), ("cafe_name", _S), ("type", _S), ("avg_check", T.DecimalType(18, 2)),
        ("manager", _S), ("manager_phone", _S), ("longitude", _F), ("latitude", _F),
        ("loaded_at", _TS)),
    "cafe_menus": _schema(("cafe_name", _S), ("menu", _S), ("updated_at", _TS)),
    "districts": _schema(("district_name", _S),
                         ("district_geom", T.ArrayType(T.ArrayType(POINT)))),
    # Staffing office.
    "employees": _schema(("id", _S), ("name", _S), ("rate", _I), ("hired_on", _D)),
    "projects": _schema(("id", _S), ("name", _S), ("is_active", _B), ("estimated_time", _I)),
    "work_logs": _schema(
        ("id", _S), ("employee_id", _S), ("project_id", _S), ("work_date", _D),
        ("work_hours", _I), ("required_review", _B), ("is_paid", _B), ("logged_at", _TS)),
    "work_entries": _schema(
        ("entry_id", _L), ("employee_id", _S), ("project_id", _S), ("work_date", _D),
        ("hours", _I), ("submitted_at", _TS)),
    "close_requests": _schema(("request_id", _L), ("project_id", _S), ("requested_at", _TS)),
    "rate_requests": _schema(("request_id", _L), ("requested_at", _TS), ("payload", _S)),
    # Event feeds.
    "posts": _schema(("post_id", _L), ("created_at", _TS), ("author_id", _L), ("received_at", _TS)),
    "dividends": _schema(("client_id", _L), ("dividend_time", _TS), ("amount", T.DecimalType(18, 2))),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table `name` under `root` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Inputs:
    """Lazy access to the input tables under one folder: `Inputs(spark, root).work_logs`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
