"""The dealer's sales export: read under its declared schema and refuse malformed values.

The export arrives as CSV with a header and the text `null` for missing values, or as
Parquet. Either way every column is checked against its declared type before anything is
stored, so a single unreadable value fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators.rows import computed_once
from opsledger.sources.tables import SCHEMAS

SALES_SCHEMA = SCHEMAS["car_sales_raw"]


def read_sales_csv(spark: SparkSession, path: str, null_token: str = "null") -> DataFrame:
    """Read the CSV export; a malformed value fails the read."""
    return spark.read.csv(path, schema=SALES_SCHEMA, header=True, nullValue=null_token,
                          mode="FAILFAST", enforceSchema=False)


def enforce_schema(df: DataFrame, schema=SALES_SCHEMA) -> DataFrame:
    """Cast every declared column to its type; a value that cannot be cast fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        typed = src.try_cast(field.dataType)
        cols.append(F.when(src.isNotNull() & typed.isNull(),
                           F.raise_error(F.concat(F.lit(f"malformed {field.name}: "), src.cast("string"))))
                    .otherwise(typed).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# One field with the start of what follows it excluded: quoted (doubled quotes stand for one), plain or empty.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n][^,\n]*+|)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+\r?\n"


def _records(content: Column) -> Column:
    return F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0))


def _ended(content: Column) -> Column:
    return F.when(content.endswith("\n") | (content == ""), content).otherwise(F.concat(content, F.lit("\n")))


def _value(field: Column) -> Column:
    """Text of one field; only a null without quotes is missing."""
    quoted = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), quoted).when(field != "null", field)


def parse_records(files: DataFrame) -> DataFrame:
    """All records of whole CSV files, each value under its declared type, with what is wrong with them.

    A file without records has one row in which only file_id and `_torn` may be set.
    """
    text = files.select("file_id", _ended(F.coalesce("content", F.lit(""))).alias("text"))
    split = text.select("file_id", F.length("text").alias("size"), computed_once(_records(F.col("text"))).alias("records"))
    covered = F.aggregate("records", F.lit(0), lambda n, r: n + F.length(r))
    after_header = F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))
    whole = split.select("file_id", computed_once(F.struct((covered != F.col("size")).alias("torn"), after_header.alias("records"))).alias("file"))
    records = whole.select("file_id", F.col("file.torn").alias("_torn"), F.explode_outer("file.records").alias("record"))
    line = F.concat(F.lit(","), F.regexp_replace("record", r"\r?\n\z", ""))
    fields = records.select("file_id", "_torn", computed_once(F.regexp_extract_all(line, F.lit(f",({_FIELD})"), F.lit(1))).alias("fields"))
    values = F.transform("fields", _value)
    texts = fields.select("file_id", "_torn", F.col("fields").isNull().alias("_none"), F.size("fields").alias("_size"),
                          computed_once(values).alias("_values"))
    typed, unreadable = [], F.lit(False)
    for i, field in enumerate(SALES_SCHEMA.fields):
        text = F.get("_values", F.lit(i))
        value = text.try_cast(field.dataType)
        if field.dataType.typeName() == "date":
            value = F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), value)
        typed.append(value.alias(field.name))
        unreadable = unreadable | (text.isNotNull() & value.isNull())
    return texts.select("file_id", "_torn", "_none", (F.col("_size") != len(SALES_SCHEMA)).alias("_short"),
                        unreadable.alias("_unreadable"), *typed)


def without_faulty_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, refused) of parsed records, which are read several times and best stored before.

    A file is refused whole, with a reason, if its quotes don't match, a record has not one field for every
    column, a value does not fit its column, or an id is missing or repeated in it. `refused` has file_id and reason.
    """
    ids = rows.filter("not _none").groupBy("file_id", "id").agg(F.count("*").alias("n"))
    bad_ids = ids.filter("id is null or n > 1").select("file_id", F.lit("missing or repeated id").alias("reason"))
    faults = rows.select("file_id", F.when(F.col("_torn"), "unmatched quotes").when(~F.col("_none") & F.col("_short"), "wrong number of fields")
                         .when(F.col("_unreadable"), "unreadable value").alias("reason")).filter("reason is not null")
    refused = faults.union(bad_ids).groupBy("file_id").agg(F.max("reason").alias("reason"))
    good = rows.filter("not _none").join(refused, "file_id", "left_anti")
    return good.select("file_id", *SALES_SCHEMA.names), refused
