"""Row selection operators built on aggregates that combine map-side.

`max_by`/`min_by` keep one partial result per key in each task before the shuffle, so a key
holding a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | str) -> DataFrame:
    """One row per key: the row with the greatest `order` (ties: any of them)."""
    order = [order] if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ordering struct."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (a broadcast of one row)."""
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
            .drop(key))


def computed_once(value: Column) -> Column:
    """`value` as a column that later steps read instead of computing it again.

    Spark copies an expression into each place that uses it, but never moves one past a generator.
    """
    return F.explode(F.array(value))
