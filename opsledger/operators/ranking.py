"""Ranking operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.operators.rows import attach_scalars


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """At most `n` rows per group, by `order`.

    The rank filter sits directly on the window, so Spark plans a group limit on each task
    before the shuffle and a group never moves more than `n` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def extremes_with_ties(df: DataFrame, value: str, which: str = "both") -> DataFrame:
    """Rows whose `value` equals the smallest and/or the largest over the whole frame."""
    stats = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = attach_scalars(df, stats)
    cond = {"min": F.col(value) == F.col("_lo"), "max": F.col(value) == F.col("_hi"),
            "both": (F.col(value) == F.col("_lo")) | (F.col(value) == F.col("_hi"))}[which]
    return joined.filter(cond).drop("_lo", "_hi")
