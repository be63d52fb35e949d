"""Column-by-column comparison of two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.compare import verdict


def compare_tables(left: DataFrame, right: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """(key..., column, verdict): left against right for every key present in both.

    The verdict is "Less", "Greater" or "Equal", NULL when either value is NULL. Each side
    holds one row per key; the join is on the key, so it shuffles once per side.
    """
    l = left.select(*key, *[F.col(c).alias(f"_l_{c}") for c in columns])
    r = right.select(*key, *[F.col(c).alias(f"_r_{c}") for c in columns])
    pairs = l.join(r, key)
    verdicts = F.array(*[F.struct(F.lit(c).alias("column"),
                                  verdict(F.col(f"_l_{c}"), F.col(f"_r_{c}")).alias("verdict")) for c in columns])
    return pairs.select(*key, F.explode(verdicts).alias("_v")).select(*key, "_v.column", "_v.verdict")
