"""Compare a Spark result with rows from another engine, as multisets of normalised rows.

Used by the tests to check jobs against their reference SQL.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (float, Decimal)):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalised(rows, columns: list[str], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(row[c], digits) for c in columns) for row in rows)


def diff_spark_with_rows(df: DataFrame, other_rows: list[dict], columns: list[str] | None = None,
                         digits: int = 6, limit: int = 5) -> list[str]:
    """Differences between the DataFrame and the rows (empty when equal as multisets)."""
    columns = columns or df.columns
    mine = normalised([r.asDict() for r in df.collect()], columns, digits)
    theirs = normalised(other_rows, columns, digits)
    problems = []
    only_mine = mine - theirs
    only_theirs = theirs - mine
    if only_mine or only_theirs:
        problems.append(f"{sum(only_mine.values())} rows only in Spark, {sum(only_theirs.values())} only in the other")
        problems += [f"  spark: {r}" for r in list(only_mine)[:limit]]
        problems += [f"  other: {r}" for r in list(only_theirs)[:limit]]
    return problems
