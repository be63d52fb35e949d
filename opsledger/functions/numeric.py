"""Exact decimal arithmetic helpers.

Spark's `avg` on decimals rounds the quotient at the input scale plus four, which can round
twice on the way to two places. These helpers divide the exact sum by the count at a scale
of at least twelve digits, so rounding half away from zero to two places is exact for any
group smaller than about 10^10 rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: the exact decimal sum of `col` (NULLs skipped)."""
    return F.sum(_c(col).cast(f"decimal(28,{scale})"))


def exact_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Row expression: total / count, NULL when count is 0 or NULL."""
    total, count = _c(total), _c(count)
    return F.when(count > 0, total.cast(f"decimal(28,{scale})") / count.cast("decimal(18,0)"))


def mean_rounded(col: Column | str, digits: int = 2, scale: int = 2) -> Column:
    """Aggregate: the mean of `col` (NULLs skipped) rounded half away from zero."""
    return F.round(exact_mean(exact_sum(col, scale), F.count(_c(col)), scale), digits)


def share_rounded(part: Column, whole: Column, digits: int = 2) -> Column:
    """part / whole of two counts, computed exactly and rounded half away from zero."""
    return F.round(part.cast("decimal(20,0)") / whole.cast("decimal(20,0)"), digits)


def percent_factor(percent: Column | int | Decimal) -> Column:
    """1 + percent / 100 as an exact decimal."""
    if isinstance(percent, Column):
        return F.lit(1) + percent.cast("decimal(12,4)") / F.lit(100)
    return F.lit(Decimal(100) + Decimal(percent)) / F.lit(Decimal(100))
