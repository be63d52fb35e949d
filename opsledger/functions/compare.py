"""Three-way comparison verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def verdict(left: Column, right: Column) -> Column:
    """"Less", "Greater" or "Equal" for left against right; NULL when either is NULL.

    Works for any orderable type: numbers, text (code point order), dates, timestamps
    and arrays (element by element, a shorter prefix first).
    """
    return (F.when(left.isNull() | right.isNull(), F.lit(None).cast("string"))
            .when(left < right, "Less")
            .when(left > right, "Greater")
            .otherwise("Equal"))
