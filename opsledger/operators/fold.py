"""Ordered fold of percentage rate changes.

Each change sets rate := round_half_up(max(500, (1 + pct/100) * rate)). Because of the floor
and the rounding after every step the changes do not commute or compose, so each key is
folded in order. Rows are hash-partitioned by key and sorted within partitions; a pandas
iterator then walks each partition once, carrying only the current key and rate between
Arrow batches. A key with millions of changes therefore streams through one task in
bounded memory instead of being gathered into one array.
"""

from __future__ import annotations

import sys

from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ONE = Decimal(1)
_HUNDRED = Decimal(100)


def step_rate(rate: int | None, pct: Decimal | None, floor: int) -> int | None:
    """One change: NULL in, NULL out; below the floor becomes the floor; round half up."""
    if rate is None or pct is None:
        return None
    value = (_ONE + Decimal(pct) / _HUNDRED) * Decimal(int(rate))
    if value < floor:
        value = Decimal(floor)
    return int(value.quantize(_ONE, rounding=ROUND_HALF_UP))


def _fold_partition(batches: Iterator[pd.DataFrame], key: str, start: str, change: str,
                    out: str, floor: int) -> Iterator[pd.DataFrame]:
    current_key = object()
    rate = None
    for pdf in batches:
        keys = pdf[key].tolist()
        starts = pdf[start].tolist()
        changes = pdf[change].tolist()
        rates, befores = [], []
        for k, s, c in zip(keys, starts, changes):
            if k != current_key:
                current_key = k
                rate = None if s is None or pd.isna(s) else int(s)
            befores.append(rate)
            rate = step_rate(rate, None if c is None or pd.isna(c) else c, floor)
            rates.append(rate)
        yield pdf.assign(**{out: pd.array(rates, dtype="Int64"),
                            f"{out}_before": pd.array(befores, dtype="Int64")})


def ordered_rate_fold(changes: DataFrame, key: str, order: list[str], start: str, change: str,
                      out: str = "rate", floor: int = 500) -> DataFrame:
    """Fold `change` percentages per `key` in `order`, starting from column `start`.

    Returns the input rows with `out`, the rate right after each change, and `<out>_before`.
    """
    ordered = changes.repartition(key).sortWithinPartitions(key, *order)
    schema = T.StructType(ordered.schema.fields + [T.StructField(out, T.LongType(), True),
                                                   T.StructField(f"{out}_before", T.LongType(), True)])
    folded = ordered.mapInPandas(
        partial(_fold_partition, key=key, start=start, change=change, out=out, floor=floor), schema)
    return (folded.withColumn(out, folded[out].cast("int"))
            .withColumn(f"{out}_before", folded[f"{out}_before"].cast("int")))
