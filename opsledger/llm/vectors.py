"""What the operators on embeddings share: which rows take part, and vectors in whole numbers."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship

ship(sys.modules[__name__])

# Whole-number components are held within this, so that no sum over 64 products leaves 64 bits.
LARGEST = 1 << 28


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.filter(F.col(column).isNotNull() & finite)


def in_steps(column: str, per_unit: int, shift: int = 0) -> Column:
    """Each component in steps of 1/`per_unit`, rounded down, plus `shift`."""
    def step(x: Column) -> Column:
        wide = F.floor(x.cast("double") * F.lit(float(per_unit)))
        return F.greatest(F.least(wide, F.lit(LARGEST)), F.lit(-LARGEST)) + F.lit(shift).cast("long")
    return F.transform(column, step)


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
