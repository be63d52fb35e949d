"""Whitening of embeddings: centred, turned onto their principal components, scaled to variance one.

One pass adds up the components, a second one the products of the centred rows, each partition by
itself. What reaches the driver is one matrix of the size of a vector squared. Its leading
eigenvalues come from Householder reflections to three diagonals and bisection by Sturm counts, their
vectors from inverse iteration, with those of a cluster made orthogonal to each other. The
projection is then sent to all rows.
"""

from __future__ import annotations

import sys
from functools import partial
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship
from opsledger.llm.vectors import in_steps, matrix, usable

ship(sys.modules[__name__])

TINY = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, second diagonal and the turn q for which q.T @ a @ q has only these, by Householder reflections."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues(diagonal: np.ndarray, beside: np.ndarray, leading: int) -> np.ndarray:
    """The `leading` largest eigenvalues, falling, by bisection of all of them at once.

    The signs of a Sturm sequence at x tell how many eigenvalues are less than x.
    """
    reach = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low = np.full(leading, (diagonal - reach).min())
    high = np.full(leading, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(leading)  # this many are less than or equal to the eigenvalue
    least = max(np.abs(low[0]), np.abs(high[0])) * TINY ** 2 + np.finfo(float).tiny
    for _ in range(120):
        middle = (low + high) / 2
        less, ratio = np.zeros(leading, int), np.ones(leading)
        for i, d in enumerate(diagonal):
            ratio = d - middle - (beside[i - 1] ** 2 / ratio if i else 0)
            ratio = np.where(np.abs(ratio) < least, -least, ratio)
            less += ratio < 0
        above = less >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration.

    Those of close eigenvalues would all turn into one, so each is kept orthogonal to the
    ones before it in its cluster.
    """
    n, scale = len(diagonal), max(np.abs(values).max(), np.finfo(float).tiny)
    full = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    found, first = np.zeros((n, len(values))), 0
    draw = np.random.default_rng(1)
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            first = i
        cluster = found[:, first:i]
        # A little off the eigenvalue, and further for each equal one, so that the equations can be solved.
        shifted = full - (value + (i - first + 1) * 4 * TINY * scale) * np.eye(n)
        vector = draw.standard_normal(n)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, i] = vector
    return found


def components(covariance: np.ndarray, at_most: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues and, as columns, their unit eigenvectors; directions without variance are left out."""
    leading = min(at_most, len(covariance))
    if not leading or not np.trace(covariance):
        return np.zeros(0), np.zeros((len(covariance), 0))
    diagonal, beside, turn = tridiagonal(covariance)
    values = eigenvalues(diagonal, beside, leading)
    values = values[values > len(covariance) * TINY * values[0] * 16]
    return values, turn @ eigenvectors(diagonal, beside, values)


def _products(batches: Iterator[pa.RecordBatch], change: Callable[[np.ndarray], np.ndarray],
              width: int) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        rows = change(matrix(batch.column(0), width))
        total = total + rows.T @ rows
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "sums"])


def mean_products(steps: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int, size: int, n: int) -> np.ndarray:
    """Mean over all rows of the outer product of `change(row)`, `size` numbers long, with itself."""
    parts = steps.select("steps").mapInArrow(partial(_products, change=change, width=width), "row int, sums array<double>")
    sums = parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]).alias(str(i)) for i in range(size)])
    found = np.zeros((size, size))
    for row in sums.collect():
        found[row[0]] = row[1:]
    return found / n


def _whiten(batches: Iterator[pa.RecordBatch], total: np.ndarray, n: int, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = matrix(batch.column(1), len(total))
        off = [n * steps[:, i] - total[i] for i in range(len(total))]
        if len(total) * max([float(np.abs(o).max(initial=0)) for o in off], default=0) ** 2 < 2 ** 62:
            deviation = sum((o * o for o in off), np.zeros(len(steps), np.int64)).tolist()
        else:
            exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, total)) for row in steps]
            deviation = [d if d < 2 ** 63 else None for d in exact]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(deviation, pa.int64()), pa.array(list((steps - total / n) @ turn), pa.list_(pa.float64()))],
            names=["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, at_most: int = 32, per_unit: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Return vec_id, n, deviation, whitened, explained and identity_error for each usable row.

    Components are taken in steps of 1/`per_unit`, plus `shift`, as whole numbers x. All usable
    rows, n of them, are the fit list: S are the sums of x over it. `deviation` is the
    sum over dimensions of (n*x-S)^2, exact, or missing if it leaves 64 bits. `whitened` holds the
    coordinates on up to `at_most` principal components, scaled to variance one, and
    `explained` each one's share of the whole variance. `identity_error` tells how far the
    covariance of `whitened` over all rows is from the identity, at most.

    Rows without a vector, or with a missing or infinite number in it, are left out. Shorter
    vectors end in zeros. Directions in which the rows don't differ have no component, so a table
    of equal rows has empty lists. Repeated rows count as often as they occur.
    """
    steps = usable(vectors).select("vec_id", in_steps("embedding", per_unit, shift).alias("steps"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    width, n = steps.agg(F.max(F.size("steps")), F.count("*")).first()
    width = width or 0
    sums = steps.agg(F.lit(0), *[F.sum(F.coalesce(F.get("steps", F.lit(i)), F.lit(0))) for i in range(width)]).first()[1:]
    total = np.array(sums, np.int64)
    mean = total / max(n, 1)
    covariance = mean_products(steps, lambda x: x - mean, width, width, n) if width else np.zeros((0, 0))
    values, turn = components(covariance, at_most)
    turn = turn / np.sqrt(values)
    error = 0.0
    if len(values):
        error = float(np.abs(mean_products(steps, lambda x: (x - mean) @ turn, width, len(values), n) - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    projected = steps.mapInArrow(partial(_whiten, total=total, n=n, turn=turn),
                                 f"vec_id {kind}, deviation long, whitened array<double>")
    return projected.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                            explained.alias("explained"), F.lit(error).alias("identity_error"))
