"""Which nodes can be reached from which, and in how few steps.

There may be as many such pairs as nodes squared, so what happens to each pair decides the cost. While the links are few
enough for tasks to hold, every task follows them from its own nodes, and no pair is ever shuffled or
stored. More links than that are followed by repeated joins.
"""

from __future__ import annotations

import sys
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.sources.store import TableStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks hold up to so many links, 4 bytes each, and the names of their nodes.
HELD_LINKS = 1 << 20
# So many nodes make a task.
TASK_NODES = 256


def shortest_chains(links: DataFrame, store: TableStore, table: str, held_links: int = HELD_LINKS) -> DataFrame:
    """Return start, end and steps for every ordered pair of different nodes joined by a chain of `links`.

    `links` has the columns start and end, of one type. They are stored without repeats, and followed in tasks if there are
    no more than `held_links`, else by joins.
    """
    store.append_batch(links.select("start", "end").filter("start <> end").distinct(), table, 1)
    found = store.read_batches(table)
    return _followed_in_tasks(found) if found.count() <= held_links else _followed_by_joins(found, store, table)


def _followed_in_tasks(links: DataFrame) -> DataFrame:
    pairs = links.select("start", "end").toArrow()
    codes = pa.chunked_array(pairs["start"].chunks + pairs["end"].chunks, pairs["start"].type).combine_chunks().dictionary_encode()
    starts, ends = np.split(codes.indices.to_numpy(), 2)
    offsets = np.append(0, np.cumsum(np.bincount(starts, minlength=len(codes.dictionary))))
    follow = partial(_follow, offsets=offsets, ends=ends[np.argsort(starts)], names=codes.dictionary)
    kind = links.schema["start"].dataType.simpleString()
    nodes = links.sparkSession.range(0, len(codes.dictionary), 1, len(codes.dictionary) // TASK_NODES + 1)
    return nodes.mapInArrow(follow, f"start {kind}, end {kind}, steps int")


def _follow(batches: Iterator[pa.RecordBatch], offsets: np.ndarray, ends: np.ndarray, names: pa.Array) -> Iterator[pa.RecordBatch]:
    """All nodes reached from each given one; the links of node i lead to ends[offsets[i]:offsets[i + 1]]."""
    for start in (node for batch in batches for node in batch.column(0).to_pylist()):
        steps = np.zeros(len(names), np.int32)
        steps[start] = -1
        last, step = np.array([start]), 0
        while len(last):
            step += 1
            counts = offsets[last + 1] - offsets[last]
            at = np.arange(counts.sum()) + np.repeat(offsets[last + 1] - np.cumsum(counts), counts)
            last = np.unique(ends[at][steps[ends[at]] == 0])
            steps[last] = step
        reached = np.flatnonzero(steps > 0)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(np.full(len(reached), start))), names.take(pa.array(reached)),
                                          pa.array(steps[reached])], names=["start", "end", "steps"])


def _followed_by_joins(found: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Each round extends only the pairs found in the round before and keeps those not found earlier, so cycles end
    by themselves. Rounds are stored one by one, and there are as many as the longest of the shortest chains has steps.
    """
    steps, after = 1, found.select(F.col("start").alias("end"), F.col("end").alias("_next"))
    while not found.filter(F.col("batch") == steps).isEmpty():
        longer = found.filter(F.col("batch") == steps).join(after, "end").select("start", F.col("_next").alias("end"))
        new = longer.filter("start <> end").distinct().join(found, ["start", "end"], "left_anti")
        steps += 1
        store.append_batch(new, table, steps)
        found = store.read_batches(table)
    return found.select("start", "end", F.col("batch").cast("int").alias("steps"))
