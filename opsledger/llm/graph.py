"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import stored


def _largest_first(edges: DataFrame) -> DataFrame:
    """Each edge once, with the larger end in `a` and the smaller in `b`."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").filter("other > node")
            .select(F.col("other").alias("a"), F.least("least", "node").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that has an edge; component is its smallest node.

    `edges` has two columns of one orderable type. The nodes are moved towards the smallest
    one in alternating star steps, which takes a number of steps logarithmic in the size of
    the largest component, chains included. Each step is one aggregation and one join, and
    is stored, so no component is ever gathered in one task. Without edges the result is empty.
    """
    now = stored(_largest_first(edges.toDF("a", "b")), "edges")
    while True:
        after = stored(_largest_first(_small_star(_largest_first(_large_star(now)))), "edges")
        if _digest(after) == _digest(now):
            return after.toDF("node", "component").union(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        now = after


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("sum(pmod(xxhash64(b, a), 1000000007))")).first())
