"""Hard negatives: rows of another label that are nearly, but not quite, as close to an anchor as its positives.

Closeness is the inner product. Anchors and rows are dealt into blocks, and each block of anchors meets
each block of rows in a task of its own. There the rows lie in buckets of similar length, each
with its coordinates in sorted lists. To reach the score needed so far, a row's direction must
be close to the anchor's, which bounds each of its coordinates: the rows within the feasible ranges of the
anchor's largest coordinates are looked up in the lists, and only those in all ranges are compared exactly.
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsledger.llm.common import ship
from opsledger.llm.vectors import in_steps, matrix, usable

ship(sys.modules[__name__])

BUCKET_ROWS = 1024
FOCUS = 3  # coordinates of the anchor whose lists are intersected
SLACK = 1e-9  # for rounding in the feasible ranges; the comparison itself is exact


class Bucket:
    """Rows of similar length, with a sorted list of each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.rows, self.ids, self.labels = rows, ids, labels
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.directions = rows / np.maximum(lengths, np.finfo(float).tiny)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Positions of all rows that may score `least`, or None if any may."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if least <= -reach:
            return None
        if least > reach * (1 + SLACK):
            return np.zeros(0, np.int64)
        apart = math.acos(max(-1.0, min(1.0, least / reach)))
        ranges = []
        for f in focus:
            angle = math.acos(max(-1.0, min(1.0, direction[f])))
            low = math.cos(min(math.pi, angle + apart)) - SLACK
            high = math.cos(max(0.0, angle - apart)) + SLACK
            column = self.sorted[:, f]
            start, end = column.searchsorted(low), column.searchsorted(high, "right")
            ranges.append((end - start, f, start, end, low, high))
        ranges.sort()
        size, f, start, end, _, _ = ranges[0]
        if size == len(self.rows):
            return None
        found = self.order[start:end, f]
        for size, f, _, _, low, high in ranges[1:]:
            if size < len(self.rows):
                values = self.directions[found, f]
                found = found[(values >= low) & (values <= high)]
        return found

    def scores(self, anchor: np.ndarray, found: np.ndarray | None) -> np.ndarray:
        if found is None:
            return self.rows @ anchor
        return self.rows[found] @ anchor if 4 * len(found) < len(self.rows) else (self.rows @ anchor)[found]


def buckets(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[Bucket]:
    """All rows, the longest first."""
    lengths = np.sqrt((rows.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i:i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
    return [Bucket(rows[p], lengths[p], ids[p], labels[p]) for p in parts]


class Best:
    """The first `size` rows by score, then id, among those scoring from `least` to `most`."""

    def __init__(self, size: int, least: float, most: float):
        self.size, self.least, self.most = size, least, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.least) & (scores <= self.most)
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            first = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.size:
                self.least = max(self.least, self.scores[-1])


def search(anchor: np.ndarray, own: int, label: int, same: bool, index: list[Bucket], wanted: list[Best]) -> None:
    """Offer to each of `wanted` all rows it may take, with the anchor's label or with another."""
    length = math.sqrt(float((anchor.astype(float) ** 2).sum()))
    direction = anchor / (length or 1.0)
    focus = np.argsort(-np.abs(direction))[:FOCUS]
    for bucket in index:
        found = bucket.candidates(direction, focus, length, min(w.least for w in wanted))
        if found is not None and not len(found):
            continue
        scores = bucket.scores(anchor, found)
        ids, labels = (bucket.ids, bucket.labels) if found is None else (bucket.ids[found], bucket.labels[found])
        allowed = ((labels == label) == same) & (ids != own)
        scores, ids = scores[allowed], ids[allowed]
        for best in wanted:
            best.offer(scores, ids)


def _meet(anchors: pa.Table, rows: pa.Table, size: int, shares: tuple[int, int] | None, schema: pa.Schema) -> pa.Table:
    """Best partners of a block of anchors in a block of rows: positives, or negatives if `shares` are given."""
    if not anchors.num_rows or not rows.num_rows:
        return schema.empty_table()
    width = max([int(np.diff(steps.combine_chunks().offsets.to_numpy()).max(initial=0))
                 for steps in (anchors["steps"], rows["row_steps"])])
    ours, theirs = matrix(anchors["steps"], width), matrix(rows["row_steps"], width)
    if width * float(np.abs(ours).max(initial=0)) * float(np.abs(theirs).max(initial=0)) < 2 ** 53:
        ours, theirs = ours.astype(float), theirs.astype(float)  # still exact, and faster
    ids, labels = rows["row_id"].to_numpy(), rows["row_label"].to_numpy()
    if shares is None:
        groups = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
        indexes = {label: buckets(theirs[at], ids[at], labels[at]) for label, at in groups.items()}
    else:
        everything = buckets(theirs, ids, labels)
    out: dict[str, list] = {"at": [], "place": [], "partner": [], "score": []}
    for at, (own, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
        if shares is None:
            wanted, index = {0: Best(size, -math.inf, math.inf)}, indexes.get(label, [])
        else:
            scores = anchors["positives"][at].values.field("score").to_pylist()
            limits = {place: (-(-shares[0] * s // 100), shares[1] * s // 100) for place, s in enumerate(scores)}
            wanted = {place: Best(size, *limit) for place, limit in limits.items() if limit[0] <= limit[1]}
            index = everything
        if wanted:
            search(ours[at], own, label, shares is None, index, list(wanted.values()))
        for place, best in wanted.items():
            out["at"] += [at] * len(best.ids)
            out["place"] += [place] * len(best.ids)
            out["partner"] += best.ids.tolist()
            out["score"] += best.scores.astype(np.int64).tolist()
    found = anchors.drop_columns(["block", "shard"]).take(pa.array(out["at"], pa.int64()))
    for name, kind in (("place", pa.int32()), ("partner", pa.int64()), ("score", pa.int64())):
        found = found.append_column(name, pa.array(out[name], kind))
    return found


def _first(partners: DataFrame, size: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "partner")
    return partners.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   shares: tuple[int, int] = (50, 95), per_unit: int = 256, block_anchors: int = 4096,
                   block_rows: int = 8192) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has vec_id, label and embedding; others are ignored. Components are taken in steps of
    1/`per_unit`, rounded down, and a score is the whole-number inner product. An anchor's
    positives are its `positives` best rows of the same label. For each one, the `negatives` best rows
    of other labels are returned that score from shares[0] to shares[1] per cent of it. Ties go to
    the smaller vec_id, and an anchor is no partner of rows with its own vec_id.

    Rows without a label or vector, or with a missing or infinite number in it, take no part.
    Shorter vectors end in zeros. Rows that are repeated count as often, but repeated anchors once.
    Anchors without positives or negatives have no rows, and empty tables give none.
    """
    points = usable(vectors).filter("label is not null and vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), in_steps("embedding", per_unit).alias("steps"),
        is_anchor.alias("is_anchor"))
    n, n_anchors = points.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, shards = math.ceil(n_anchors / block_anchors) or 1, math.ceil(n / block_rows) or 1

    # Names of their own: both sides of a cogroup come from one table, and Spark must not mix them up.
    rows = points.select(*[F.col(name).alias(f"row_{name.removeprefix('vec_')}") for name in ("vec_id", "label", "steps")]) \
        .withColumn("shard", F.floor(F.rand(1) * shards).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .groupBy("block", "shard")

    def partners(anchors: DataFrame, size: int, shares: tuple[int, int] | None) -> DataFrame:
        schema = StructType([*anchors.schema, *StructType.fromDDL("place int, partner long, score long")])
        dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return dealt.groupBy("block", "shard").cogroup(rows).applyInArrow(
            partial(_meet, size=size, shares=shares, schema=to_arrow_schema(schema)), schema)

    anchors = points.filter("is_anchor").drop("is_anchor").distinct()
    near = _first(partners(anchors, positives, None), positives, "vec_id", "label", "steps")
    near = near.groupBy("vec_id", "label", "steps").agg(F.sort_array(F.collect_list(F.struct("rank", "partner", "score"))).alias("positives"))
    far = partners(near, negatives, shares).withColumn("anchor", F.xxhash64("label", "steps")).withColumn(
        "positive", F.get("positives", "place")).drop("steps", "positives")
    return _first(far, negatives, "vec_id", "anchor", "place").select(
        F.col("vec_id").alias("anchor_id"), F.col("positive.partner").alias("positive_id"), "rank",
        F.col("partner").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"))
