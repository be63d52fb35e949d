"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint sums up a document's word shingles in 64 bits. Two fingerprints within
`max_bits` bits are linked, and linked documents form a group. Candidates come from blocks:
with s segments and at most d differing bits, at least s - d segments are equal, so
fingerprints that share such a set of segments meet in one block. A pair then has to pass the
pigeonring condition before its full distance is computed: some chain of consecutive segments
must keep its running difference within the proportional budget l * d / s at every length l.
"""

from __future__ import annotations

import math
import sys
from functools import partial
from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, stored, utf8
from opsledger.llm.graph import connected_components

ship(sys.modules[__name__])

# A block with more fingerprints is dealt into parts of about this size, compared part by part.
PART = 2000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, repeats included; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64,
                             count=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "bits"])


def segment_bounds(segments: int) -> list[tuple[int, int]]:
    """Start and width of each segment of a 64-bit fingerprint, as even as can be."""
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def segments_for(count: int, max_bits: int, bits: int = 64) -> int:
    """Segments so that blocks hold a few unrelated fingerprints at most, whatever their count.

    Every choice finds the same pairs; more segments make blocks smaller and more numerous.
    """
    need = math.log2(max(count, 2)) + 2
    segments = max_bits + 1
    while bits * (segments - max_bits) / segments < need and segments < 4 * max_bits + 1:
        segments += 1
    return segments


def on_ring(differing: np.ndarray, bounds: list[tuple[int, int]], max_bits: int) -> np.ndarray:
    """Which rows of XORed fingerprints have a start segment whose chains all stay within budget."""
    count = len(bounds)
    parts = np.stack([np.bitwise_count((differing >> np.uint64(at)) & np.uint64((1 << width) - 1))
                      for at, width in bounds])
    passed = np.zeros(len(differing), dtype=bool)
    for start in range(count):
        chain = np.zeros(len(differing), dtype=np.int64)
        good = np.ones(len(differing), dtype=bool)
        for length in range(1, count + 1):
            chain += parts[(start + length - 1) % count]
            good &= chain * count <= length * max_bits
        passed |= good
    return passed


def _link(bits: np.ndarray, starts: np.ndarray, bounds: list[tuple[int, int]], max_bits: int) -> pa.RecordBatch:
    """Links within each run of one block that suffice to connect what is near; `starts` are its runs."""
    root = np.arange(len(bits))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    ends = np.repeat(np.append(starts[1:], len(bits)), np.diff(np.append(starts, len(bits))))
    left, right = [], []
    here, step = np.arange(len(bits)), 1
    while True:
        here = here[here + step < ends[here]]
        if not len(here):
            break
        differing = bits[here] ^ bits[here + step]
        chosen = np.flatnonzero(on_ring(differing, bounds, max_bits))
        chosen = chosen[np.bitwise_count(differing[chosen]) <= max_bits]
        for i in here[chosen]:
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        step += 1
    return pa.RecordBatch.from_arrays([pa.array(bits[left].view(np.int64)), pa.array(bits[right].view(np.int64))],
                                      names=["a", "b"])


def _link_blocks(batches: Iterator[pa.RecordBatch], bounds: list[tuple[int, int]],
                 max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link rows (block, part, bits) sorted by block and part; a run may span batches."""
    kept = np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        now = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not now.shape[1]:
            continue
        starts = np.flatnonzero(np.append(True, (now[:2, 1:] != now[:2, :-1]).any(axis=0)))
        kept = now[:, starts[-1]:]
        if len(starts) > 1:
            yield _link(now[2, :starts[-1]].view(np.uint64), starts[:-1], bounds, max_bits)
    if kept.shape[1]:
        yield _link(np.ascontiguousarray(kept[2]).view(np.uint64), np.array([0]), bounds, max_bits)


def near_links(prints: DataFrame, max_bits: int, segments: int | None = None) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `bits` within `max_bits` of each other.

    Per block only the links that join two groups are returned, never all pairs. A block with
    more than PART fingerprints is dealt into parts, and each pair of parts is compared apart,
    so a hot block is spread over many tasks and each holds a bounded number of rows.
    """
    segments = segments or segments_for(prints.count(), max_bits)
    bounds = segment_bounds(segments)
    masks = [sum(((1 << width) - 1) << at for at, width in chosen)
             for chosen in combinations(bounds, segments - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    blocks = prints.select("bits", F.explode(keys).alias("block"))
    crowded = (blocks.groupBy("block").count().filter(F.col("count") > PART)
               .select("block", F.ceil(F.col("count") / PART).cast("long").alias("parts")))
    dealt = blocks.join(crowded, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part))
    rows = dealt.select("block", F.explode(pairs).alias("part"), "bits")
    return (rows.repartition("block", "part").sortWithinPartitions("block", "part")
            .mapInArrow(partial(_link_blocks, bounds=bounds, max_bits=max_bits), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return doc_id, fingerprint, component_id and component_size for every row of `documents`.

    component_id is the smallest doc_id that can be reached over links of at most `max_bits`
    differing bits. Texts without words (missing ones too) have fingerprint 0 and are linked
    like any other. Rows without an id take part but never name a group; a repeated row is
    returned as often as it occurs. Other columns are not read. No rows give no rows.
    """
    prints = stored(documents.select("doc_id", utf8(F.col("text")).alias("text"))
                    .mapInArrow(partial(_fingerprints, shingle=shingle),
                                f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, bits long"),
                    "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")),
                      "fingerprints")
    parts = connected_components(near_links(distinct.select("bits"), max_bits)).toDF("bits", "part")
    member = distinct.join(parts, "bits", "left").withColumn("part", F.coalesce("part", "bits"))
    groups = member.groupBy("part").agg(F.min("least").alias("component_id"), F.sum("rows").alias("component_size"))
    named = member.select("bits", "part").join(groups, "part").drop("part")
    return (prints.join(named, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id", "component_size"))
