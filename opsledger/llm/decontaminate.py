"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of `window` consecutive words of a benchmark item is a search string; a shorter item is
one string of its own. For strings of one length, the last two words under the search window are
looked up in a shift table, which tells how far the window can jump without missing a string.
Where it can't jump, the same two words choose a bucket of strings, and comparing whole strings
confirms the occurrence.
"""

from __future__ import annotations

import sys
from functools import partial
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, utf8

ship(sys.modules[__name__])

# Keeps digits, lower-case letters and all bytes beyond ASCII; lowers capitals; the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Search:
    """Shift table and buckets for search strings of `length` words."""

    def __init__(self, strings: dict[tuple[bytes, ...], list[int]], length: int):
        self.length, self.block = length, min(2, length)
        self.free = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[int]]] = {}
        for string, items in strings.items():
            for end in range(self.block, length + 1):
                block = string[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.free), length - end)
            self.buckets.setdefault(string[-self.block:], {})[string] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start of each occurrence and the items that hold the string."""
        length, free, shifts, buckets = self.length, self.free, self.shifts, self.buckets
        at, last = length - self.block, len(words) - self.block
        while at <= last:
            block = tuple(words[at:at + self.block])
            shift = shifts.get(block, free)
            if shift:
                at += shift
                continue
            start = at + self.block - length
            items = buckets[block].get(tuple(words[start:start + length]))
            if items is not None:
                yield start, items
            at += 1


def searches(texts: Iterable[bytes], window: int) -> list[Search]:
    """One search for each length of search strings; items are numbered in the order given."""
    strings: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
    for number, text in enumerate(texts):
        words = words_of(text)
        length = min(window, len(words))
        if length:
            for string in {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}:
                strings.setdefault(length, {}).setdefault(string, []).append(number)
    return [Search(found, length) for length, found in sorted(strings.items())]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans (start, end) in order, overlapping and touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _find(batches: Iterator[pa.RecordBatch], texts: list[bytes], names: list[str | None],
          window: int, pass_on: bool) -> Iterator[pa.RecordBatch]:
    tables = searches(texts, window)
    for batch in batches:
        counts, spans, items = [], [], []
        for text, before, held in zip(*(batch.column(i) for i in (1, 3, 4))):
            words = words_of(text.as_py())
            found = [(s["start"], s["end"]) for s in before.as_py()]
            seen: set[int] = set()
            for table in tables:
                for start, numbers in table.occurrences(words):
                    found.append((start, start + table.length))
                    seen.update(numbers)
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in merged(found)])
            items.append(sorted({*held.as_py(), *(names[i] for i in seen if names[i] is not None)}))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1) if pass_on else pa.nulls(batch.num_rows, pa.binary()), pa.array(counts, pa.int64()), pa.array(spans, _SPANS),
             pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text", "n_words", "spans", "items"])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Return doc_id, n_words, spans and items for every row of `documents`.

    `spans` are the runs of words (start, end) that lie in a benchmark string, `items` the
    sorted ids, as text, of the items with such strings. `benchmark` has columns item_id and text. It is
    searched in blocks of about `block_bytes` of text, so the tables a task holds stay
    bounded. Missing texts have no words. Items without words match nothing; items without an
    id mark words but aren't listed. Repeated rows are searched as often as they occur.
    """
    strings = benchmark.select(F.col("item_id").cast("string").alias("item"), utf8(F.col("text")).alias("text"))
    size = strings.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", utf8(F.col("text")).alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        rows = strings.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = found.mapInArrow(
            partial(_find, texts=[bytes(r.text) for r in rows], names=[r.item for r in rows], window=window,
                    pass_on=block + 1 < blocks),
            f"doc_id {kind}, text binary, n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    return found.drop("text")
