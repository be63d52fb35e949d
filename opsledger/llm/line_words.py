"""Hashes, parities and keys of lines of words, computed over whole blocks of text at a time.

Similar lines share pairs of neighbouring words, as an edit of a word changes two of them at most. Every line takes its
keys from its pairs in one common order, and takes more than the edits of a similar line can change. Rare pairs come first,
so that few lines meet that are not similar: those not found twice in a sample of the texts, longer words before shorter
ones, then the others, from rare to common. No similar line is missed in any order.
"""

from __future__ import annotations

import sys
from functools import lru_cache, partial, reduce
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import SPACES, ship, stored

ship(sys.modules[__name__])

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Lines of so many words must share more than one pair, as their parities tell little.
LONG = 100
KEY_BITS = 40
# About so many texts show which pairs are common. Pairs are counted by so many bits of their hash.
SAMPLE_TEXTS = 8192
COUNT_BITS = 22
# So many bytes of text are worked on at a time; longer texts are taken alone.
BLOCK_BYTES = 1 << 18
# So many lines put their keys into one set of parcels.
PARCEL_LINES = 1 << 16
# So many keys make a part, which one task sorts.
PART_KEYS = 1 << 19
# The parts are sorted in so many rounds, as all keys together take more room than the texts.
ROUNDS = 4
# A line that is unlike so many others of its key is kept without comparing it with the rest.
MOST_COMPARED = 300

U = np.uint64
STEP = 0x9E3779B97F4A7C15


TRIMMED = (SPACES + PUNCTUATION).encode()
IS_BLANK = bytes(chr(i) in " \t\n" for i in range(256))


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    codes = (codes ^ (codes >> U(33))) * U(0xFF51AFD7ED558CCD)
    codes = (codes ^ (codes >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> U(33))


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^`bits` powers of STEP and of its inverse modulo 2^64."""
    steps = np.full((2, 1 << bits), STEP, U)
    steps[1] = pow(STEP, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class Lines(NamedTuple):
    """Lines with a word: text and place there, number of words, and all words' codes and lengths in order."""

    text: np.ndarray
    pos: np.ndarray
    n: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def split_lines(texts: list[bytes]) -> Lines:
    """Split texts into lines and those into words, without white space and punctuation around the lines."""
    parts = [text.split(b"\n") for text in texts]
    joined = b"\n".join([b"", *(line.strip(TRIMMED) for part in parts for line in part), b""])
    data, blank = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(IS_BLANK), bool)
    turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = turns[0::2], turns[1::2]
    counts = np.diff(np.searchsorted(starts, np.flatnonzero(data == 10)))
    held = np.flatnonzero(counts)

    powers, inverse = _powers(len(data).bit_length())
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(data * powers[:len(data)], out=sums[1:])
    codes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0] + [len(part) for part in parts])
    text = np.searchsorted(begins, held, "right") - 1
    return Lines(text, held - begins[text], counts[held], codes, ends - starts)


def line_hashes(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each line's words in their order, and its two parities.

    Each word flips one of the 128 bits of both parities, so an edit changes two at most.
    """
    begins = np.cumsum(lines.n) - lines.n
    if not len(begins):
        return (np.zeros(0, U),) * 3
    powers = _powers(int(lines.n.max()).bit_length())[0]
    place = np.arange(len(lines.codes)) - np.repeat(begins, lines.n)
    line = _mixed(np.add.reduceat(lines.codes * powers[place], begins) + lines.n.astype(U))
    bit, odd = U(1) << (lines.codes & U(63)), (lines.codes >> U(6) & U(1))
    return line, np.bitwise_xor.reduceat(bit * (U(1) - odd), begins), np.bitwise_xor.reduceat(bit * odd, begins)


def allowed(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits lines of so many words may have; rounding never takes one away."""
    return np.floor(words * (1 - similarity) + 1e-6).astype(np.int64)


def _pairs(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all neighbouring words in the chosen lines, each one's number among those lines, and its first word's place."""
    pairs = lines.n[chosen] - 1
    ends = np.cumsum(pairs)
    at = np.arange(pairs.sum()) + np.repeat((np.cumsum(lines.n) - lines.n)[chosen] - ends + pairs, pairs)
    return _mixed(lines.codes[at] + (lines.codes[at + 1] << U(1))), np.repeat(np.arange(len(pairs)), pairs), at


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for _, texts in _blocks(batch.column(0).to_pylist()):
            lines = split_lines(texts)
            np.add.at(counts, (_pairs(lines, lines.n > 1)[0] & U(len(counts) - 1)).astype(np.int64), 1)
    yield pa.RecordBatch.from_arrays([pa.array([np.log2(np.maximum(counts, 1)).astype(np.uint8).tobytes()])], names=["levels"])


def common_pairs(texts: DataFrame) -> np.ndarray:
    """How common pairs are, by the last bits of their hash: 0 for up to one in a sample, 1 for two or three, 2 for up to seven and so on."""
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))
    sample = texts.select(F.lower("text").cast("binary").alias("text")).sample(share, seed=1).repartition(1)
    # One value of fixed size: a row for each pair would take hundreds of megabytes of the driver's memory.
    found = sample.mapInArrow(_count_pairs, "levels binary").first()
    return np.frombuffer(found.levels, np.uint8) if found else np.zeros(1 << COUNT_BITS, np.uint8)


def line_keys(lines: Lines, similarity: float, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all lines' keys in order, how many each line has, and how many of them similar lines share at least.

    `levels` tells how common pairs are; see `common_pairs`.
    """
    counts, need = np.zeros(len(lines.n), np.int64), np.ones(len(lines.n), np.int64)
    able = allowed(lines.n + 1, similarity) > 0
    able &= lines.n > 1
    if not able.any():
        return np.zeros(0, U), counts, need
    n = lines.n[able]
    pair, owner, at = _pairs(lines, able)
    level = levels[pair & U(len(levels) - 1)]
    short = 31 - np.minimum(lines.lengths[at] + lines.lengths[at + 1], 31)
    rank = np.where(level > 0, np.minimum(level, 32) + 31, short).astype(U)
    keys = np.sort(owner.astype(U) << U(KEY_BITS) | rank << U(KEY_BITS - 6) | pair >> U(64 - KEY_BITS + 6))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    owner = (keys >> U(KEY_BITS)).astype(np.int64)
    held = np.bincount(owner, minlength=len(n))

    changed, shared = np.floor(n * (2 - 2 * similarity) + 1e-6).astype(np.int64), np.where(n > LONG, n // 10, 1)
    taken = np.minimum(held, changed + shared)
    counts[able], need[able] = taken, np.maximum(taken - changed, 1)
    place = np.arange(len(keys)) - np.repeat(np.cumsum(held) - held, held)
    return keys[place < taken[owner]] & U((1 << KEY_BITS) - 1), counts, need


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, texts[start:]


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for every so many of `values`."""
    offsets = np.append(0, np.cumsum(counts * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _features(batches: Iterator[pa.RecordBatch], similarity: float, levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in _blocks(batch.column(2).to_pylist()):
            lines = split_lines(texts)
            line, even, odd = line_hashes(lines)
            keys, counts, need = line_keys(lines, similarity, levels)
            rows = pa.array(lines.text + start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines.pos.astype(np.int32)),
                 *(pa.array(x.view(np.int64)) for x in (line, even, odd)), pa.array(lines.n.astype(np.int32)),
                 pa.array(need.astype(np.int32)), _binaries(keys, counts)],
                names=["doc_id", "version", "pos", "line", "even", "odd", "n", "need", "keys"])


def line_features(texts: DataFrame, similarity: float) -> DataFrame:
    """Return place (doc_id, version, pos), line, even, odd, n, need and keys of every line with a word.

    `line` is a hash of the words and `n` their number, `even` and `odd` are their parities. Similar lines
    share at least the lesser `need` of their `keys`, which are 64-bit numbers.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.select("doc_id", F.xxhash64("text").alias("version"), F.lower("text").cast("binary").alias("text")).mapInArrow(
        partial(_features, similarity=similarity, levels=common_pairs(texts)),
        f"doc_id {kind}, version long, pos int, line long, even long, odd long, n int, need int, keys binary")
    return found.select(F.struct("doc_id", "version", "pos").alias("place"), "line", "even", "odd", "n", "need", "keys")


def _parcels(batches: Iterator[pa.RecordBatch], parts: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Sort the keys of many lines by part; copies of a line in the same batches go once."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        line, rows = np.unique(table["line"].to_numpy(), return_index=True)
        table = table.take(pa.array(rows))
        keys = table["keys"].to_pylist()
        counts = np.fromiter(map(len, keys), np.int64, len(keys)) // 8
        keys = np.frombuffer(b"".join(keys), U)
        part = (_mixed(keys) % U(parts)).astype(np.int32)
        now = np.flatnonzero(part % ROUNDS == turn)
        order = now[np.argsort(part[now], kind="stable")]
        owner = np.repeat(np.arange(len(line)), counts)[order]
        sizes = np.bincount(part[now], minlength=parts)
        full = np.flatnonzero(sizes)
        columns = (keys[order].astype(np.uint32), line[owner], table["even"].to_numpy()[owner], table["odd"].to_numpy()[owner],
                   np.minimum(table["n"].to_numpy(), 0xFFFF).astype(np.uint16)[owner])
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(_binaries(c, sizes[full]) for c in columns)],
                                          names=["part", "keys", "lines", "evens", "odds", "sizes"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PARCEL_LINES:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def _met(part: pa.Table, similarity: float) -> pa.Table:
    """Keys and lines that may be similar to another line of the key by size and parity."""
    key, line, even, odd, n = (np.frombuffer(b"".join(part[name].to_pylist()), kind) for name, kind in (
        ("keys", np.uint32), ("lines", np.int64), ("evens", U), ("odds", U), ("sizes", np.uint16)))
    # Ordered by size within a key, so that a line's fitting partners follow or precede it without a gap.
    both = key.astype(U) << U(16) | n
    order = np.argsort(both)
    key = key[order]
    same = key[1:] == key[:-1]
    several = np.append(same, False) | np.append(False, same)
    order, key = order[several], key[several]
    line, even, odd, n = line[order], even[order], odd[order], n[order].astype(np.int64)
    met = np.zeros(len(key), bool)
    for side in (1, -1):
        left = np.flatnonzero(~met)
        for apart in range(side, side * (MOST_COMPARED + 1), side):
            left = left[~met[left] & (left + apart >= 0) & (left + apart < len(key))]
            right = left + apart
            most = allowed(np.maximum(n[left], n[right]), similarity)
            fits = (key[left] == key[right]) & (np.abs(n[left] - n[right]) <= most)
            left, right, most = left[fits], right[fits], most[fits]
            if not len(left):
                break
            flipped = np.bitwise_count(even[left] ^ even[right]) + np.bitwise_count(odd[left] ^ odd[right])
            near = (flipped <= 2 * most) & (line[left] != line[right])
            met[left[near]] = met[right[near]] = True
        met[left] = True
    return pa.table({"key": (part["part"][0].as_py() << 32) + key[met].astype(np.int64), "line": line[met]})


def shared_keys(lines: DataFrame, similarity: float) -> DataFrame:
    """Return key and line for the keys in `lines` that a line shares with one that may be similar.

    Most keys belong to one line only, or to lines with few words in common. Those never become rows: keys
    travel in parcels, one for each part of all keys, and a part is sorted in one go.
    """
    words = lines.agg(F.sum("n")).first()[0] or 0
    parts = words // (3 * PART_KEYS) + 1
    keyed = lines.filter("length(keys) > 0").select("line", "even", "odd", "n", "keys")

    def met(part: pa.Table) -> pa.Table:
        return _met(part, similarity)

    found = [stored(keyed.mapInArrow(partial(_parcels, parts=parts, turn=turn),
                                     "part int, keys binary, lines binary, evens binary, odds binary, sizes binary")
                    .groupBy("part").applyInArrow(met, "key long, line long"), "shared-keys")
             for turn in range(min(ROUNDS, parts))]
    return reduce(DataFrame.union, found).distinct()
