"""Pack tokenised documents into training sequences of fixed size, best fit first.

Documents become token ids with an end mark. Only those longer than a sequence are cut.
The pieces are then placed in order of falling length, each into the open sequence it fits most
tightly. A segment tree over the remaining capacities finds that sequence in logarithmic time.
Pieces are dealt into groups of many sequences that are packed apart, so no task holds more than
a bounded number; a group wastes less than one sequence more than packing all at once would.
"""

from __future__ import annotations

import math
import re
import sys
from functools import partial
from itertools import islice
from typing import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, stored, tokenizer_path, utf8, worker_state

ship(sys.modules[__name__])

END = (0).to_bytes(4, "little")
WORD_END = re.compile(rb"(?<=[a-z])(?=[.,])")
MEMO_WORDS = 700_000
# So many texts are held as lists of words at a time.
TEXTS_AT_ONCE = 500


def _is_letters(word: bytes) -> bool:
    """Whether the tokenizer takes the word as one run of letters, also once it has composed and lowered them."""
    if word.isalpha():
        return True
    text = word.decode()
    return text.isalpha() and text.lower().isalpha() and is_normalized("NFC", text)


class WordIds(dict):
    """Token ids of a word as little-endian 32-bit numbers, with a memo of the words seen.

    The tokenizer parts texts at white space and between letters and punctuation, and lowers
    them, so a word's ids don't depend on its neighbours.
    Words that the memo doesn't hold are in `rest` while the texts they are from are worked on.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.rest: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        coded = self.rest.get(word)
        if coded is None:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            coded = self.rest[word] = np.array(ids, dtype="<u4").tobytes()
            if len(self) < MEMO_WORDS:
                self[word] = coded
        return coded

    def learn(self, words: set[bytes]) -> None:
        """Encode the runs of letters among new words in one call, which takes half the time of a call for each."""
        self.rest = {}
        new = list(filter(_is_letters, words))
        if new:
            coded = self.tokenizer.encode(b" ".join(new).decode(), add_special_tokens=False)
            ids, word = np.array(coded.ids, dtype="<u4").tobytes(), np.array(coded.word_ids)
            cuts = [0, *(4 * np.flatnonzero(word[1:] != word[:-1]) + 4).tolist(), len(ids)]
            if len(cuts) == len(new) + 1:
                self.rest = {core: ids[start:end] for core, start, end in zip(new, cuts, cuts[1:])}
                self.update(islice(self.rest.items(), max(MEMO_WORDS - len(self), 0)))


def _words(text: bytes) -> list[bytes]:
    """Parts of a text that the tokenizer encodes apart: words, in lower case and without the stops after them.

    Special strings are told by their case, so a text that may hold one is only split at white space.
    """
    return text.split() if b"<|" in text else WORD_END.sub(b" ", text.lower()).split()


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    known = worker_state(f"word ids:{path}", lambda: WordIds(path))
    for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
        rows: list[tuple[int, int, int, bytes]] = []
        texts = [_words(text) for text in batch.column(1).to_pylist()]
        known.learn(set().union(*texts).difference(known))
        for row, words in enumerate(texts):
            ids = b"".join(map(known.__getitem__, words)) + END
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                rows.append((row, piece, at // 4, ids[at:at + 4 * size]))
        row, piece, start, ids = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(documents: DataFrame, size: int = 2048, model: str = "word_bpe_49k.json",
                 folder: str | None = None) -> DataFrame:
    """Return doc_id, piece, start, length and ids for each piece of at most `size` tokens.

    `ids` holds little-endian unsigned 32-bit token ids. Each document ends with id 0, so
    an empty or missing text is one piece of one token. Other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        partial(_pieces, path=tokenizer_path(model, folder), size=size),
        f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, capacity: int, filled: int) -> None:
        node = self.leaves + capacity
        self.any[node] = filled
        while node > 1:
            node //= 2
            now = self.any[2 * node] | self.any[2 * node + 1]
            if self.any[node] == now:
                break
            self.any[node] = now

    def put(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        if len(self.open[capacity]) == 1:
            self._mark(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least capacity of at least `length`, if any."""
        node = self.leaves + length
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            self._mark(capacity, 0)
        return sequence, capacity


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, placed in falling order where they fit most tightly."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins, count = OpenSequences(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.take(length)
        if found is None:
            found, count = (count, size), count + 1
        sequence, capacity = found
        sequences[i], offsets[i] = sequence, size - capacity
        if capacity > length:
            bins.put(sequence, capacity - length)
    return sequences, offsets


def pack(pieces: DataFrame, size: int = 2048, group_sequences: int = 1 << 15) -> DataFrame:
    """Return `pieces` with sequence_id and offset, packed into sequences of `size` tokens.

    `pieces` needs a column length (1 to `size`); all others are carried along, those named
    like the two new ones excepted, which are replaced. Groups hold about `group_sequences`
    sequences' worth of tokens. No pieces give no rows.
    """
    dealt = stored(pieces.drop("sequence_id", "offset", "_group")
                   .withColumn("_group", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    total, rows = dealt.agg(F.sum("length"), F.count("*")).first()
    groups = max(math.ceil((total or 0) / (size * group_sequences)), math.ceil(rows / (32 * group_sequences)), 1)

    def place(group: pa.Table) -> pa.Table:
        sequences, offsets = best_fit(group["length"].to_numpy(), size)
        base = group["_group"][0].as_py() << 32
        return (group.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequences + base))
                .append_column("offset", pa.array(offsets)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name != "_group")
    return (dealt.withColumn("_group", F.pmod("_group", F.lit(groups))).groupBy("_group")
            .applyInArrow(place, f"{fields}, sequence_id long, offset long"))
