"""Byte-level BPE: texts to token ids and back, equal to the tokenizers library.

The words of a batch that are not known yet lie in one flat array of symbols. In each merge round
the pairs of lowest rank are merged all at once, in whatever words they stand; the pairs that
this makes are looked up by binary search over the sorted keys of all merges. A round touches only
the places it merges, so a word of a million letters takes no more than as many letters in short words.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, tokenizer_path, worker_state

ship(sys.modules[__name__])

# How byte-level vocabularies part a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMO_WORDS = 150_000
PORTION = 2_000_000  # bytes
MEMO_LENGTH = 100  # longer words are not remembered


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file.

    Printable Latin-1 characters stand for their own byte, and the others, in order, for
    the characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def unassigned() -> bytes:
    """One byte for each character: 1 if this Python's Unicode version lacks it, so libraries may class it differently."""
    return bytes(unicodedata.category(chr(c)) == "Cn" for c in range(0x110000))


def distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])[:len(places)]]


class Pieces(list):
    """The bytes that each token id stands for; decodes texts."""

    def __init__(self, file: dict):
        letters, added = byte_letters(), {t["content"]: t["id"] for t in file["added_tokens"]}
        of_id = {i: bytes(letters[c] for c in token) for token, i in file["model"]["vocab"].items()}
        of_id |= {i: text.encode() for text, i in added.items()}
        super().__init__(of_id.get(i, b"") for i in range(max(of_id) + 1))

    def decode(self, ids: bytes) -> str:
        """The text of `ids`, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def vocabulary_file(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class ByteBpe(dict):
    """Encoder of one vocabulary file; also the memo of the words it has encoded."""

    def __init__(self, path: str):
        super().__init__()
        import regex
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        file, letters = vocabulary_file(path), byte_letters()
        vocabulary = file["model"]["vocab"]
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        self.size = max([*vocabulary.values(), *added.values()]) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = self.left * self.size + self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.words = regex.compile(WORDS)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.unassigned = unassigned()

    def split(self, text: str) -> list[str]:
        if text.isascii() or not any(self.unassigned[ord(c)] for c in set(text)):
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        # A symbol of -1 ends each word; it is part of no merge.
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        ends = np.cumsum(sizes) - 1
        symbols = self.of_byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        symbols[ends] = -1
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def offer(places: np.ndarray) -> None:
            """Put the pairs that start at `places` in line, by the rank of their merge."""
            places = places[symbols[places] >= 0]
            nexts = symbols[after[places]]
            keys = np.where(nexts >= 0, symbols[places] * self.size + nexts, -1)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            places, ranks = places[found], self.ranks[at[found]]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
            for rank, part in zip(ranks[starts].tolist(), np.split(places, starts[1:])):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(heap, rank)
                waiting[rank].append(part)

        if len(self.keys):
            offer(np.arange(len(symbols)))
        while heap:
            rank = heapq.heappop(heap)
            places = distinct(np.concatenate(waiting.pop(rank)))
            # Other merges may have taken one of the two symbols since.
            places = places[symbols[places] == self.left[rank]]
            places = places[symbols[after[places]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(places):
                # In a run of one symbol, every other pair is merged, from the left.
                first = np.append(True, after[places[:-1]] != places[1:])
                step = np.arange(len(places))
                places = places[(step - np.maximum.accumulate(np.where(first, step, 0))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self.merged[rank], -2
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            offer(distinct(np.concatenate([places, left[left >= 0]])))
        left = np.flatnonzero(symbols != -2)
        ids, last = symbols[left], np.flatnonzero(symbols[left] == -1)
        coded, starts = ids.astype("<u4").tobytes(), [0, *(last[:-1] + 1).tolist()]
        return [coded[4 * a:4 * b] for a, b in zip(starts, last.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the strings of special tokens inside a text become these tokens."""
        parted = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            # Every second part is a special token, kept apart from words by its type.
            parted.append([w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else self.split(part))])
        new = sorted(w for w in set().union(*parted).difference(self) if type(w) is str)
        known = dict(zip(new, self.merge([w.encode() for w in new]))) if new else {}
        known |= {(text,): coded for text, coded in self.added.items()}
        get = self.get
        coded = [b"".join([get(w) or known[w] for w in words]) for words in parted]
        room = MEMO_WORDS - len(self)
        if room > 0:
            self.update([(w, known[w]) for w in new if len(w) <= MEMO_LENGTH][:room])
        return coded


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by few enough bytes in its second column; lists of words take ten times their room."""
    if batch.num_rows:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
        starts = [0, *(np.flatnonzero(ends[1:] != ends[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = worker_state(f"byte bpe:{path}", lambda: ByteBpe(path))
    for part in (part for batch in batches for part in portions(batch)):
        ids = coder.encode(part.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pieces = worker_state(f"byte pieces:{path}", lambda: Pieces(vocabulary_file(path)))
    for part in (part for batch in batches for part in portions(batch)):
        texts = [pieces.decode(ids.as_py() or b"") for ids in part.column(1)]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])


def encode(documents: DataFrame, model: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Return doc_id and ids (little-endian unsigned 32-bit numbers) for every row.

    Whole texts are encoded, without added special tokens, truncation or padding. A missing text
    counts as an empty one and has no ids. Repeated rows and rows without an id are encoded like
    others; other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(partial(_encode, path=tokenizer_path(model, folder)), f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, model: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Return doc_id, ids and the text that the ids stand for; missing ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, path=tokenizer_path(model, folder)), f"doc_id {kind}, ids binary, text string")
