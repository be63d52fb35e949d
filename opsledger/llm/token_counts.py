"""Token counts of whole texts under a sentence-piece vocabulary.

A huge text is encoded in overlapping chunks with offsets. Two neighbouring chunks are
spliced at a boundary inside their overlap at which both encodings start a token and which no
piece of the vocabulary can cross: a space after a character that isn't one. Pieces hold spaces
only at their start, so what stands before such a boundary never changes the tokens after it. If an
overlap has no such place, it is widened. Other texts are counted word by word, cut at the same
boundaries, with a memo of the words seen.
"""

from __future__ import annotations

import re
import sys
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, tokenizer_path, worker_state

ship(sys.modules[__name__])

# The vocabulary writes a space as this character, which a text may also hold itself.
MARK = "▁"
BOUNDARY = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")
MEMO_WORDS = 600_000


class PieceCounter(dict):
    """Counts tokens as the library does for the whole text; also the memo of its words."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        for i in range(self.encoder.get_piece_size()):
            if BOUNDARY.search(self.encoder.id_to_piece(i)):
                raise ValueError(f"a piece of {path} crosses a word boundary")

    def __missing__(self, word: str) -> int:
        count = len(self.encoder.encode(word))
        if len(self) < MEMO_WORDS:
            self[word] = count
        return count

    def count(self, text: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> int:
        """Tokens of `text`; a text longer than `chunk` characters is encoded in chunks."""
        if len(text) > chunk:
            return self.count_chunks(text, chunk, overlap)
        if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
            return len(self.encoder.encode(text))
        return sum(map(self.__getitem__, text.split(" "))) if text else 0

    def starts(self, text: str, at: int, end: int) -> list[int]:
        """Offsets in `text` at which the tokens of text[at:end] start.

        The library puts a space before what it encodes; inside a text, the space that is
        already there takes its place.
        """
        inner = at > 0 and text[at] in (" ", MARK)
        part = text[at + inner:end]
        pieces = self.encoder.encode(part, return_type="proto").pieces
        # The library gives offsets in bytes; a character starts at each byte but a continuation.
        characters = np.cumsum(np.frombuffer(part.encode(), dtype=np.int8) >= -64) - 1
        offsets = (at + inner + characters[[p.begin for p in pieces]]).tolist() if pieces else []
        if inner:
            offsets[:1] = [at]
        return offsets

    def count_chunks(self, text: str, chunk: int, overlap: int) -> int:
        total, at = 0, 0
        while at < len(text):
            width, end = overlap, min(len(text), at + chunk + overlap)
            left = self.starts(text, at, end)
            while end < len(text):
                seen = set(left)
                right = set(self.starts(text, end - width, end + width))
                common = [m.start() for m in BOUNDARY.finditer(text, end - width + 1, end)
                          if m.start() in seen and m.start() in right]
                if common:
                    break
                width, end = 2 * width, min(len(text), end + width)
                width = min(width, end - at)
                left = self.starts(text, at, end)
            if end == len(text):
                return total + len(left)
            cut = common[len(common) // 2]
            total += sum(start < cut for start in left)
            at = cut
        return total


def _count(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = worker_state(f"pieces:{path}", lambda: PieceCounter(path))
    for batch in batches:
        sizes, counts = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            sizes.append(len(text.encode()))
            counts.append(counter.count(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
             pa.array([n > limit for n in counts], pa.bool_())], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])


def token_counts(documents: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) per row.

    Counts are those of the whole text without begin, end or added special tokens. A missing
    text counts as an empty one, with no bytes and no tokens. Repeated rows are returned as
    often as they occur, rows without an id keep their counts, and other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_count, path=tokenizer_path(model, folder), limit=limit),
        f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
