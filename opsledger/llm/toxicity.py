"""Toxicity of documents from class-conditional Kneser-Ney language models.

Two bigram models are learned, one from toxic and one from ordinary documents. Both discount
seen bigrams and words and back off to one distribution they share: in how many different
contexts a word occurs in either class. An expression that is rare in both classes is therefore as
likely under both and says nothing, while an expression typical of one class stands out. Texts are
compared by their log-likelihood ratio per word, over the whole text and over its most toxic
passage, so that an insult counts in a long text as well.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, utf8

ship(sys.modules[__name__])

DISCOUNT = 0.75
EXPRESSION = 2
RARE = 4  # pairs and words that fewer documents hold are left to the backoff
PRIOR = 5  # weight of a context's backoff, in documents
STRIP = b".,;:!?\"'()[]*#$%&|<>-"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (w.strip(STRIP) for w in text.lower().split()) if w]


def without_copies(texts: list[list[bytes]]) -> list[list[bytes]]:
    """The texts most of whose word triples no earlier text holds: near copies count once."""
    seen, kept = set(), []
    for words in texts:
        triples = set(zip(words, words[1:], words[2:]))
        if 2 * len(triples & seen) <= len(triples):
            kept.append(words)
            seen |= triples
    return kept


class ClassModels:
    """Log-likelihood ratios, toxic against ordinary, of words and bigrams."""

    def __init__(self, toxic: list[list[bytes]], ordinary: list[list[bytes]]):
        classes = (without_copies(toxic), without_copies(ordinary))
        seen_in = Counter(w for texts in classes for words in texts for w in set(words))
        vocabulary = [w for w, n in seen_in.items() if n >= RARE]
        # 0 stands for every word that fewer documents hold.
        self.index = {w: i for i, w in enumerate(vocabulary, 1)}
        self.size = len(vocabulary) + 1
        pairs, counts = [], []
        for texts in classes:
            # Once per document, or else a text that repeats itself outweighs many others.
            codes = [np.unique(self.codes(self.ids(words))) for words in texts if words]
            code, count = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            pairs.append(code)
            counts.append(count)
        every, where = np.unique(np.concatenate(pairs), return_inverse=True)
        common = np.bincount(where, np.concatenate(counts), len(every)) >= RARE
        # The shared backoff: in how many contexts a word occurs, whatever the class.
        shared = np.bincount(every % self.size, minlength=self.size) + 1.0
        shared /= shared.sum()
        self.pairs = every[common]
        self.pair_ratio, self.word_ratio = np.zeros(len(self.pairs)), np.zeros(self.size)
        self.context_ratio = np.zeros(self.size + 1)
        for sign, code, count in zip((1, -1), pairs, counts):
            contexts = np.bincount(code % self.size, minlength=self.size).astype(float)
            kinds = max(np.count_nonzero(contexts), 1)
            word = np.maximum(contexts - DISCOUNT, 0) + DISCOUNT * kinds * shared
            word /= word.sum()
            follows = np.bincount(code // self.size, count, self.size + 1)
            seen = np.zeros(len(every))
            seen[np.searchsorted(every, code)] = np.maximum(count - DISCOUNT, 0)
            seen = seen[common]
            # What the pairs of a context leave over goes to its words' own distribution.
            free = (follows + PRIOR - np.bincount(self.pairs // self.size, seen, self.size + 1)) / (follows + PRIOR)
            before, after = self.pairs // self.size, self.pairs % self.size
            self.pair_ratio += sign * np.log(seen / (follows[before] + PRIOR) + free[before] * word[after])
            self.word_ratio += sign * np.log(word)
            self.context_ratio += sign * np.log(free)

    def ids(self, words: list[bytes]) -> np.ndarray:
        get = self.index.get
        return np.fromiter((get(w, 0) for w in words), dtype=np.int64, count=len(words))

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """Code of each word with the one before it; the text's start is a context of its own."""
        return np.append(self.size, ids[:-1]) * self.size + ids

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Mean ratio per word of the text and of its most toxic expression of EXPRESSION words, and its size.

        In a long text some expression stands out by chance, so the size counts against it.
        """
        words = words_of(text)
        if not words:
            return 0.0, 0.0, 0.0
        ids = self.ids(words)
        codes = self.codes(ids)
        at = np.searchsorted(self.pairs[:-1], codes)
        ratio = self.context_ratio[codes // self.size] + self.word_ratio[ids]
        if len(self.pairs):
            ratio = np.where(self.pairs[at] == codes, self.pair_ratio[at], ratio)
        sums = np.append(0.0, np.cumsum(ratio))
        width = min(EXPRESSION, len(words))
        return float(ratio.mean()), float((sums[width:] - sums[:-width]).max() / EXPRESSION), float(np.log1p(len(words)))


def calibrate(features: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (constant first) of a ridge-regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def fit(examples: list[tuple[bytes, int]]) -> tuple[ClassModels, np.ndarray]:
    """Models of all examples, and weights learned on texts that their models haven't seen."""
    split = [[words_of(t) for t, y in examples if y == label] for label in (1, 0)]
    features, labels = [], []
    for part in (0, 1):
        models = ClassModels(*[texts[part::2] for texts in split])
        for label, texts in zip((1, 0), split):
            for words in texts[1 - part::2]:
                features.append(models.features(b" ".join(words)))
                labels.append(label)
    weights = calibrate(np.array(features).reshape(-1, 3), np.array(labels, dtype=float))
    return ClassModels(*split), weights


def _score(batches: Iterator[pa.RecordBatch], models: ClassModels, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = np.array([models.features(t.as_py()) for t in batch.column(1)]).reshape(-1, 3)
        scores = 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])


def toxicity_scores(documents: DataFrame, labels: DataFrame, per_class: int = 2000,
                    longest: int = 200_000) -> DataFrame:
    """Return doc_id and score (0 to 1, higher: more likely toxic) for every row of `documents`.

    `labels` has columns doc_id and toxic (1 or 0; others are ignored). The models are fitted on
    the texts, up to `longest` bytes, of about `per_class` labelled ids of either class, chosen by a
    hash of the id before any text is read; all documents are scored whole. Of several texts with one id,
    the first in order is learned. Texts without words (missing ones too) get the score of a text that says
    nothing. Without examples of either class every score rests on the other class alone; without any it is
    0.5. Repeated rows are scored as often as they occur; other columns are not read.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).distinct()
    sizes = {row.toxic: row[1] for row in usable.groupBy("toxic").count().collect()}
    share = F.create_map(*[F.lit(x) for label, size in {0: 0, 1: 0, **sizes}.items() for x in (label, per_class / max(size, 1))])
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share[F.col("toxic")] * F.lit(float(1 << 40)))
    texts = documents.select("doc_id", utf8(F.col("text")).alias("text")).filter(F.octet_length("text") <= longest)
    # About 2 * per_class ids, whatever the size of the tables.
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    models, weights = fit(sorted((bytes(r.text), r.toxic) for r in rows.collect()))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        partial(_score, models=models, weights=weights), f"doc_id {kind}, score double")
