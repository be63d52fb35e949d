"""Language of documents by their nearest centroid.

A text becomes a vector of hashed three-byte sequences, weighted by TF-IDF and scaled to
length one. The example vectors of each language are clustered into a few centroids, since one
language is written in several ways. A text gets the language of the centroid with the highest
cosine; if it is farther from it than nearly all examples were, the guess is marked as rejected.
"""

from __future__ import annotations

import sys
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import bounded_sample, ship

ship(sys.modules[__name__])

BUCKETS = 1 << 12
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of three-byte sequences occurs in the lower-case text."""
    x = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, centroids: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means that starts from vectors far from each other."""
    centres = unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(centroids, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([unit(vectors[nearest == i].sum(axis=0)) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


class Centroids:
    def __init__(self, examples: dict[str, list[str]], per_language: int = 3, farthest: float = 0.005):
        """Fit on texts by language; the share `farthest` of them lies beyond the rejection distance."""
        found, total = np.zeros(BUCKETS), 0
        for texts in examples.values():
            for text in texts:
                found += gram_counts(text) > 0
                total += 1
        self.idf = np.log((1 + total) / (1 + found)) + 0.1
        self.names, centres, nearest = [], [], []
        for language, texts in sorted(examples.items()):
            vectors = np.stack([self.vector(t) for t in texts])
            own = cluster(vectors, per_language)
            nearest.append((vectors @ own.T).max(axis=1))
            centres.append(own)
            self.names += [language] * len(own)
        self.centres = np.concatenate(centres).astype(np.float32) if centres else np.zeros((0, BUCKETS), np.float32)
        self.least = float(np.quantile(np.concatenate(nearest), farthest)) if nearest else 0.0

    def vector(self, text: str) -> np.ndarray:
        return unit(np.log1p(gram_counts(text)) * self.idf).astype(np.float32)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine with its centroid, and whether that is too far to trust."""
        if not len(self.centres):
            return UNDETERMINED, 0.0, True
        cosines = self.centres @ self.vector(text)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.names[best], score, score < self.least


def _predict(batches: Iterator[pa.RecordBatch], model: Centroids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [model.predict(text.as_py()) if letters.as_py() else (UNDETERMINED, 0.0, True)
                for text, letters in zip(batch.column(1), batch.column(2))]
        names, scores, rejected = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])


def predict_languages(documents: DataFrame, examples: DataFrame, per_language: int = 400,
                      longest: int = 200_000) -> DataFrame:
    """Return doc_id, lang_pred, score (cosine, 0 to 1) and rejected for every row of `documents`.

    `examples` has columns doc_id, text and lang. Centroids are fitted on a sample of about
    `per_language` examples of each language, chosen by a hash of id and text, of texts up to
    `longest` characters; all documents are read whole. A text that is missing or has no
    letter is `und`, as is every text if there are no examples. Repeated rows are returned
    as often as they occur; other columns are not read.
    """
    usable = examples.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest))
    by_language: dict[str, list[str]] = {}
    for row in sorted(bounded_sample(usable, "lang", per_language).select("lang", "text").collect()):
        by_language.setdefault(row.lang, []).append(row.text)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", has_letter.alias("letters")).mapInArrow(
        partial(_predict, model=Centroids(by_language)),
        f"doc_id {kind}, lang_pred string, score double, rejected boolean")
