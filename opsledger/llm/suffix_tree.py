"""Score texts with a probabilistic suffix tree over words.

The tree's root knows how often each word occurs. Deeper states stand for up to three preceding
words. A context is worth a state if it occurs often enough and if what follows it diverges enough from what its shorter suffix predicts. A word is scored in the longest
state that the words before it end in; words rarely or never seen there fall back to the next shorter
suffix with the probability that the state leaves over.

Everything is counted over the whole corpus. How often is enough rises with the square root of its
size, so a corpus a hundred times as large may have ten times as many states, successors and
frequent words, and tasks can still hold them. The count of any other word is joined to its occurrences.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import partial
from itertools import repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, stored, utf8

ship(sys.modules[__name__])

# Stands for the end of a text; no word holds a space.
END = b" "
FLUSH = 400_000
# Texts are worked on together until they have so many tokens.
BLOCK_TOKENS = 1 << 16
DISCOUNT = 0.75


def tokens_of(text: bytes) -> list[bytes]:
    words = text.lower().split()
    words.append(END)
    return words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def emit() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(list(counts.keys()), pa.binary()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "count"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens_of(text.as_py()))
            if len(counts) > FLUSH:
                yield emit()
    yield emit()


def token_blocks(texts: pa.Array) -> Iterator[tuple[list[bytes], list[int]]]:
    """Tokens of several texts in a row, and where each text's begin and the last one's end.

    No state holds the end of a text, so none reaches from one text into the next.
    """
    tokens, bounds = [], [0]
    for text in texts:
        tokens += tokens_of(text.as_py())
        bounds.append(len(tokens))
        if len(tokens) >= BLOCK_TOKENS:
            yield tokens, bounds
            tokens, bounds = [], [0]
    if tokens:
        yield tokens, bounds


class Tree:
    """Frequent words by number, and per depth the states and their frequent successors.

    A state of depth d is coded by the numbers of its d words, a successor by state and word.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int, distinct: int):
        self.index = {w: i for i, w in enumerate(words, 1)}
        self.size = len(words) + 1
        self.known = np.append(0, counts)
        self.whole = total + distinct + 1
        # Number 0 is every other word: its own part of the score is joined later.
        self.root = np.append(0.0, np.log10((counts + 1) / self.whole))
        self.depths: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def ids(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.index.get, tokens, repeat(0)), dtype=np.int64, count=len(tokens))

    def contexts(self, ids: np.ndarray, depth: int) -> np.ndarray:
        """Code of the `depth` words before each token; 0 if one is missing or not frequent."""
        code, complete = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
        for back in range(depth, 0, -1):
            word = np.append(np.zeros(min(back, len(ids)), np.int64), ids[:-back])
            code, complete = code * self.size + word, complete & (word > 0)
        return np.where(complete, code, 0)

    def log_chances(self, ids: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each token after its contexts, one per depth; of rare words without the root's part."""
        chances = self.root[ids]
        for (states, free, pairs, values), context in zip(self.depths, contexts):
            if not len(states):
                continue
            at = np.minimum(np.searchsorted(states, context), len(states) - 1)
            here = np.flatnonzero(states[at] == context)
            at = at[here]
            lower = chances[here] + free[at]
            if len(pairs):
                codes = at * self.size + ids[here]
                found = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
                lower = np.where(pairs[found] == codes, values[found], lower)
            chances[here] = lower
        return chances

    def text_chances(self, ids: np.ndarray) -> np.ndarray:
        return self.log_chances(ids, [self.contexts(ids, depth) for depth in range(1, len(self.depths) + 1)])

    def grow(self, states: np.ndarray, follows: np.ndarray, where: np.ndarray, words: np.ndarray,
             counts: np.ndarray, divergence: float) -> None:
        """Add the states of the next depth that tell enough.

        `states` are sorted codes and `follows` how often each occurs; words[i] was seen
        counts[i] times after states[where[i]]. A state is kept if the Kullback-Leibler
        divergence of its successors from what its shorter suffix predicts is at least `divergence`
        nats. Counts are discounted, and what that sets free follows the shorter suffix.
        """
        suffixes = [states[where] % self.size ** depth for depth in range(1, len(self.depths) + 1)]
        below = 10.0 ** self.log_chances(words, suffixes)
        set_free = DISCOUNT * (np.bincount(where, minlength=len(states)) + 1) / (follows + 1.0)
        seen = (counts - DISCOUNT) / (follows[where] + 1.0) + set_free[where] * below
        left = 1 - np.bincount(where, seen, len(states))
        free = np.clip(1 - np.bincount(where, below, len(states)), 1e-9, 1)
        apart = np.bincount(where, seen * np.log(seen / below), len(states)) + left * np.log(left / free)
        kept = apart >= divergence
        number, chosen = np.cumsum(kept) - 1, kept[where]
        pairs, values = number[where][chosen] * self.size + words[chosen], np.log10(seen[chosen])
        order = np.argsort(pairs)
        self.depths.append((states[kept], np.log10(left / free)[kept], pairs[order], values[order]))


def _number_tokens(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    """The numbers of each text's tokens, so that a text is split once for all depths."""
    for batch in batches:
        numbers = []
        for tokens, bounds in token_blocks(batch.column(0)):
            ids = tree.ids(tokens).astype(np.int32)
            numbers.extend(ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.binary())], names=["ids"])


def _number_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the tokens of several texts in a row; like `token_blocks`."""
    held, size = [], 0
    for ids in texts.to_pylist():
        held.append(ids)
        size += len(ids) // 4
        if size >= BLOCK_TOKENS:
            yield np.frombuffer(b"".join(held), np.int32).astype(np.int64)
            held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.int32).astype(np.int64)


def _count_successors(batches: Iterator[pa.RecordBatch], tree: Tree, depth: int,
                      candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each frequent word follows each candidate state."""
    for batch in batches:
        found = [np.zeros(0, np.int64)]
        for ids in _number_blocks(batch.column(0)):
            contexts = tree.contexts(ids, depth)
            at = np.minimum(np.searchsorted(candidates, contexts), len(candidates) - 1)
            here = np.flatnonzero((candidates[at] == contexts) & (ids > 0))
            found.append(at[here] * tree.size + ids[here])
        codes, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts.astype(np.int64))], names=["code", "count"])


def _score(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, base, scores, rare, rares = [], [], [], [], [0]
        for tokens, bounds in token_blocks(batch.column(1)):
            ids = tree.ids(tokens)
            root, chances, missing = tree.root[ids], tree.text_chances(ids), np.flatnonzero(ids == 0)
            for start, end in zip(bounds, bounds[1:]):
                sizes.append(end - start)
                base.append(float(root[start:end].sum()))
                scores.append(float(chances[start:end].sum()))
            rares.extend((len(rare) + np.searchsorted(missing, bounds[1:])).tolist())
            rare.extend(tokens[i] for i in missing.tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sizes, np.int64) - np.diff(rares)), pa.array(base, pa.float64()),
             pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(rares, pa.int32()), pa.array(rare, pa.binary()))],
            names=["doc_id", "n_tokens", "n_frequent", "frequent_base", "frequent_score", "rare"])


def suffix_tree_scores(documents: DataFrame, corpus: DataFrame, depth: int = 3, state_count: float = 0.1,
                       successor_count: float = 0.005, divergence: float = 0.02) -> DataFrame:
    """Score every row of `documents` with a tree learned from the column text of `corpus`.

    Returns doc_id, n_tokens (words in lower case, and one end), n_known (tokens the corpus
    has), train_tokens (its size), base_score and score: the text's log10 probability by the root
    alone and by the whole tree. States have `depth` words at most. In a corpus of n tokens, a state must
    occur `state_count` times the square root of n (and 20 times), and a successor or frequent word `successor_count`
    times it (and 4 times). Missing texts are empty ones, which have an end only. Repeated rows
    are scored as often as they occur; other columns are not read. An empty corpus gives every
    token probability 1.
    """
    texts = corpus.select(utf8(F.col("text")).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "word binary, count long").groupBy("word")
                   .agg(F.sum("count").alias("count")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least, successor = max(state_count * total ** 0.5, 20), max(successor_count * total ** 0.5, 4)
    frequent = words.filter(F.col("count") >= successor).orderBy("word").toPandas()
    tree = Tree([bytes(w) for w in frequent["word"]], frequent["count"].to_numpy(np.int64), total, distinct)

    # Candidates for states are frequent words, then frequent pairs of them; a text's end has no successor.
    end = tree.index.get(END, -1)
    candidates = np.flatnonzero(tree.known >= least)
    candidates = candidates[candidates != end]
    follows = tree.known[candidates]
    numbered = stored(texts.mapInArrow(partial(_number_tokens, tree=tree), "ids binary"), "token-numbers")
    for level in range(1, depth + 1):
        if not len(candidates):
            break
        found = stored(numbered.mapInArrow(partial(_count_successors, tree=tree, depth=level, candidates=candidates),
                                        "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))
                       .filter(F.col("count") >= successor), "successors").toPandas()
        where, word = np.divmod(found["code"].to_numpy(np.int64), tree.size)
        counts = found["count"].to_numpy(np.int64)
        tree.grow(candidates, follows, where, word, counts, divergence)
        often = (counts >= least) & (word != end)
        longer = candidates[where[often]] * tree.size + word[often]
        order = np.argsort(longer)
        candidates, follows = longer[order], counts[often][order]

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(documents.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        partial(_score, tree=tree), f"doc_id {kind}, n_tokens long, n_frequent long, frequent_base double, "
        "frequent_score double, rare array<binary>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rest = rare.groupBy("row").agg(
        F.count("count").alias("n_rare"),
        F.sum(F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(tree.whole)))).alias("rare_score"))
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + rare_score).alias("base_score"), (F.col("frequent_score") + rare_score).alias("score"))
