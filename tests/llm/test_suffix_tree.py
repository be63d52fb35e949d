"""The suffix tree against a slow version with dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

from opsledger.llm import suffix_tree
from opsledger.llm.suffix_tree import suffix_tree_scores

END = "<end>"


def slow_scores(texts: list[str], corpus: list[str], depth: int = 3, divergence: float = 0.02) -> list[float]:
    tokens = lambda text: text.lower().split() + [END]
    count, follows = Counter(t for text in corpus for t in tokens(text)), Counter()
    for text in corpus:
        words = tokens(text)
        for d in range(1, depth + 1):
            follows.update((tuple(words[i - d:i]), words[i]) for i in range(d, len(words)))
    total = sum(count.values())
    least, successor = max(0.1 * total ** 0.5, 20), max(0.005 * total ** 0.5, 4)
    states: dict[tuple, tuple[dict, float]] = {}

    def chance(word, before):
        p = (count[word] + 1) / (total + len(count) + 1)
        for d in range(1, min(depth, len(before)) + 1):
            if tuple(before[-d:]) in states:
                seen, left = states[tuple(before[-d:])]
                p = seen.get(word, p * left)
        return p

    candidates = {(w,): n for w, n in count.items() if n >= least and w != END}
    for d in range(1, depth + 1):
        new, longer = {}, {}
        for context, n in candidates.items():
            after = {w: c for (s, w), c in follows.items() if s == context and c >= successor and count[w] >= successor}
            below = {w: chance(w, context[1:]) for w in after}
            free = 0.75 * (len(after) + 1) / (n + 1)
            seen = {w: (c - 0.75) / (n + 1) + free * below[w] for w, c in after.items()}
            left, rest = 1 - sum(seen.values()), max(1 - sum(below.values()), 1e-9)
            if sum(p * math.log(p / below[w]) for w, p in seen.items()) + left * math.log(left / rest) >= divergence:
                new[context] = (seen, left / rest)
            longer |= {(*context, w): c for w, c in after.items() if c >= least and w != END}
        states |= new
        candidates = longer
    assert {len(s) for s in states} == set(range(1, depth + 1))
    return [sum(math.log10(chance(w, words[max(i - depth, 0):i])) for i, w in enumerate(words)) for words in map(tokens, texts)]


def test_scores_equal_a_slow_version(spark):
    draw = random.Random(8)
    phrases = ["the old king of the north", "the old queen of the south", "a king of old", "rain in the north", "so it goes"]
    corpus = [" ".join(draw.choice(phrases) if draw.random() < 0.8 else draw.choice("abcdefgh") for _ in range(12)) for _ in range(120)]
    texts = [*corpus[:5], "The OLD king of the south", "never seen", "", None, corpus[0], corpus[0] * 400]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "so it goes", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word string")
    learned = spark.createDataFrame([(t,) for t in corpus], "text string")
    found = suffix_tree_scores(frame, learned).collect()
    want = dict(zip([r[0] for r in rows], slow_scores([r[1] or "" for r in rows], corpus)))
    assert len(found) == len(rows)
    for row in found:
        assert math.isclose(row.score, want[row.doc_id], rel_tol=1e-9), row
    assert suffix_tree_scores(frame.limit(0), learned).count() == 0


def test_texts_are_split_once_for_all_depths(spark, monkeypatch):
    splits, split = spark.sparkContext.accumulator(0), suffix_tree.tokens_of

    def counted(text):
        splits.add(1)
        return split(text)

    monkeypatch.setattr(suffix_tree, "tokens_of", counted)
    texts = spark.createDataFrame([(i, "the old king of the north " * 30) for i in range(10)], "doc_id long, text string")
    assert len(suffix_tree_scores(texts, texts).collect()) == 10
    # Once to count words, once to number them and once to score them.
    assert splits.value == 30
