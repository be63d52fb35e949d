"""BPE coding and the operators on embeddings against the library and brute force, on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import bpe
from opsledger.llm.common import tokenizer_path
from opsledger.llm.hard_negatives import hard_negatives
from opsledger.llm.whitening import components, whiten

ODD_TEXTS = [None, "", " ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|", "aaaa aaaaa aaaaaaa", "  \n\n \t x", " " * 999,
             "=-" * 500, "՘x\U0003fc3b y\x00\x1f\x85　", "don't I'LL we'll", "x" * 100_001, "漢字🙂é" * 50]


@pytest.fixture(scope="module")
def coder():
    return bpe.ByteBpe(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return bpe.Pieces(bpe.vocabulary_file(tokenizer_path("byte_bpe_50k.json")))


def test_ids_equal_the_library(coder, pieces):
    draw = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(draw.choices("abc eé漢🙂'1 \n", k=draw.randint(1, 60))) for _ in range(500)]
    texts += ["".join(chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(40))
              for _ in range(300)]
    texts.append("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)))
    for text, coded in zip(texts, coder.encode(texts)):
        ids = np.frombuffer(coded, "<u4").tolist()
        assert ids == coder.library.encode(text, add_special_tokens=False).ids
        assert pieces.decode(coded) == text


def test_broken_characters_decode_like_the_library(coder, pieces):
    ids = np.frombuffer(coder.encode(["漢字🙂"])[0], "<u4")
    for part in (ids[1:], ids[:-1], ids[::-1]):
        want = coder.library.decode(part.tolist(), skip_special_tokens=False)
        assert pieces.decode(part.tobytes()) == want


def test_tables_are_coded_row_by_row(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (5, ODD_TEXTS[5], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    decoded = bpe.decode(bpe.encode(documents)).collect()
    assert sorted((str(r.doc_id), r.text) for r in decoded) == sorted((str(i), t or "") for i, t, _ in rows)
    assert bpe.decode(bpe.encode(documents.limit(0))).count() == 0


def vectors(seed: int, n: int, width: int = 12) -> list[tuple[int, list[float], int]]:
    """Made-up vectors around one centre for each of three labels, some of them equal."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((3, width))
    made = [(i, (centres[i % 3] + 0.8 * draw.standard_normal(width)).tolist(), i % 3) for i in range(n)]
    return made + [(n + i, made[3 * i % 30][1], made[i][2]) for i in range(n // 4)]


ODD_VECTORS = [(9001, None, 1), (9002, [1.0, None], 1), (9003, [math.nan] * 12, 1), (9004, [math.inf] * 12, 2)]
COLUMNS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    steps = {i: [math.floor(256 * c) for c in v] for i, v, _ in rows}
    label = {i: y for i, _, y in rows}
    found = []
    for anchor in (i for i in steps if i % every == 0):
        score = {i: sum(a * b for a, b in zip(steps[anchor], s)) for i, s in steps.items()}
        ranked = sorted((i for i in steps if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if label[i] == label[anchor]][:positives]:
            fit = [i for i in ranked if label[i] != label[anchor]
                   and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found += [(anchor, positive, at, i, score[positive], score[i]) for at, i in enumerate(fit[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [{}, {"block_anchors": 7, "block_rows": 40}])
def test_hard_negatives_equal_brute_force(spark, blocks):
    rows = vectors(4, 200) + [(8000, [0.0] * 12, 1), (8005, [-3.0, 2.0], 0)]
    padded = [(i, v + [0.0] * (12 - len(v)), y) for i, v, y in rows]
    table = spark.createDataFrame(rows + ODD_VECTORS + [(9005, [1.0] * 12, None)], COLUMNS).withColumn("steps", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, **blocks)
    assert sorted(map(tuple, found.collect())) == brute_force(padded, 5)


def test_hard_negatives_of_few_rows(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(nothing, F.col("vec_id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], COLUMNS)
    assert hard_negatives(alone, F.col("vec_id") == 0).count() == 0


def test_components_equal_the_library():
    draw = np.random.default_rng(0)
    turn = np.linalg.qr(draw.standard_normal((10, 10)))[0]
    clustered = turn @ np.diag([5, 5, 5, 1, 1, 1, 0, 0, 0, 0.0]) @ turn.T
    for covariance in [np.cov(draw.standard_normal((n, 3 * n))) for n in (2, 3, 40)] + [np.eye(6), clustered]:
        values, found = components(covariance, 32)
        want = np.linalg.eigvalsh(covariance)[::-1][:len(values)]
        assert np.allclose(values, want, atol=1e-13 * want[0])
        assert np.allclose(covariance @ found, found * values, atol=1e-12 * want[0])
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-12)
    assert len(components(clustered, 32)[0]) == 6


def test_whitening_equals_the_formula(spark):
    rows = vectors(5, 120)
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows + ODD_VECTORS, COLUMNS), at_most=4).collect()}
    steps = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    n, total = len(steps), steps.sum(0)
    centred = steps - total / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1], turn[:, ::-1]
    want = (centred @ turn / np.sqrt(values))[:, :4]
    white = np.array([found[i].whitened for i, _, _ in rows])
    assert len(found) == n and np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    for (i, _, _), x in zip(rows, steps.tolist()):
        assert found[i].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, total)) and found[i].n == n
    assert np.allclose(found[0].explained, values[:4] / values.sum()) and found[0].identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whiten(spark.createDataFrame(ODD_VECTORS, COLUMNS)).count() == 0
    equal = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)], COLUMNS)).collect()
    assert [(r.vec_id, r.deviation, r.whitened, r.explained) for r in equal] == [(1, 0, [], [])] * 2
    short = whiten(spark.createDataFrame([(1, [1.0], 0), (2, [0.0, 0.0], 0), (3, [1e300, 1.0], 0)], COLUMNS)).collect()
    assert len(short) == 3 and short[0].identity_error < 1e-6 and all(r.deviation > 0 for r in short)
