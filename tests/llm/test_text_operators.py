"""The text operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from opsledger.llm import decontaminate, packing, simhash, token_counts
from opsledger.llm.common import bounded_sample, tokenizer_path
from opsledger.llm.graph import connected_components
from opsledger.llm.language import predict_languages
from opsledger.llm.line_dedup import repeated_line_groups, without_repeated_lines
from opsledger.llm.line_quality import line_quality
from opsledger.llm.line_words import common_pairs, line_features, shared_keys
from opsledger.llm.suffix_tree import suffix_tree_scores
from opsledger.llm.toxicity import toxicity_scores
from opsledger.llm.warc import LoserTree, archive_pages, order, payload_digest
from opsledger.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, line: int = 12) -> str:
    """Made-up sentences; equal seeds give equal texts."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) + "." for i in range(0, words, line))


TEXTS = [prose(1, 90), prose(1, 90), prose(2, 200), None, "", " \n\t ", "one", "a b c a b c a b c",
         "x " * 80, "é\x00漢字 ß # | <b>\nHome\nHome\n", prose(3, 60) + "\n" + prose(3, 60), prose(4, 3000)]


@pytest.fixture(scope="module")
def documents(spark):
    """Clashing extra columns, a row without an id and a repeated row are part of it."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, prose(9, 70), None, None), (2, TEXTS[2], "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, bits long").cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")


def test_line_quality_counts(documents):
    for row in line_quality(documents).collect():
        text = row.document.text or ""
        words, places = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        covered = {p + j for found in places.values() if len(found) > 1 for p in found for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_line_quality_verdict(spark):
    menu = "Home | News | Sports | Contact | Imprint | Search | Help"
    rows = [(1, prose(1, 90) + "\n" + menu), (2, " | ".join(prose(2, 90).split()))]
    kept = {r.document.doc_id: r for r in line_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert kept[1].kept and kept[1].clean_text == prose(1, 90)
    assert not kept[2].kept and not kept[2].base_failed


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (60, 8)])
def test_token_counts_equal_the_library(chunk, overlap):
    counter = token_counts.PieceCounter(tokenizer_path("piece_bpe_32k.model"))
    for text in [t or "" for t in TEXTS] + ["a  b", " a", "a ", "a▁ b", "y" * 500, "漢字 " * 99]:
        assert counter.count(text, chunk, overlap) == len(counter.encoder.encode(text))


def test_packing_places_every_piece_once(documents, nothing):
    pieces = packing.token_pieces(documents, size=64)
    packed = packing.pack(pieces, size=64).collect()
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(packed) == pieces.count() and len(sequences) <= sum(r.length for r in packed) / 64 + 2
    assert packing.pack(packing.token_pieces(nothing)).count() == 0
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids = defaultdict(bytes)
    for row in sorted(packed, key=lambda r: r.piece):
        if row.doc_id not in (None, 2):
            ids[row.doc_id] += row.ids
    for doc_id, coded in ids.items():
        want = library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(coded, "<u4").tolist() == want


def test_new_words_are_encoded_together(monkeypatch):
    """With a full memo too, and with the library's ids for words in other cases, with stops, or odd ones made up here."""
    monkeypatch.setattr(packing, "MEMO_WORDS", 0)
    words = packing.WordIds(tokenizer_path("word_bpe_49k.json"))
    library, calls = words.tokenizer, []

    class Counting:
        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

    words.tokenizer = Counting()
    texts = [prose(5, 400), "It's. IT'S, a.. b., (c). 3.14,5 \u0130. \u03a3\u03b1\u03c2. \u00c9t\u00e9, e\u0301. \u0958.", "<|endoftext|> A. <|ENDOFTEXT|>,x"]
    for number, text in enumerate(texts):
        parts = packing._words(text.encode())
        words.learn(set(parts))
        coded = b"".join(map(words.__getitem__, parts))
        assert np.frombuffer(coded, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        if number == 0:
            assert len(set(parts)) > 20 and len(calls) < 5


def test_best_fit_takes_the_tightest_sequence():
    draw = random.Random(5)
    lengths = np.array([draw.randint(1, 50) for _ in range(400)])
    free: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [i for i, room in enumerate(free) if room >= length]
        at = min(fits, key=lambda i: free[i]) if fits else len(free)
        free[at:at + 1] = [(free[at] if fits else 50) - length]
    assert packing.best_fit(lengths, 50)[0].max() + 1 == len(free)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_near_duplicates_equal_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents).collect()
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in rows]
    for row in rows:
        assert int(row.fingerprint, 16) == simhash.fingerprint(
            (prose(9, 70) if row.doc_id is None else TEXTS[row.doc_id] or "").encode())
        group, grown = {int(row.fingerprint, 16)}, True
        while grown:
            more = {q for _, q in prints if any((q ^ p).bit_count() <= 4 for p in group)} - group
            group, grown = group | more, bool(more)
        assert row.component_id == min((i for i, p in prints if p in group and i is not None), default=None)
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_find_every_near_fingerprint(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(300)}
    prints |= {p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for p in list(prints)[:150]}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = connected_components(simhash.near_links(spark.createDataFrame(signed, "bits long"), 4)).collect()
    near = {p for p in prints for q in prints if p != q and (p ^ q).bit_count() <= 4}
    assert {r.node % (1 << 64) for r in found} == near


def test_repeated_and_similar_lines_go(spark, nothing):
    line = " ".join(prose(1, 60, 60).split())
    similar = line.replace(line.split()[30], "changed", 1)
    rows = [(1, f"{line}\nOk.\nown words of the first document here"), (2, f"Ok.\n{line.upper()}\nother words of the second text"),
            (3, None), (4, ""), (5, line), (5, line), (6, f"{line}\n{line}"), (None, line), (7, similar)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS line", "'a' AS lines")
    got = Counter((r.document.doc_id, r.text) for r in without_repeated_lines(frame).collect())
    assert got[(2, "other words of the second text")] == 1 and got[(3, None)] == got[(4, "")] == 1
    assert got[(5, "")] == 2 and got[(6, "")] == 1 and got[(7, "")] == 1 and got[(None, line)] == 1
    assert without_repeated_lines(nothing).count() == 0


def word_edits(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_similar_lines_equal_all_pairs(spark):
    """Random edits up to and over the limit, in lines of several lengths, with few and with many different words."""
    draw, lines = random.Random(6), []
    for size in (4, 5, 6, 10, 12, 20, 30, 50, 130):
        for vocabulary in (12, 3000):
            for _ in range(6):
                line = [f"w{draw.randrange(vocabulary)}" for _ in range(size)]
                lines.append(line)
                for edits in {1, size // 5, size // 5 + 1}:
                    near = list(line)
                    for at in sorted(draw.sample(range(size), edits), reverse=True):
                        near[at:at + 1] = draw.choice([[], ["new"], [near[at], f"n{at}"]])
                    lines.append(near)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longest = max(len(a), len(b))
            if group[i] != group[j] and 5 * abs(len(a) - len(b)) <= longest and 5 * word_edits(a, b) <= longest:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    stay = {r.document.doc_id for r in without_repeated_lines(frame).collect() if not r.n_removed}
    assert stay == set(group)


def test_common_words_do_not_bring_unlike_lines_together(spark):
    """Made-up lines of 200 words each, which share nothing but two long words."""
    lines = [" ".join(["internationalization", "responsibilities", *(f"w{i}x{k}" for k in range(198))]) for i in range(40)]
    texts = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert shared_keys(line_features(texts, 0.8), 0.8).count() == 0


def test_common_pairs_take_little_memory(spark):
    """Made-up text with 200,000 pairs of words, each found twice, read without Arrow."""
    text = " ".join(f"w{i}" for i in range(200_000))
    texts = spark.createDataFrame([(text,), (text,)], "text string")
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    tracemalloc.start()
    try:
        levels = common_pairs(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(arrow, before)
    assert np.count_nonzero(levels) > 190_000 and levels.max() >= 1
    assert peak < 24 << 20


def test_short_repeated_lines_go(spark):
    rows = [(1, "All rights reserved.\nHome"), (2, "all rights reserved\n--\n--\nhome!")]
    got = {r.document.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: rows[0][1], 2: "--\n--"}


def test_only_the_repeats_stay_stored(spark):
    """What was stored on the way to them would otherwise take room until the session ends."""
    folder = Path(work_dir(spark).removeprefix("file:")) / "opsledger/llm"
    before = set(folder.glob("*"))
    rows = without_repeated_lines(spark.createDataFrame([(1, "a b c d e"), (2, "a b c d f")], "doc_id int, text string"))
    assert [p.name.rpartition("-")[0] for p in set(folder.glob("*")) - before] == ["repeated-lines"]
    assert sorted(r.n_removed for r in rows.collect()) == [0, 1]


def test_long_line_with_words_put_in_front_goes(spark):
    long = " ".join(prose(7, 3000, 3000).split())
    rows = [(1, long), (2, f"{' '.join(prose(8, 120, 120).split())} {long}")]
    got = {r.document.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: long, 2: ""}


def test_reordered_line_does_not_part_similar_lines(spark):
    """Every choice of the reordered line's place is tried, as any line of a group may be its first."""
    words = prose(11, 30, 30).rstrip(".").split()
    rows = [(10 * i + k, " ".join(f"{w}{i}" for w in line)) for i in range(8)
            for k, line in enumerate([words[::-1], words, words[:9] + words[10:] + words[9:10]])]
    got = {r.document.doc_id: r.n_removed for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: int(i % 10 == 2) for i, _ in rows}


def test_benchmark_passages_equal_plain_search(spark, documents):
    words = decontaminate.words_of(TEXTS[2].encode())
    items = [(1, b" ".join(words[20:45]).decode().upper()), (2, "x"), (3, None), (4, "a, b! c"), (None, "one"), (5, "nowhere " * 12)]
    frame = spark.createDataFrame(items, "item_id long, text string")
    for block in (8 << 20, 60):
        for row in decontaminate.benchmark_passages(documents, frame, block_bytes=block).collect():
            text = decontaminate.words_of((prose(9, 70) if row.doc_id is None else TEXTS[row.doc_id] or "").encode())
            hit, held = set(), set()
            for item, passage in items:
                string = decontaminate.words_of((passage or "").encode())
                size = min(10, len(string))
                for window in {tuple(string[i:i + size]) for i in range(len(string) - size + 1)} if size else ():
                    for at in range(len(text) - size + 1):
                        if tuple(text[at:at + size]) == window:
                            hit |= set(range(at, at + size))
                            held |= {str(item)} if item is not None else set()
            assert row.n_words == len(text) and row["items"] == sorted(held)
            assert {i for s in row.spans for i in range(s.start, s.end)} == hit


def test_suffix_tree_learns_contexts(spark, nothing):
    draw = random.Random(1)
    texts = [" ".join(w for _ in range(40) for w in draw.choice([("red", "fox"), ("blue", "sea")])) for _ in range(80)]
    frame = spark.createDataFrame(list(enumerate([*texts, None, "", "unseen"])), "doc_id int, text string")
    rows = {r.doc_id: r for r in suffix_tree_scores(frame, frame.filter("doc_id < 60")).collect()}
    assert all(rows[i].score > rows[i].base_score + 10 for i in range(60, 80))
    assert rows[80].n_tokens == rows[81].n_tokens == 1 and (rows[82].n_tokens, rows[82].n_known) == (2, 1)
    assert {r.score for r in suffix_tree_scores(frame, nothing).collect()} == {0.0}


def test_languages_and_toxicity_of_held_out_texts(spark, nothing):
    draw = random.Random(2)
    write = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))
    rows = [(i, write("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two", 0) for i in range(120)]
    # The insult stands for toxic language; every third text has it.
    rows = [(i, t + " dimwit" * 2 if i % 3 == 0 else t, lang, int(i % 3 == 0)) for i, t, lang, _ in rows]
    frame = spark.createDataFrame(rows + [(200, None, None, None), (201, "12 !", None, None)],
                                  "doc_id long, text string, lang string, toxic int")
    examples = frame.filter("doc_id < 90")
    languages = {r.doc_id: r.lang_pred for r in predict_languages(frame, examples).collect()}
    assert languages[200] == languages[201] == "und"
    assert all(languages[i] == lang for i, _, lang, _ in rows)
    scores = {r.doc_id: r.score for r in toxicity_scores(frame, examples).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows) and len(scores) == 122
    assert {r.lang_pred for r in predict_languages(frame, nothing).collect()} == {"und"}
    assert {r.score for r in toxicity_scores(frame, nothing).collect()} == {0.5}
    assert toxicity_scores(nothing, examples).count() == 0
    # Repeated rows, other columns and labels of unknown documents change nothing.
    again = toxicity_scores(frame.union(frame), examples.select("doc_id", "toxic", "lang").union(examples.selectExpr("doc_id + 9999", "1", "lang")))
    assert {(r.doc_id, r.score) for r in again.collect()} == set(scores.items()) and again.count() == 244


def test_samples_of_rows_without_an_id_are_bounded(spark):
    frame = spark.range(4000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CONCAT('text ', id) AS text", "'one' AS lang")
    assert 50 < bounded_sample(frame, "lang", 100).count() < 150


def test_archives_give_back_what_was_written(spark):
    html = "<p>a\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(3, "http://b.org/x", html), (1, "https://www.a.org/", html), (2, None, None), (4, "http://b.org/a", "é"), (5, "", "")]
    rows = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    digest = lambda text: (len(text.encode()), payload_digest(text.encode()))
    assert got == {1: (*digest(html), "response", None), 3: (*digest(html), "revisit", 1), 4: (*digest("é"), "response", None),
                   2: (*digest(""), "response", None), 5: (*digest(""), "revisit", 2)}
    assert [order(tuple(r)) for r in rows] == sorted(order(tuple(r)) for r in rows)


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(runs):
    draw = random.Random(runs)
    parts = [sorted(((str(draw.randint(0, 30)), "t", draw.randint(0, 9)) for _ in range(draw.randint(0, 20))), key=order)
             for _ in range(runs)]
    assert [order(c) for c in LoserTree([iter(p) for p in parts])] == sorted(order(c) for p in parts for c in p)


def test_groups_of_repeated_lines(spark):
    frame = spark.createDataFrame([(1, "a\nb\na\n\n"), (2, "b\nc\n\nB"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_line_groups(frame).collect())) == [("a", 1, 2), ("b", 1, 1), ("b", 2, 1)]
