"""Clean documents line by line, then reject those that lose too much of their text.

A line is removed if it breaks a rule on punctuation (dense symbols, or a short line that no
sentence ends), on navigation (entries between separators) or on boilerplate (notices, prompts
and policies of web pages, in lines of less than 200 characters). Before that, counts over the whole text find documents that are too short
or mostly repeat themselves. Everything is built of SQL functions on one row at a time, so
documents are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import SPACES

BREAK = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
# Lower-case phrases of notices and prompts that web pages repeat around their content.
BOILERPLATE = (r"all rights reserved|cookie|privacy policy|terms of (use|service)|enable javascript|"
               r"sign up for|subscribe to|log ?in to|click here|newsletter|back to top|skip to content")


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a missing text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, BREAK))


def coded_windows(hashes: Column, width: Column) -> Column:
    """One number for each window of three words: its hash above its position, of `width` bits."""
    mix = lambda x, y: F.shiftleft(x, 1).bitwiseXOR(y)
    rest = lambda start: F.slice(hashes, start, F.greatest(F.size(hashes) - 2, F.lit(0)))
    windows = F.zip_with(F.zip_with(rest(1), rest(2), mix), rest(3), mix)
    return F.transform(windows, lambda h, i: F.call_function("shiftleft", F.coalesce(h, F.lit(0)), width).bitwiseOR(i))


def repeated_positions(coded: Column, width: Column) -> Column:
    """Positions, in order, of the windows that the text holds at least twice.

    `coded` is sorted, so equal windows stand next to each other.
    """
    position = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
    again = F.filter(F.sequence(F.lit(1), F.size(coded) - 1), lambda i: F.call_function(
        "shiftright", F.get(coded, i).bitwiseXOR(F.get(coded, i - 1)), width) == 0)
    again = F.when(F.size(coded) > 1, again).otherwise(F.expr("cast(array() as array<int>)"))
    both = F.flatten(F.transform(again, lambda i: F.array(F.get(coded, i - 1), F.get(coded, i))))
    return F.sort_array(F.array_distinct(F.transform(both, lambda x: x.bitwiseAND(position))))


def spoiled(line: Column) -> Column:
    """Whether a line breaks a rule."""
    size = F.length(line)
    symbols = F.regexp_count(line, F.lit(f"[{SYMBOLS}•»›!]"))
    unfinished = (size < 60) & ~line.rlike(r"[.!?:;…。！？\"'”’»)\]]\s*$")
    return (symbols * 20 > size) | unfinished | ((size < 200) & F.lower(line).rlike(BOILERPLATE))


def line_quality(documents: DataFrame, min_words: int = 50, max_repeated: int = 50,
                 min_left: int = 50) -> DataFrame:
    """Judge each row of `documents`, which must have a column text.

    Returns one row per input row: `document`, a struct of all its columns; `clean_text`, its
    lines that pass; the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words;
    base_failed (fewer than `min_words` words, or more than `max_repeated` percent of them in
    repeated windows); and kept (not base_failed, and at least `min_left` percent of the
    characters are left). A missing text has no words and is not kept. Blank lines stay.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = documents.select(F.struct("*").alias("document"), "text")
    rows = rows.select("document", "text", words(F.col("text")).alias("words"), lines.alias("lines"))
    n_words = F.size("words").cast("long")
    rows = rows.select(
        "document", "text", "lines", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.bin(n_words)).cast("int").alias("width"))
    rows = rows.withColumn("coded", F.sort_array(coded_windows(F.col("hashes"), F.col("width")))).drop("hashes")
    full = F.filter("lines", lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.select(
        "document", "text", "n_words", "word_chars", repeated_positions(F.col("coded"), F.col("width")).alias("positions"), full.alias("full"),
        F.filter("lines", lambda line: ~spoiled(line) | (F.btrim(line, F.lit(SPACES)) == "")).alias("passed"))
    apart = F.transform("positions", lambda p, i: F.least(
        F.coalesce(F.get("positions", i + 1) - p, F.lit(3)), F.lit(3)))
    text = F.coalesce("text", F.lit(""))
    rows = rows.select(
        "document", F.when(F.col("text").isNotNull(), F.array_join("passed", "\n")).alias("clean_text"),
        "n_words", "word_chars",
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
        F.length(text).alias("length"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = 100 * F.length(F.coalesce("clean_text", F.lit(""))) >= min_left * F.col("length")
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left).drop("length")
    # A filter on these columns must not move below them, or it would compute them again for each use.
    return rows.select(F.explode(F.array(F.struct("*"))).alias("judged")).select("judged.*")
