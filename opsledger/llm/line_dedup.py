"""Remove lines that repeat, exactly or nearly, across and within documents.

Lines are compared by their words in lower case, without punctuation around the line. Equal lines of any length
form a group. Lines whose words differ by few edits are linked: they share keys made of neighbouring words (see
`line_words`). Lines meet in a join on those, and an edit distance decides. No similar line is missed. Of each
connected group of lines only the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.common import SPACES, stored, stored_alone
from opsledger.llm.graph import connected_components
from opsledger.llm.line_words import PUNCTUATION, line_features, shared_keys


def _words(line: Column) -> Column:
    """What stands between spaces in lower case, without punctuation around the line."""
    trimmed = F.btrim(F.lower(line), F.lit(SPACES + PUNCTUATION))
    return F.array_remove(F.split(F.replace(trimmed, F.lit("\t"), F.lit(" ")), " "), "")


def word_letters(line: Column) -> Column:
    """A text with one letter for each word's hash, so that edits of words can be counted as edits of letters."""
    codes = F.transform(_words(line), lambda w: F.lpad(F.hex(F.xxhash64(w).bitwiseAND(0x7FFF)), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def allowed_edits(words: Column, similarity: float) -> Column:
    """How many edits a line of so many words may have; rounding never takes one away."""
    return F.floor(words * (1 - similarity) + 1e-6).cast("int")


def is_similar(left: Column, right: Column, similarity: float) -> Column:
    """Whether at most 1 - `similarity` of the words, given as letters, differ by edits."""
    most = allowed_edits(F.greatest(F.length(left), F.length(right)), similarity)
    return F.call_function("levenshtein", left, right, most) >= 0


def _may_be_similar(similarity: float) -> Column:
    """Whether the sizes and parities of the lines l and r allow it."""
    most = allowed_edits(F.greatest("l.n", "r.n"), similarity)
    flipped = F.bit_count(F.col("l.even").bitwiseXOR(F.col("r.even"))) + F.bit_count(F.col("l.odd").bitwiseXOR(F.col("r.odd")))
    return (F.abs(F.col("l.n") - F.col("r.n")) <= most) & (flipped <= 2 * most)


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of the lines l and r that met on enough keys."""
    return (met.groupBy(F.col("l.line").alias("a"), F.col("r.line").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("l.need", "r.need")).alias("need"))
            .filter("shared >= need").select("a", "b"))


def similar_lines(texts: DataFrame, keys: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Return line and group of all lines that are linked to others by similarity; `keys` are their shared ones.

    First the lines of each key are compared with one of them, which joins large groups of like lines. Then all
    lines that share a key are compared unless they are in one group already.
    """
    keyed = keys.join(distinct.select("line", "n", "need", "even", "odd"), "line").select("key", F.struct("line", "n", "even", "odd", "need").alias("l"))
    same = Window.partitionBy("key")
    shared = keyed.select("key", "l", F.min("l").over(same).alias("r"), F.count("*").over(same).alias("lines")).filter("lines > 1")
    shared = stored(shared.select("key", "l", F.when((F.col("l.line") != F.col("r.line")) & _may_be_similar(similarity), F.col("r")).alias("r")),
                    "shared-keys")

    def checked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "line-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        # The last place has an id if any has, and the document can be found by it.
        # Once stored, their size is known, and Spark doesn't shuffle the texts for a few of them.
        places = stored(distinct.join(wanted, "line").select("line", "last.*").groupBy("doc_id", "version")
                        .agg(F.collect_set(F.struct("line", "pos")).alias("wanted")), "line-places")
        joined = texts.join(places, "doc_id").filter(F.xxhash64("text") == F.col("version"))
        found = joined.select(F.split("text", "\n").alias("lines"), "wanted").select("lines", F.explode("wanted").alias("w"))
        letters = stored(found.select("w.line", word_letters(F.get("lines", F.col("w.pos"))).alias("letters"))
                         .dropDuplicates(["line"]), "line-texts")
        return stored(pairs.join(letters.toDF("a", "left"), "a").join(letters.toDF("b", "right"), "b")
                      .filter(is_similar(F.col("left"), F.col("right"), similarity)).select("a", "b"), "line-links")

    links = checked(_candidates(shared.filter("r IS NOT NULL")))
    groups = stored(connected_components(links).toDF("line", "group"), "line-groups")
    grouped = shared.select("key", "l").join(groups, F.col("l.line") == F.col("line"), "left") \
        .select("key", "l", F.coalesce("group", "l.line").alias("group"))
    left = grouped.select("*", F.min("group").over(same).alias("low"), F.max("group").over(same).alias("high")) \
        .filter("low < high").drop("low", "high")
    right = left.select(F.col("key").alias("key_r"), F.col("l").alias("r"), F.col("group").alias("group_r"))
    met = left.join(right, (F.col("key") == F.col("key_r")) & (F.col("group") != F.col("group_r")) & (F.col("l.line") < F.col("r.line"))
                    & _may_be_similar(similarity))
    return connected_components(links.union(checked(_candidates(met)))).toDF("line", "group")


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return doc_id, version and `repeats`, the sorted positions of the lines that must go.

    Only documents with such lines are returned. `version` is a hash of the text; rows that
    repeat both id and text are one document. Of each group of equal or similar lines, the one in the
    document with the smallest id, there the topmost, stays. Lines are similar if edits of at most
    1 - `similarity` of the longer one's words make them equal; it must be over 2/3. Lines without a word never go.
    Missing and empty texts have none.
    """
    if not 2 / 3 < similarity <= 1:
        raise ValueError(f"similarity must be over 2/3 and at most 1, not {similarity}")
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())

    def lines_and_keys() -> list[DataFrame]:
        keyed = stored(line_features(texts, similarity), "keyed-lines")
        return [keyed.drop("keys"), shared_keys(keyed, similarity)]

    # All keys together take more room than the lines, so they don't stay.
    lines, keys = stored_alone(documents.sparkSession, lines_and_keys, "lines")
    distinct = stored(lines.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("count"),
                                                *(F.max(c).alias(c) for c in ("even", "odd", "n", "need"))), "distinct-lines")
    groups = similar_lines(texts, keys, distinct, similarity)

    named = (distinct.join(groups, "line", "left")
             .filter("count > 1 OR group IS NOT NULL").select("line", F.coalesce("group", "line").alias("group"), "first", "count"))
    repeated = (named.groupBy("group").agg(F.min("first").alias("stays"), F.sum("count").alias("count"))
                .filter("count > 1"))
    going = lines.select("line", "place").join(named.select("line", "group").join(repeated, "group").select("line", "stays"), "line") \
        .filter("place <> stays")
    return going.groupBy("place.doc_id", "place.version").agg(F.sort_array(F.collect_set("place.pos")).alias("repeats"))


def without_repeated_lines(documents: DataFrame, **settings) -> DataFrame:
    """Return `document` (a struct of all columns), `text` without its repeated lines, n_lines and n_removed.

    One row per input row; see `repeated_lines` for what goes and for `settings`. Missing
    texts stay missing. Rows without an id keep all their lines.
    """
    [gone] = stored_alone(documents.sparkSession, lambda: [repeated_lines(documents, **settings)], "repeated-lines")
    gone = gone.withColumnRenamed("version", "gone_version")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), "text")
    here = (F.col("id") == F.col("doc_id")) & (F.xxhash64("text") == F.col("gone_version"))
    rows = rows.join(gone, here, "left")
    lines, n_removed = F.split("text", "\n"), F.coalesce(F.size("repeats"), F.lit(0))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeats"))
    rest = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    rows = rows.select("document", "text", "repeats", lines.alias("lines"), n_removed.alias("n_removed"))
    return rows.select("document", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(rest).alias("text"),
                       F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "n_removed")


def repeated_line_groups(documents: DataFrame) -> DataFrame:
    """Return line, doc_id and copies for every line that occurs at least twice, in one document or several.

    Lines are equal if all their characters are; empty ones are left out. Missing texts have none.
    """
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).filter("line <> ''")
    held = lines.groupBy("line", "doc_id").agg(F.count("*").alias("copies"))
    repeated = lines.groupBy("line").agg(F.count("*").alias("all")).filter("all > 1")
    return held.join(repeated, "line", "left_semi").select("line", "doc_id", "copies")
