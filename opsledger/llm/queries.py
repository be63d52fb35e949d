"""The text operators applied to whole tables under one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import bpe
from opsledger.llm.common import fold, read
from opsledger.llm.decontaminate import benchmark_passages
from opsledger.llm.hard_negatives import hard_negatives
from opsledger.llm.language import predict_languages
from opsledger.llm.line_dedup import repeated_line_groups, without_repeated_lines
from opsledger.llm.line_quality import line_quality
from opsledger.llm.packing import pack, token_pieces
from opsledger.llm.simhash import near_duplicates
from opsledger.llm.suffix_tree import suffix_tree_scores
from opsledger.llm.token_counts import token_counts
from opsledger.llm.toxicity import toxicity_scores
from opsledger.llm.warc import archive_pages
from opsledger.llm.whitening import whiten


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    judged = line_quality(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.length("clean_text").alias("clean_chars"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and bytes of every document, and which exceed a context of 4096 tokens."""
    return token_counts(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read(spark, root, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the others are held out."""
    documents = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = predict_languages(documents, documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, of which items."""
    found = benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), "spans")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them; the others are held out."""
    documents = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = toxicity_scores(documents, read(spark, root, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that others, or the document itself, have before it."""
    rest = without_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return rest.select("document.doc_id", "text", "n_lines", "n_removed")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them; the others are held out."""
    documents = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = suffix_tree_scores(documents, documents.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and list their captures in the order of URL and time."""
    return archive_pages(read(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    decoded = bpe.decode(bpe.encode(read(spark, root, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has the next label, as a wrong one to find."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its leading principal components, scaled to variance one; a row for each component."""
    white = whiten(read(spark, root, "embeddings"))
    parts = white.select("*", F.posexplode("whitened").alias("at", "coordinate"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                        F.col("coordinate").alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error")


def repeated_lines_by_document(spark: SparkSession, root: str) -> DataFrame:
    """The lines that occur more than once, with the documents that hold them."""
    return repeated_line_groups(read(spark, root, "documents"))
