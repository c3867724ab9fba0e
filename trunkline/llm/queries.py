"""Queries that run each operator on a data directory with production settings, omitting bulky text from the output."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    format_string,
    sha2,
)

from trunkline.llm import (
    exact_dedup,
    html_extraction,
    licences,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from trunkline.llm.corpus import read_corpus_table


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the base rules and calibrated cutoffs."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix with source weights 5, 2 and 1."""
    mix = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.usage().select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_copies(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("checksum")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer_file or default_tokenizer_file(), id_bytes=None
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and hash each document's remaining bytes."""
    cleaned = suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and hash each document's remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all licences detected in each document, along with the most restrictive one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = licences.scan_licences(docs, licences.train_licences(docs))
    all_licences = array_join(array_distinct(col("findings")["licence"]), ",")
    return scanned.withColumn("all_licences", all_licences).drop("findings")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.train_labeller(pages)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
