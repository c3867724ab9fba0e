"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
materialized as Parquet in shared storage, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from trunkline.llm import exact_dedup, mixing, packing, quality, simhash
from trunkline.llm.corpus import read_corpus_table
from trunkline.llm.queries import default_tokenizer_file
from trunkline.sources.workspace import leaves_only_its_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds validated against the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are evaluated as usual.
    """
    return quality.drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ``doc_id``.

    Null and empty texts count as duplicates. Identical rows are kept once, and rows with a null ID are dropped.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of SimHash fingerprints connected by Hamming distance <= 3.

    Null and empty texts share a cluster. Identical rows are kept once, and rows with a null ID are dropped.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, radius=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to meet the per-source targets, then shuffle the result.

    A null source is treated as its own source, and duplicate rows count as one document. Rows with no words or
    a null ID are never sampled.
    """
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, returning one row per piece with its position and 16-bit token IDs.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed once per occurrence.
    """
    return packing.pack_documents(docs, default_tokenizer_file(), id_bytes=2)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Every stage handles texts of any length without truncation and returns empty output for empty input. All but
    the last pass through every input column, regardless of its name.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = leaves_only_its_result(stage)(spark, docs, sf_dir)
    return docs
