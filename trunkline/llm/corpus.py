"""Corpus table schemas, document keys and helpers shared by the operators.

A document is identified by a composite key of its ``doc_id`` and the checksum of its text. Results for
different texts therefore stay separate even when they share an ID.
"""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, xxhash64
from pyspark.sql.types import StructType

from trunkline.operators.sizing import repartition_small_input
from trunkline.sources.inputs import get_table_paths
from trunkline.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

DOCUMENT_KEY = ["doc_id", "checksum"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        *get_table_paths(spark, data_dir, table_name)
    )


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("checksum"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the document key, non-null ``text`` and ``extra_columns``. Drop the rest to avoid name collisions."""
    return repartition_small_input(docs).select(
        *document_key(), text_or_empty().alias("text"), *extra_columns
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def select_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return all columns of the documents that match ``selected_keys``, deduplicated by document key."""
    deduplicated = select_keyed_rows(docs).dropDuplicates(DOCUMENT_KEY)
    return deduplicated.join(
        selected_keys.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    ).select("row.*")


def bounded_sample(
    sizes: DataFrame, key: str, max_rows: int, max_size: int
) -> DataFrame:
    """Draw a deterministic random sample of at most ``max_rows`` keys with a total ``size`` of at most ``max_size``.

    The result has a broadcast hint, so joining to it selects the sampled rows without shuffling the rest.
    Null keys, duplicate keys and rows larger than a tenth of ``max_size`` are excluded.
    """
    key_stats = sizes.groupBy(key).agg(
        F.max("size").alias("size"), count(key).alias("rows")
    )
    eligible = materialize(
        key_stats.filter((col("rows") == 1) & (col("size") <= max_size // 10))
    )
    # Hashes are uniform, so the smallest fall well below this threshold. Filtering avoids a full top-N from each task.
    key_hash = xxhash64(key) / 2.0**64 + 0.5
    threshold = (2 * max_rows + 100) / max(1, eligible.count())
    sort_keys = [key_hash, col(key)]
    sampled = eligible.filter(key_hash <= threshold).orderBy(sort_keys).limit(max_rows)
    with_running_total = sampled.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(sort_keys))
    )
    return broadcast(with_running_total.filter(col("so_far") <= max_size).select(key))


def map_with_model[Model](
    df: DataFrame,
    model: Model,
    map_func: Callable[[Model, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a broadcast model of bounded size. Its class is pickled by value, like all task code."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    return df.mapInArrow(
        lambda batches: map_func(pickle.loads(broadcast_model.value), batches), schema
    )
