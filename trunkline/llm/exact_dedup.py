"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and its *recipe* is the ordered list of its chunk IDs. A chunk ID
is the chunk's 64-bit hash, checked for collisions across the whole corpus: chunks are compared byte for byte,
and when distinct chunks share a hash, their bytes are included in their IDs. Equal recipes therefore guarantee
equal texts.

The collision check is the only shuffle that carries text, and each task deduplicates its chunks before sending
them. Later stages shuffle only recipes, which are about 2% of the size. This module uses only the DataFrame API.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    decode,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trunkline.llm.columns import remove_white_space
from trunkline.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_documents_by_key,
)
from trunkline.operators.lookup import lookup_join
from trunkline.sources.workspace import materialize

MIN_CHUNK_BYTES = 768
MAX_CHUNK_BYTES = 8192
_BOUNDARY_BYTES = 8


def find_exact_copies(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return one row per document with its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing ASCII whitespace, and ``text_sha256`` is the digest of
    that normalised text. Each group keeps the document with the most code points, breaking ties by smallest
    ``doc_id``. Null, empty and blank texts are all equal, and texts are compared in full regardless of length.
    Rows with the same ``doc_id`` and text count as one document, and rows with a null ``doc_id`` are dropped.
    Other columns are ignored, and empty input gives empty output.
    The result does not depend on ``chunk_hash``; a weak hash only affects performance.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    recipes = materialize(compute_chunk_recipes(texts, chunk_hash))
    sort_key = struct((-col("code_points")).alias("shortness"), *DOCUMENT_KEY)
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("stays"), count("*").alias("group_size")
    )
    joined = lookup_join(
        recipes,
        materialize(groups.filter("group_size > 1")),
        "recipe",
        "left",
        spread_by="doc_id",
    )
    canonical = coalesce("stays", sort_key)
    return joined.select(
        *DOCUMENT_KEY,
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical == sort_key).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return all columns of the documents that ``find_exact_copies`` marks as ``kept``."""
    return select_documents_by_key(
        docs, materialize(find_exact_copies(docs).filter("kept").select(DOCUMENT_KEY))
    )


def compute_chunk_recipes(
    texts: DataFrame, chunk_hash: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return each document's key, ``code_points``, ``text_sha256`` and ``recipe``.

    ``texts`` is the output of ``select_keyed_texts``.
    """
    normalised = col("bare")
    chunks = (
        texts.withColumn("bare", remove_white_space(col("text")))
        .select(
            *DOCUMENT_KEY,
            length("text").alias("code_points"),
            sha2(normalised, 256).alias("text_sha256"),
            normalised,
        )
        .select(
            "*",
            posexplode_outer(content_defined_chunks(normalised)).alias(
                "position", "chunk"
            ),
        )
        .withColumn("hash", chunk_hash(col("chunk")))
        .drop("bare")
    )
    distinct_chunks = chunks.select("hash", "chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("hash")
        .agg(count("*").alias("claims"))
        .filter("claims > 1")
    )

    # 64-bit hash collisions are rare, so skip the join when there are none.
    colliding_chunk = lit(None).cast("string")
    if not collisions.isEmpty():
        chunks = lookup_join(chunks, collisions, "hash", "left", spread_by="doc_id")
        colliding_chunk = when(col("claims").isNotNull(), col("chunk"))
    with_ids = chunks.withColumn(
        "identifier", struct("hash", colliding_chunk.alias("proof"))
    )
    sorted_ids = sort_array(collect_set(struct("position", "identifier")))
    return with_ids.groupBy(*DOCUMENT_KEY, "code_points", "text_sha256").agg(
        sorted_ids["identifier"].alias("recipe")
    )


def content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks, each a string with one Latin-1 character per byte.

    A chunk ends after eight bytes that each belong to a position-specific, pseudo-random half of the byte values.
    This is equivalent to an 8-bit sliding-window hash, in a form that a regex can match. An edit therefore shifts
    only nearby chunk boundaries, in any writing system.
    """
    boundary = "".join(
        _build_boundary_byte_class(position) for position in range(_BOUNDARY_BYTES)
    )
    body = (
        f".{{{MIN_CHUNK_BYTES - _BOUNDARY_BYTES},{MAX_CHUNK_BYTES - _BOUNDARY_BYTES}}}?"
    )
    pattern = f"(?s){body}{boundary}|.{{1,{MAX_CHUNK_BYTES}}}+"
    return regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(pattern), 0
    )


def _build_boundary_byte_class(position: int) -> str:
    byte_values = (
        value
        for value in range(256)
        if hashlib.sha256(bytes([position, value])).digest()[0] % 2
    )
    return "[" + "".join(rf"\x{value:02x}" for value in byte_values) + "]"
