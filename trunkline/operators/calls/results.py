"""Fetch and parse result documents from the object store and convert them to ledger rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    left,
    lit,
    when,
)

from trunkline.functions import documents, recordings
from trunkline.functions.arrays import length
from trunkline.functions.documents import PARSED_OK
from trunkline.functions.times import timestamp_literal
from trunkline.operators.lookup import prefilter_by_keys, salted_join
from trunkline.operators.sizing import repartition_small_input

MISSING = "missing"
REJECTED_SCHEMA = (
    "job_name string, transcript_uri string, reason string, body string, error string"
)


def with_document(df: DataFrame, json_col: str, *fields: str) -> DataFrame:
    """Parse the given fields of ``json_col`` into ``document``, which is null if the value is not a JSON object."""
    return repartition_small_input(df).withColumn(
        "document", documents.parse_document(json_col, *fields)
    )


def with_uri(objects: DataFrame) -> DataFrame:
    """Add each object's ``transcript_uri``, in the format that completed jobs report."""
    return objects.withColumn(
        "transcript_uri", recordings.object_uri(col("bucket"), col("file_key"))
    )


def with_transcript(df: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each ``body`` into ``document``, ``parse_status`` and, on success, ``transcript_text``."""
    document = col("document")
    status = documents.parse_status(col("body"), document)
    text = when(
        status == PARSED_OK, coalesce(documents.first_transcript(document), lit(""))
    )
    parsed = with_document(df, "body", documents.TRANSCRIPTS_FIELD, *extra_fields)
    return parsed.withColumns({"parse_status": status, "transcript_text": text})


def get_transcript_bodies(objects: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return ``transcript_uri`` and ``body`` for the objects that ``jobs`` references, and possibly others.

    A run usually has few jobs, in which case the prefilter keeps unreferenced documents out of the shuffle.
    """
    return prefilter_by_keys(
        with_uri(objects).select("transcript_uri", "body"), jobs, "transcript_uri"
    )


def fetch_transcripts(jobs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Left join ``jobs`` to ``bodies`` on ``transcript_uri`` and parse each ``body``.

    Unmatched jobs get a ``parse_status`` of ``missing``. ``jobs`` is read twice.
    """
    # Documents are far larger than their compressed size suggests, so they must never be broadcast.
    body_lookup = bodies.withColumn("found", lit(True)).hint("merge")
    joined = salted_join(
        jobs, body_lookup, "transcript_uri", "left", spread_by="job_name"
    )
    status = when(col("found"), col("parse_status")).otherwise(MISSING)
    return (
        with_transcript(joined)
        .withColumn("parse_status", status)
        .drop("found", "document")
    )


def build_ledger_rows(fetched: DataFrame, run_time: datetime) -> DataFrame:
    """Build ledger rows for completed jobs whose document parsed successfully."""
    return fetched.filter(col("parse_status") == PARSED_OK).select(
        "job_name",
        "file_key",
        recordings.file_name(col("file_key")).alias("file_name"),
        "transcript_text",
        col("body").alias("transcript_json"),
        col("completion_time").alias("transcription_timestamp"),
        timestamp_literal(run_time).alias("ingestion_timestamp"),
    )


def build_rejected_rows(fetched: DataFrame) -> DataFrame:
    """Return jobs whose document is missing or invalid, with the reason, raw body and any download error."""
    error = col("error") if "error" in fetched.columns else lit(None).cast("string")
    return fetched.filter(col("parse_status") != PARSED_OK).select(
        "job_name",
        "transcript_uri",
        col("parse_status").alias("reason"),
        "body",
        error.alias("error"),
    )


def parse_results(objects: DataFrame, bucket: str) -> DataFrame:
    """Return each result document's parse status with its transcript and counts, or its raw body if rejected."""
    bucket_objects = objects.filter(col("bucket") == bucket)
    parsed = with_transcript(
        bucket_objects, documents.ITEM_TYPES_FIELD, documents.SEGMENT_SPANS_FIELD
    )
    is_valid = col("parse_status") == PARSED_OK
    document = col("document")
    return parsed.select(
        "file_key",
        "parse_status",
        "transcript_text",
        when(is_valid, length(documents.items(document))).alias("item_count"),
        when(is_valid, length(documents.extract_segments(document))).alias(
            "segment_count"
        ),
        when(~is_valid, col("body")).alias("rejected_body"),
    )


def parse_landed_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` and replace it with ``is_valid``, ``job_name`` and ``transcript_text``."""
    document = col("document")
    parsed = files.withColumn(
        "document", documents.parse_document("content", documents.TRANSCRIPTS_FIELD)
    )
    return parsed.withColumns(
        {
            "is_valid": document.isNotNull(),
            "job_name": document["jobName"],
            "transcript_text": documents.first_transcript(document),
        }
    ).drop("content", "document")


def build_language_tagged_rows(
    objects: DataFrame, bucket: str, run_time: datetime
) -> DataFrame:
    """Build ledger rows with a ``language_code`` for every valid ``JOB_NAME.json`` in the results bucket."""
    key = col("file_key")
    document = col("document")
    files = objects.filter((col("bucket") == bucket) & key.endswith(".json"))
    # Exploding a zero- or one-element array drops null documents like ``where`` would, but parses only once.
    valid = with_document(files, "body", documents.LANGUAGE_FIELD).withColumn(
        "document", explode(array_compact(array(document)))
    )
    return valid.select(
        left(key, F.length(key) - len(".json")).alias("job_name"),
        col("body").alias("transcript_json"),
        col("last_modified").alias("transcription_timestamp"),
        timestamp_literal(run_time).alias("ingestion_timestamp"),
        document["results"]["language_code"].alias("language_code"),
    )
