"""Structured tables derived from the ledger of raw transcriptions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trunkline.functions import documents
from trunkline.functions.times import timestamp_literal
from trunkline.operators.calls.results import with_document
from trunkline.operators.lookup import estimate_hot_key_fan_outs
from trunkline.operators.ranking import latest_per_key
from trunkline.operators.rows import explode_with_position

CALL_TRANSCRIPTS_SCHEMA = f"""
    job_name string, file_key string, file_name string, transcript_text string,
    speaker_segments array<{documents.SEGMENT_TYPE}>, transcription_timestamp timestamp_ntz,
    ingestion_timestamp timestamp_ntz, processed_timestamp timestamp_ntz"""
SPEAKER_UTTERANCES_SCHEMA = """
    job_name string, file_name string, speaker_label string, start_time_seconds double,
    end_time_seconds double, duration_seconds double, transcript_text string,
    transcription_timestamp timestamp_ntz"""


def get_latest_calls(ledger: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``job_name`` and the given columns from each job's most recently ingested row.

    The columns are projected first, so only the derived values are shuffled rather than whole documents.
    """
    versions = ledger.select(
        "job_name", col("ingestion_timestamp").alias("_version"), *columns
    )
    return latest_per_key(versions, ["job_name"], ["_version"]).drop("_version")


def call_transcripts(
    ledger: DataFrame, run_time: datetime, with_items: bool = True
) -> DataFrame:
    """Return completed ledger rows with the raw JSON replaced by parsed speaker segments.

    With ``with_items=False``, segments omit their word timings, which account for most of the parsing cost.
    """
    segments_field = (
        documents.SEGMENTS_FIELD if with_items else documents.SEGMENT_SPANS_FIELD
    )
    completed = ledger.filter(col("transcription_timestamp").isNotNull())
    return with_document(completed, "transcript_json", segments_field).select(
        "job_name",
        "file_key",
        "file_name",
        "transcript_text",
        documents.extract_segments(col("document")).alias("speaker_segments"),
        "transcription_timestamp",
        "ingestion_timestamp",
        timestamp_literal(run_time).alias("processed_timestamp"),
    )


def explode_utterances(calls: DataFrame) -> DataFrame:
    """Explode call transcripts into one row per speaker segment. Each row includes the full call text."""
    start, end = (
        documents.plain_number(col(f"segment.{name}"))
        for name in ("start_time", "end_time")
    )
    return explode_with_position(calls, "speaker_segments", "segment").select(
        "job_name",
        "file_name",
        "segment.speaker_label",
        start.alias("start_time_seconds"),
        end.alias("end_time_seconds"),
        (end - start).alias("duration_seconds"),
        "transcript_text",
        "transcription_timestamp",
    )


def ordered_utterances(calls: DataFrame) -> DataFrame:
    """Return the output of ``explode_utterances`` sorted by job and start time.

    ``calls`` is read several times, so it should be cached or materialised.

    Calls are range-partitioned before the explode, so each transcript is shuffled once rather than once per
    segment. A hot key (a job with enough duplicates to fill a task) is split into separately sorted runs.
    """
    num_partitions = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    job_hash = xxhash64("job_name")
    salt = when(
        job_hash.isin(list(estimate_hot_key_fan_outs(calls, job_hash, num_partitions))),
        spark_partition_id(),
    )
    spans = transform("speaker_segments", lambda segment: segment.dropFields("items"))
    partitioned = calls.withColumns(
        {"speaker_segments": spans, "_run": salt}
    ).repartitionByRange("job_name", "_run")
    return explode_utterances(partitioned).sortWithinPartitions(
        "job_name", "start_time_seconds"
    )


def summarise_utterances(utterances: DataFrame) -> DataFrame:
    """Aggregate all utterances into one row. ``total_speakers`` counts distinct labels, not people."""
    per_speaker = utterances.groupBy("job_name", "speaker_label").agg(
        F.sum("duration_seconds").alias("seconds"),
        count("duration_seconds").alias("timed"),
        F.max("transcription_timestamp").alias("latest"),
    )
    total_seconds = F.sum("seconds")
    return per_speaker.agg(
        count_distinct("job_name").alias("total_calls"),
        count_distinct("speaker_label").alias("total_speakers"),
        F.round(try_divide(total_seconds, F.sum("timed")), 2).alias(
            "avg_utterance_duration_sec"
        ),
        F.round(total_seconds / 60, 2).alias("total_audio_minutes"),
        F.max("latest").alias("last_processed"),
    )


def get_latest_transcripts(calls: DataFrame) -> DataFrame:
    """Return the most recently ingested call transcript for each job."""
    return latest_per_key(calls, ["job_name"], ["ingestion_timestamp"])


def detect_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming calls that are new or newer than the existing row, with their ``merge_action``."""
    existing_versions = existing.select(
        "job_name", col("ingestion_timestamp").alias("stored_at")
    )
    is_new = col("stored_at").isNull()
    return (
        get_latest_transcripts(incoming)
        .join(existing_versions, "job_name", "left")
        .filter(is_new | (col("ingestion_timestamp") > col("stored_at")))
        .withColumn("merge_action", when(is_new, "inserted").otherwise("updated"))
        .drop("stored_at")
    )
