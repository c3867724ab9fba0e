"""Data-quality checks on transcription results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from trunkline.functions import documents, numbers
from trunkline.functions.arrays import length
from trunkline.functions.measures import decimal_literal
from trunkline.operators.calls.results import with_document
from trunkline.operators.calls.transcripts import get_latest_calls


def find_failing_calls(ledger: DataFrame, min_confidence: float) -> DataFrame:
    """Return the ledger row of each failing call, with check names and violation counts in ``failed_checks``.

    Documents are shuffled only for failing rows when selecting each call's latest version.
    """
    document = col("document")
    failed_checks = col("failed_checks")
    checked = (
        with_document(
            ledger,
            "transcript_json",
            documents.SEGMENT_SPANS_FIELD,
            documents.UNTIMED_ITEMS_FIELD,
        )
        .withColumn("segments", documents.extract_timed_segments(document))
        .withColumn("confidences", documents.extract_word_confidences(document))
        .withColumn("failed_checks", _failed_checks(min_confidence))
    )
    failed_record = when(
        length(failed_checks) > 0,
        struct(*ledger.drop("job_name").columns, failed_checks),
    )
    calls = get_latest_calls(checked, failed_record.alias("evidence"))
    return calls.filter(col("evidence").isNotNull()).select("job_name", "evidence.*")


def explode_failed_checks(failing_calls: DataFrame) -> DataFrame:
    """Return one row per call and failed check."""
    return failing_calls.select("job_name", inline("failed_checks"))


def _failed_checks(min_confidence: float) -> Column:
    document = col("document")
    segments = col("segments")
    confidences = col("confidences")
    min_confidence_sum = length(confidences) * decimal_literal(min_confidence)
    violations = {
        "no_file": col("file_key").isNull(),
        "no_timestamp": col("transcription_timestamp").isNull(),
        "no_text": coalesce("transcript_text", lit("")) == "",
        "invalid_json": document.isNull(),
        "no_segments": document.isNotNull() & (length(segments) == 0),
        "low_confidence": numbers.is_below(
            numbers.array_sum(confidences), min_confidence_sum
        ),
        "bad_time": length(
            F.filter(
                segments, lambda span: span["start"].isNull() | span["end"].isNull()
            )
        ),
        "ends_before_start": length(
            F.filter(segments, lambda span: span["end"] < span["start"])
        ),
        "no_speaker": length(
            F.filter(segments, lambda span: span["speaker_label"].isNull())
        ),
    }
    results = (
        struct(lit(name).alias("check_name"), count.cast("bigint").alias("faults"))
        for name, count in violations.items()
    )
    return F.filter(array(*results), lambda result: result["faults"] > 0)
