"""Word-level transcript data and speech recognition confidence metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from trunkline.functions import documents, numbers
from trunkline.functions.arrays import length
from trunkline.functions.measures import decimal_literal, ratio
from trunkline.operators.calls.results import with_document
from trunkline.operators.calls.transcripts import get_latest_calls


def build_word_table(ledger: DataFrame) -> DataFrame:
    """Return one row per word or punctuation mark in each call, with timing, confidence and speaker.

    Each word gets the speaker of the first segment that lists its start and end times. Speaker assignments
    and words are concatenated into one array and matched with a window partitioned by those times, which
    requires a sort but no join or extra shuffle.
    """
    document = col("document")

    def build_entry(span: Column, assignment: Column, item: Column) -> Column:
        times = (span[name].alias(name) for name in ("start_time", "end_time"))
        return struct(*times, assignment.alias("claim"), item.alias("item"))

    def build_speaker_entries(segment: Column, index: Column) -> Column:
        assignment = struct(
            index.alias("rank"), segment["speaker_label"].alias("speaker_label")
        )
        return transform(
            segment["items"], lambda span: build_entry(span, assignment, lit(None))
        )

    def build_word_entry(item: Column, index: Column) -> Column:
        best = documents.best_alternative(item)
        details = struct(
            (index + 1).alias("no"), item["type"].alias("type"), best.alias("best")
        )
        return build_entry(item, lit(None), details)

    speaker_entries = flatten(
        array_compact(
            transform(documents.extract_segments(document), build_speaker_entries)
        )
    )
    entries = concat(
        coalesce(speaker_entries, array()),
        transform(documents.items(document), build_word_entry),
    )
    parsed = with_document(
        ledger, "transcript_json", documents.SEGMENTS_FIELD, documents.ITEMS_FIELD
    )

    start = col("start_time")
    end = col("end_time")
    first_assignment = F.min("claim").over(Window.partitionBy("job_name", start, end))
    speaker = when(
        start.isNotNull() & end.isNotNull(), first_assignment["speaker_label"]
    )
    return (
        get_latest_calls(parsed, document)
        .select("job_name", inline(entries))
        .withColumn("speaker_label", speaker)
        .filter(col("item").isNotNull())
        .select(
            "job_name",
            col("item.no").alias("item_no"),
            col("item.type").alias("item_type"),
            col("item.best.content").alias("content"),
            documents.plain_number(col("item.best.confidence")).alias("confidence"),
            documents.plain_number(start).alias("start_seconds"),
            documents.plain_number(end).alias("end_seconds"),
            "speaker_label",
        )
    )


def summarise_by_language(ledger: DataFrame) -> DataFrame:
    """Return call count, word count and mean word confidence per language, including a group for unknown."""
    document = col("document")
    parsed = with_document(
        ledger,
        "transcript_json",
        documents.LANGUAGE_FIELD,
        documents.UNTIMED_ITEMS_FIELD,
    )
    calls = get_latest_calls(
        parsed.withColumn("confidences", documents.extract_word_confidences(document)),
        document["results"]["language_code"].alias("language_code"),
        length(documents.words(document)).alias("words"),
        numbers.array_sum(col("confidences")).alias("confidence"),
        length(col("confidences")).alias("rated"),
    )
    return calls.groupBy("language_code").agg(
        count("*").alias("calls"),
        F.sum("words").alias("words"),
        ratio(numbers.group_sum(col("confidence"))["rounded"], F.sum("rated")).alias(
            "avg_confidence"
        ),
    )


def find_vocabulary_candidates(
    ledger: DataFrame, min_calls: int, confidence_threshold: float
) -> DataFrame:
    """Return lowercased terms found in at least ``min_calls`` calls with mean confidence below the threshold."""
    parsed = with_document(ledger, "transcript_json", documents.UNTIMED_ITEMS_FIELD)
    best_alternatives = transform(
        documents.words(col("document")), documents.best_alternative
    )
    confidence = col("confidence")
    per_call = (
        get_latest_calls(parsed, best_alternatives.alias("heard"))
        .select("job_name", inline("heard"))
        .filter(col("content") != "")
        .withColumn("confidence", documents.exact_number(confidence))
        .groupBy("job_name", lower("content").alias("term"))
        .agg(
            count("confidence").alias("rated"),
            numbers.group_sum(confidence).alias("confidence"),
        )
    )
    terms = (
        per_call.filter(col("rated") > 0)
        .groupBy("term")
        .agg(
            F.sum("rated").alias("occurrences"),
            count("*").alias("calls"),
            numbers.group_sum(confidence).alias("confidence"),
        )
    )
    is_low_confidence = numbers.is_below(
        confidence, col("occurrences") * decimal_literal(confidence_threshold)
    )
    return terms.filter((col("calls") >= min_calls) & is_low_confidence).select(
        "term",
        "occurrences",
        "calls",
        ratio("confidence.rounded", "occurrences").alias("avg_confidence"),
    )
