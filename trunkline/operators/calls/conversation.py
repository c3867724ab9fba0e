"""Conversation analytics: talk time, silences, speaker turns and segment text.

All segments of a call come from one document, so each window partition is bounded by a single input row. The
windows reuse the ``job_name`` partitioning from selecting the latest version, so they add no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lag,
    row_number,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.window import WindowSpec

from trunkline.functions import documents, numbers
from trunkline.functions.arrays import count_leading, length
from trunkline.functions.measures import decimal_literal, ratio
from trunkline.operators.calls.results import with_document
from trunkline.operators.calls.transcripts import get_latest_calls


def extract_call_segments(ledger: DataFrame) -> DataFrame:
    """Return each call's valid segments with ``segment_no``, ``speaker_label`` and exact ``start`` and ``end``."""
    parsed = with_document(ledger, "transcript_json", documents.SEGMENT_SPANS_FIELD)
    calls = get_latest_calls(
        parsed, documents.extract_valid_segments(col("document")).alias("segments")
    )
    return calls.select("job_name", inline("segments"))


def compute_talk_time(segments: DataFrame) -> DataFrame:
    """Compute talk time and talk share per call and speaker. Overlapping segments are counted in full."""
    duration = numbers.difference(col("end"), col("start"))
    speaker_stats = segments.groupBy("job_name", "speaker_label").agg(
        count("*").alias("segments"),
        numbers.group_sum(duration).alias("total"),
        F.max(duration).alias("longest"),
    )
    return speaker_stats.select(
        "job_name",
        "speaker_label",
        "segments",
        _seconds("total", "talk_seconds"),
        _seconds("longest", "longest_seconds"),
        ratio(
            "total.rounded", F.sum("total.rounded").over(Window.partitionBy("job_name"))
        ).alias("talk_share"),
    )


def find_silences(segments: DataFrame, min_seconds: float) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between a call's segments in which nobody speaks."""
    preceding_window = _segment_order_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    gaps = segments.withColumn("quiet_since", F.max("end").over(preceding_window))
    gaps = gaps.withColumn("gap", numbers.difference(col("start"), col("quiet_since")))
    return gaps.filter(
        ~numbers.is_below(col("gap"), decimal_literal(min_seconds))
    ).select(
        "job_name",
        row_number().over(_segment_order_window()).alias("silence_no"),
        _seconds("quiet_since", "start_seconds"),
        _seconds("start", "end_seconds"),
        _seconds("gap", "duration_seconds"),
        col("speaker_label").alias("next_speaker"),
    )


def merge_speaker_turns(segments: DataFrame) -> DataFrame:
    """Merge a speaker's consecutive segments into turns, and flag turns that start before the previous one ends."""
    speaker = col("speaker_label")
    window = _segment_order_window()
    is_new_turn = (row_number().over(window) == 1) | ~speaker.eqNullSafe(
        lag(speaker).over(window)
    )
    turns = (
        segments.withColumn("takes_over", is_new_turn)
        .withColumn("turn_no", count_if("takes_over").over(window).cast("int"))
        .groupBy("job_name", "turn_no", "speaker_label")
        .agg(
            count("*").alias("segments"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    previous_end = lag("end").over(Window.partitionBy("job_name").orderBy("turn_no"))
    return turns.select(
        "job_name",
        "turn_no",
        "speaker_label",
        "segments",
        _seconds("start", "start_seconds"),
        _seconds("end", "end_seconds"),
        (col("start") < previous_end).eqNullSafe(True).alias("interrupts"),
    )


def extract_segment_texts(ledger: DataFrame) -> DataFrame:
    """Return the text of each valid call segment, built from the words fully contained in its time range."""
    parsed = with_document(
        ledger, "transcript_json", documents.SEGMENT_SPANS_FIELD, documents.ITEMS_FIELD
    )
    segments = get_latest_calls(with_spoken_segments(parsed), "spoken_segments").select(
        "job_name", inline("spoken_segments")
    )
    return segments.withColumns(
        {"word_count": length(col("words")), "utterance_text": concat_ws(" ", "words")}
    ).drop("words")


def with_spoken_segments(parsed: DataFrame) -> DataFrame:
    """Add ``spoken_segments``: the valid segments of ``document``, each with its array of ``words``.

    A call's words are sorted by start time once, and each segment's range is located by binary search.
    Comparing every word with every segment would take minutes for a long call.
    """
    document = col("document")
    timeline = col("_timeline")

    def build_timed_word(word: Column, index: Column) -> Column:
        return struct(
            documents.plain_number(word["start_time"]).alias("start"),
            index.alias("index"),
            documents.plain_number(word["end_time"]).alias("end"),
            documents.best_alternative(word)["content"].alias("content"),
        )

    def with_words(segment: Column) -> Column:
        lower_bound = count_leading(
            timeline, lambda word: word["start"] < segment["start"]
        )
        upper_bound = count_leading(
            timeline, lambda word: word["start"] <= segment["end"]
        )
        candidates = F.slice(timeline, lower_bound + 1, upper_bound - lower_bound)
        # A word with inverted timestamps (end before start) can start after the segment and still end within it.
        inverted_candidates = F.filter(
            col("_backwards"), lambda word: word["start"] > segment["end"]
        )
        segment_words = F.filter(
            concat(candidates, inverted_candidates),
            lambda word: word["end"] <= segment["end"],
        )
        return struct(
            segment["segment_no"].alias("segment_no"),
            segment["speaker_label"].alias("speaker_label"),
            segment["start"].alias("start_seconds"),
            segment["end"].alias("end_seconds"),
            segment_words["content"].alias("words"),
        )

    valid_words = F.filter(
        transform(documents.words(document), build_timed_word),
        lambda word: word["start"].isNotNull()
        & word["end"].isNotNull()
        & word["content"].isNotNull(),
    )
    inverted_words = F.filter(timeline, lambda word: word["end"] < word["start"])
    valid_segments = documents.extract_valid_segments(document, documents.plain_number)
    # The explode generator forces both arrays to be evaluated once per row instead of once per segment.
    return (
        parsed.withColumn("_timeline", explode(array(sort_array(valid_words))))
        .withColumn("_backwards", explode(array(inverted_words)))
        .withColumn("spoken_segments", transform(valid_segments, with_words))
        .drop("_timeline", "_backwards")
    )


def _segment_order_window() -> WindowSpec:
    return Window.partitionBy("job_name").orderBy("start", "end", "segment_no")


def _seconds(input_col: str, output_col: str) -> Column:
    return col(input_col)["rounded"].alias(output_col)
