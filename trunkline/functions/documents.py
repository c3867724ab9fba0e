"""Schemas, strict JSON parsing and numeric field extraction for speech-to-text result documents.

Every leaf field is a string. The constants define the fields of ``results``, so a job can parse only the
fields it needs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    concat,
    from_json,
    get,
    lit,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from trunkline.functions import numbers
from trunkline.functions.arrays import evaluate_once

_SPAN_FIELDS = "speaker_label: string, start_time: string, end_time: string"
SEGMENT_TYPE = f"struct<{_SPAN_FIELDS}, items: array<struct<{_SPAN_FIELDS}>>>"

LANGUAGE_FIELD = "language_code: string"
TRANSCRIPTS_FIELD = "transcripts: array<struct<transcript: string>>"
SEGMENTS_FIELD = f"speaker_labels: struct<segments: array<{SEGMENT_TYPE}>>"
SEGMENT_SPANS_FIELD = f"speaker_labels: struct<segments: array<struct<{_SPAN_FIELDS}>>>"
_ALTERNATIVES_FIELD = "alternatives: array<struct<confidence: string, content: string>>"
ITEMS_FIELD = f"items: array<struct<type: string, start_time: string, end_time: string, {_ALTERNATIVES_FIELD}>>"
UNTIMED_ITEMS_FIELD = f"items: array<struct<type: string, {_ALTERNATIVES_FIELD}>>"
ITEM_TYPES_FIELD = "items: array<struct<type: string>>"

PARSED_OK = "ok"

_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_document(text: str | Column, *result_fields: str) -> Column:
    """Parse a document into ``jobName`` and the given fields of ``results``.

    Return null unless the entire text is a single valid JSON object. A field with a type mismatch
    becomes null without affecting the other fields.
    """
    # Spark stops parsing after the first JSON value and ignores trailing text. To detect it, parse
    # the text as the middle element of an array, between two hash-based sentinels it cannot forge.
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"jobName":"'), text_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"list":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    fields = f"list: array<struct<jobName: string, results: struct<{', '.join(result_fields)}>>>"

    def unwrap_document(envelope: Column) -> Column:
        opening, document, closing = (
            get(envelope["list"], index) for index in range(3)
        )
        return when(
            (opening["jobName"] == text_hash)
            & (closing["jobName"] == opening["jobName"]),
            document,
        )

    # from_json is fast but cannot distinguish syntax errors from type mismatches. The slower variant parser can.
    fast_parsed = from_json(
        wrapped_json, f"struct<{fields}, damaged: string>", _STRICT_JSON_OPTIONS
    )
    variant_parsed = try_variant_get(
        try_parse_json(wrapped_json), "$", f"struct<{fields}>"
    )
    fallback = evaluate_once(variant_parsed, unwrap_document)
    return evaluate_once(
        fast_parsed,
        lambda parsed: when(
            parsed["damaged"].isNull(), unwrap_document(parsed)
        ).otherwise(fallback),
    )


def parse_status(text: Column, document: Column) -> Column:
    """Return ``ok`` or the failure reason for a document parsed with ``TRANSCRIPTS_FIELD``."""
    return (
        when(text.isNull(), "unreadable")
        .when(document.isNull(), "not_json_object")
        .when(array_size(document["results"]["transcripts"]) == 0, "no_transcript")
        .otherwise(PARSED_OK)
    )


def first_transcript(document: Column) -> Column:
    """Return the full call transcript, or null if it or any parent field is missing."""
    return get(document["results"]["transcripts"], 0)["transcript"]


def extract_segments(document: Column) -> Column:
    """Return the speaker segments in document order, or null if the array is missing."""
    return document["results"]["speaker_labels"]["segments"]


def items(document: Column) -> Column:
    """Return the word and punctuation items in document order, or null if the array is missing."""
    return document["results"]["items"]


def words(document: Column) -> Column:
    """Return the items that are spoken words."""
    return F.filter(items(document), lambda item: item["type"] == "pronunciation")


def best_alternative(item: Column) -> Column:
    """Return an item's first alternative (``content`` and ``confidence``), or null if it has none."""
    return get(item["alternatives"], 0)


def plain_number(text: Column) -> Column:
    """Parse a time or confidence as a double. Return null unless it is digits with an optional fractional part."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def exact_number(text: Column) -> Column:
    """Parse like ``plain_number``, but return a ``functions.numbers`` struct for exact sums and comparisons."""
    return when(text.rlike(_DECIMAL_PATTERN), numbers.parse_number(text))


def extract_word_confidences(document: Column) -> Column:
    """Return a document's valid word confidence scores as exact number structs."""
    confidences = transform(
        words(document), lambda word: exact_number(best_alternative(word)["confidence"])
    )
    return array_compact(confidences)


def extract_timed_segments(
    document: Column, parse_time: Callable[[Column], Column] = exact_number
) -> Column:
    """Return each segment's 1-based ``segment_no``, ``speaker_label``, ``start`` and ``end``. Invalid times are null."""
    return transform(
        extract_segments(document),
        lambda segment, index: struct(
            (index + 1).alias("segment_no"),
            segment["speaker_label"].alias("speaker_label"),
            parse_time(segment["start_time"]).alias("start"),
            parse_time(segment["end_time"]).alias("end"),
        ),
    )


def extract_valid_segments(
    document: Column, parse_time: Callable[[Column], Column] = exact_number
) -> Column:
    """Return the segments from ``extract_timed_segments`` with non-null times and ``end >= start``."""
    return F.filter(
        extract_timed_segments(document, parse_time),
        lambda segment: segment["end"] >= segment["start"],
    )
