"""Tests for strict parsing of result documents. All inputs are synthetic and most are deliberately malformed."""

import json
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import make_ledger_rows, collect_sorted_tuples
from trunkline.functions import documents, recordings
from trunkline.plans import conversations, transcripts
from trunkline.streaming import call_stats

COMPLETE_DOCUMENT = (
    '{"jobName": "j\\u00e9", "results": {"transcripts": [{"transcript": "a \\"b\\""}], '
    '"items": [{"type": "x"}]}, "n": [1.5]}'
)


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def evaluate(spark, texts, expression):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return [
        value
        for _, value in collect_sorted_tuples(
            df.select("number", expression(col("text")))
        )
    ]


def test_only_well_formed_json_objects_are_valid(spark):
    texts = [COMPLETE_DOCUMENT[:end] for end in range(len(COMPLETE_DOCUMENT) + 1)]
    texts += [
        COMPLETE_DOCUMENT[:i] + COMPLETE_DOCUMENT[i + 1 :]
        for i in range(len(COMPLETE_DOCUMENT))
    ]
    texts += [
        COMPLETE_DOCUMENT[:i] + char + COMPLETE_DOCUMENT[i:]
        for i in range(len(COMPLETE_DOCUMENT) + 1)
        for char in '{}[],:"x\\\n'
    ]
    texts += [
        "null",
        "1",
        '"text"',
        "[{}]",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1, "a": 2}',
        " \n{}\t",
    ]
    texts += ['{}],"x":[{}', '{}],"closed":true}']
    valid_flags = evaluate(
        spark,
        texts,
        lambda text: documents.parse_document(
            text, documents.TRANSCRIPTS_FIELD
        ).isNotNull(),
    )
    assert [
        text
        for text, is_valid in zip(texts, valid_flags, strict=True)
        if is_valid != is_json_object(text)
    ] == []


def test_jobs_tolerate_pathological_documents(spark, data):
    def make_document(end_time, confidence):
        span = {"start_time": "0", "end_time": end_time}
        word = span | {
            "type": "pronunciation",
            "alternatives": [{"content": "a", "confidence": confidence}],
        }
        return json.dumps(
            {
                "results": {
                    "items": [word] * 50,
                    "speaker_labels": {"segments": [span] * 50},
                }
            }
        )

    texts = [
        "[" * 100_000,
        '{"a":' * 5000 + "1" + "}" * 5000,
        '{"a": ' + "9" * 5000 + "}",
        '{"a": 1e99999999999}',
    ]
    texts += [
        '{"results": {"language_code": "\\ud800"}}',
        "\ufeff{}",
        "{\0}",
        '{"results": 1, "results": 2}',
    ]
    texts += [
        make_document("9" * digits, "9" * digits) for digits in (9, 12, 17, 19, 400)
    ] * 30
    timestamps = [datetime(2024, 10, 1)] * len(texts)
    data_dir = data.fill(
        raw_transcriptions=make_ledger_rows(
            transcript_json=texts, transcription_timestamp=timestamps
        )
    )

    language_stats = collect_sorted_tuples(
        conversations.calls_by_language(spark, data_dir)
    )
    assert sum(call_count for _, call_count, _, _ in language_stats) == len(texts)
    for job in (
        transcripts.call_summary_stats,
        conversations.custom_vocabulary_candidates,
        conversations.speaker_talk_time,
        conversations.utterance_text,
        conversations.transcript_quality_checks,
        call_stats.stream_daily_call_stats,
    ):
        job(spark, data_dir).toArrow()


def test_parse_status_classifies_documents(spark):
    expected = {
        None: "unreadable",
        "<Error/>": "not_json_object",
        '{"results": {"transcripts": []}}': "no_transcript",
        '{"results": {"Transcripts": []}}': "ok",
        '{"results": {"transcripts": "no list"}}': "ok",
        "{}": "ok",
    }
    actual = evaluate(
        spark,
        expected,
        lambda text: documents.parse_status(
            text, documents.parse_document(text, documents.TRANSCRIPTS_FIELD)
        ),
    )
    assert actual == list(expected.values())


def test_plain_number_parses_only_unsigned_decimals(spark):
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "-1",
        "+1",
        "1.",
        ".5",
        "1,5",
        "1e3",
        "1d",
        "NaN",
        "١",
        None,
    ]
    numbers = evaluate(
        spark, ["0", "007", "12.50", *invalid_inputs], documents.plain_number
    )
    assert numbers == [0, 7, 12.5] + [None] * len(invalid_inputs)


def test_media_format_is_inferred_from_extension(spark):
    expected = {
        "a.b.wav": "wav",
        "a.M4A": "mp4",
        "a.aiff": "mp3",
        "no ending": "mp3",
        ".ogg": "ogg",
    }
    assert evaluate(spark, expected, recordings.media_format) == list(expected.values())


@pytest.mark.parametrize(
    ("job", "rows"),
    [(conversations.utterance_text, 20_000), (conversations.transcript_words, 40_000)],
)
def test_long_call_avoids_quadratic_runtime(spark, data, job, rows):
    spans = [
        {"start_time": str(second), "end_time": str(second + 1)}
        for second in range(40_000)
    ]
    items = [
        span | {"type": "pronunciation", "alternatives": [{"content": "word"}]}
        for span in spans
    ]
    segments = [
        {
            "speaker_label": "spk_0",
            "start_time": str(start),
            "end_time": str(start + 2),
            "items": spans[start : start + 2],
        }
        for start in range(0, 40_000, 2)
    ]
    document = json.dumps(
        {"results": {"items": items, "speaker_labels": {"segments": segments}}}
    )
    data_dir = data.fill(
        raw_transcriptions=make_ledger_rows(transcript_json=[document])
    )

    started_at = time.monotonic()
    result = job(spark, data_dir).toArrow()
    assert (result.num_rows, set(result["speaker_label"].to_pylist())) == (
        rows,
        {"spk_0"},
    )
    assert time.monotonic() - started_at < 20
