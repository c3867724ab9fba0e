"""Test order-dependent jobs on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_ledger_rows, collect_sorted_tuples
from trunkline.plans import conversations, endpoints, operations
from trunkline.streaming import call_stats

NOON = datetime(2024, 10, 30, 12)
APPROVED_ENDPOINT = {"endpoint_id": 1, "workspace_id": 1, "name": "hosted-birch-4"}


def make_endpoint_calls(*offsets_seconds, **columns):
    return [
        {
            "request_id": request_id,
            "endpoint_id": 1,
            "request_time": NOON + timedelta(seconds=offset),
            **columns,
        }
        for request_id, offset in enumerate(offsets_seconds)
    ]


def make_ledger_with_segments(*segments):
    segment_records = [
        dict(zip(("speaker_label", "start_time", "end_time"), segment, strict=True))
        for segment in segments
    ]
    return make_ledger_rows(
        transcript_json=[
            json.dumps({"results": {"speaker_labels": {"segments": segment_records}}})
        ]
    )


def test_pending_payment_does_not_end_failure_streak(spark, data):
    statuses = [
        "Failed",
        "Pending",
        "Failed",
        "Success",
        "Failed",
        "Success",
        "Failed",
        "Failed",
    ]
    base_payment = {"customer_id": "C", "amount": Decimal(10)}
    payments = [
        base_payment
        | {
            "payment_id": f"P{day}",
            "payment_date": date(2024, 1, day),
            "payment_status": status,
        }
        for day, status in enumerate(statuses, 1)
    ]
    streaks_df = operations.failed_payment_streaks(
        spark, data.fill(billing_payments=payments * 2)
    )
    assert collect_sorted_tuples(streaks_df) == [
        ("C", "P1", date(2024, 1, 1), date(2024, 1, 3), 2, 20, date(2024, 1, 4)),
        ("C", "P7", date(2024, 1, 7), date(2024, 1, 8), 2, 20, None),
    ]


def test_lookback_window_covers_28_days_ending_on_ticket_date(spark, data):
    latency_by_day = {1: 1000, 2: 10, 29: 30, 30: 1000}
    folder = data.fill(
        support_tickets=[
            {"ticket_id": "T", "customer_id": "C", "created_date": date(2024, 1, 29)}
        ],
        network_quality=[
            {
                "quality_id": str(day),
                "customer_id": "C",
                "measurement_date": date(2024, 1, day),
                "latency_ms": latency_ms,
            }
            for day, latency_ms in latency_by_day.items()
        ],
    )
    network_stats_df = operations.network_before_tickets(spark, folder)
    assert collect_sorted_tuples(network_stats_df) == [
        ("T", "C", date(2024, 1, 29), 2, None, 20.0, date(2024, 1, 29))
    ]


def test_last_admitted_call_may_exceed_token_budget(spark, data):
    folder = data.fill(
        serving_endpoints=[APPROVED_ENDPOINT],
        endpoint_calls=make_endpoint_calls(0, 1, 2, 60, input_tokens=70),
    )
    assert collect_sorted_tuples(
        endpoints.token_limit_decisions(spark, folder, budget=100)
    ) == [
        (1, NOON, 2, 1, 140, 70),
        (1, NOON + timedelta(minutes=1), 1, 0, 70, 0),
    ]


def test_burst_across_minute_boundary_sets_sliding_window_peak_and_proposed_limit(
    spark, data
):
    folder = data.fill(
        serving_endpoints=[APPROVED_ENDPOINT],
        endpoint_calls=make_endpoint_calls(50, 59, 60, 61, 110),
    )
    assert collect_sorted_tuples(endpoints.endpoint_limit_sizing(spark, folder)) == [
        (1, "hosted-birch-4", 5, 2, 3, 3, 4)
    ]
    proposal = endpoints.approved_gateway_proposals(
        spark, folder, headroom=1.1, least_calls=1
    ).first()
    assert proposal.ai_gateway.rate_limits == [("endpoint", "minute", 5)]


def test_silences_exclude_gaps_covered_by_overlapping_segment(spark, data):
    ledger_rows = make_ledger_with_segments(
        ("a", "0", "10.1"),
        ("b", "1", "2"),
        ("b", "8", "9"),
        ("a", "12.1", "13"),
        ("b", "14.9", "15"),
    )
    silences_df = conversations.call_silences(
        spark, data.fill(raw_transcriptions=ledger_rows)
    )
    assert collect_sorted_tuples(silences_df) == [("call-000", 1, 10.1, 12.1, 2.0, "a")]


def test_turn_is_interruption_only_if_it_starts_before_previous_turn_ends(spark, data):
    ledger_rows = make_ledger_with_segments(
        ("b", "8", "12"),
        ("a", "0", "1"),
        ("a", "5", "9"),
        ("a", "12", "13"),
        ("b", "n/a", "20"),
    )
    turns_df = conversations.speaker_turns(
        spark, data.fill(raw_transcriptions=ledger_rows)
    )
    assert collect_sorted_tuples(turns_df.drop("job_name")) == [
        (1, "a", 2, 0.0, 9.0, False),
        (2, "b", 1, 8.0, 12.0, True),
        (3, "a", 1, 12.0, 13.0, False),
    ]


def test_segment_times_beyond_decimal_range_are_treated_as_valid(spark, data):
    large_time = "1" + "0" * 20
    ledger_rows = make_ledger_with_segments(
        ("a", "0", "0.3"),
        ("b", "2.3", large_time),
        ("a", "2" + "0" * 20, "3" + "0" * 20),
    )
    folder = data.fill(
        raw_transcriptions=[ledger_rows[0] | {"transcription_timestamp": NOON}]
    )
    talk_time_df = conversations.speaker_talk_time(spark, folder)
    assert collect_sorted_tuples(
        talk_time_df, "speaker_label", "segments", "talk_seconds"
    ) == [("a", 2, 1e20), ("b", 1, 1e20)]
    assert collect_sorted_tuples(
        conversations.call_silences(spark, folder), "duration_seconds"
    ) == [(2.0,), (1e20,)]
    assert [
        job(spark, folder).count()
        for job in (conversations.speaker_turns, conversations.utterance_text)
    ] == [3, 3]
    assert ("bad_time",) not in collect_sorted_tuples(
        conversations.transcript_quality_checks(spark, folder), "check_name"
    )
    daily_stats_df = call_stats.stream_daily_call_stats(spark, folder)
    assert collect_sorted_tuples(daily_stats_df, "utterances", "audio_minutes") == [
        (3, 2e20 / 60)
    ]


def test_confidence_sum_overflow_is_not_treated_as_zero(spark, data):
    word = {
        "type": "pronunciation",
        "alternatives": [{"content": "a", "confidence": "8" + "0" * 18}],
    }
    document = json.dumps({"results": {"items": [word] * 2}})
    folder = data.fill(
        raw_transcriptions=make_ledger_rows(transcript_json=[document] * 3)
    )
    assert collect_sorted_tuples(
        conversations.calls_by_language(spark, folder), "words", "avg_confidence"
    ) == [(6, 8e18)]
    assert ("low_confidence",) not in collect_sorted_tuples(
        conversations.transcript_quality_checks(spark, folder), "check_name"
    )
    assert (
        collect_sorted_tuples(conversations.custom_vocabulary_candidates(spark, folder))
        == []
    )
