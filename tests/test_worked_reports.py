"""Test each report against a small synthetic dataset, with expected results calculated by hand without SQL."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import DataFolder, collect_sorted_tuples
from trunkline.jobs import get_all_jobs

NOON = datetime(2024, 10, 30, 12)
MONTHLY = "Month-to-Month"


def make_date(month, day=1):
    return date(2024, month, day)


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_recording_key(name):
    return f"call-recordings/{name}.wav"


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def make_gateway(*limits, **settings):
    return {"rate_limits": table("key renewal_period calls", *limits), **settings}


SEGMENTS = table(
    "speaker_label start_time end_time",
    ("spk_0", "0", "30"),
    ("spk_1", "30", "120"),
    (None, "n/a", "9"),
)
DOCUMENT = json.dumps({"results": {"speaker_labels": {"segments": SEGMENTS}}})

# Accounts A, B and C have risk scores of 85 (capped from 90), 65 and 0. B and D have churned, and D has no account.
INPUT_TABLES = {
    "customers": table(
        "customer_id state city registration_date",
        ("A", "CA", "Elm", make_date(1, 5)),
        ("B", "CA", "Elm", make_date(3, 31)),
        ("C", "CA", "Oak", make_date(2)),
        ("D", "NY", "Elm", make_date(5)),
    ),
    "accounts": table(
        "customer_id plan_type contract_type tenure_months monthly_charge autopay_enabled",
        ("A", "Basic", MONTHLY, 2, 200, False),
        ("B", "Basic", MONTHLY, 2, 100, True),
        ("C", "Basic", None, 37, 50, None),
    ),
    "churn_labels": table(
        "customer_id churned churn_date churn_reason",
        ("A", 0),
        ("B", 1, make_date(7, 31), "Price"),
        ("C", 0, make_date(6)),
        ("D", 1, make_date(7, 2), None),
    ),
    "usage_data": table(
        "usage_id customer_id usage_month data_usage_gb voice_minutes",
        ("u1", "A", "2024-02", 10, 60),
        ("u1", "A", "2024-02", 10, 60),
        ("u2", "A", "2024-03", 20, -30),
        ("u3", "A", "2024-04", 30),
        ("u4", "A", "2024-05", 5),
        ("u5", "A", "2024-7", 15),
    ),
    "support_tickets": table(
        "ticket_id customer_id status created_date resolved_date resolution_time_days satisfaction_score escalated",
        ("t1", "A", "Open", make_date(4), make_date(4, 3), 7, 0, True),
        ("t2", "A", "Closed", make_date(4), make_date(5), None, 4),
        ("t3", None, "open", make_date(4, 3), make_date(4, 2)),
        ("t4", None, "Open", make_date(4, 3)),
    ),
    "billing_payments": table(
        "payment_id customer_id payment_date amount payment_status late_payment days_late",
        ("p1", "B", make_date(4, 21), 100, "Success", True, 4),
        ("p2", "B", make_date(4, 30), 100, "Failed"),
        ("p2", "B", make_date(4, 30), 100, "Failed"),
        ("p3", "B", make_date(7, 31), 100, "Success"),
        ("p4", "B", make_date(8, 2), -30, "Success"),
    ),
    "network_quality": table(
        "quality_id customer_id measurement_date call_drop_rate latency_ms network_availability",
        ("q1", "B", make_date(4, 7), 6, 30, 98),
        ("q1", "B", make_date(4, 7), 6, 30, 98),
        ("q2", "A", make_date(4), 5, None, 99),
        ("q3", "?", make_date(4, 8)),
    ),
    "bucket_objects": table(
        "bucket file_key last_modified body",
        *(
            ("audio.example", make_recording_key(name), NOON)
            for name in ("done", "hard", "new")
        ),
        ("results.example", "ok.json", NOON, DOCUMENT),
    ),
    "job_events": table(
        "event_id job_name event_type event_time status file_key transcript_uri completion_time error",
        (1, "ok", "submit", NOON, "SUBMITTED", make_recording_key("done")),
        (
            2,
            "ok",
            "poll",
            seconds_after_noon(90),
            "COMPLETED",
            None,
            "s3://results.example/ok.json",
            seconds_after_noon(80),
        ),
        (3, "ok", "poll", seconds_after_noon(120), "FAILED"),
        (4, "ok", "delete", seconds_after_noon(200), "ERROR"),
        (
            5,
            "no",
            "submit",
            NOON,
            "FAILED",
            make_recording_key("hard"),
            None,
            None,
            "too large",
        ),
        (
            6,
            "slow",
            "submit",
            seconds_after_noon(10),
            "SUBMITTED",
            make_recording_key("hard"),
        ),
        (7, "slow", "poll", seconds_after_noon(1810), "COMPLETED"),
    ),
    "raw_transcriptions": table(
        "job_name file_key transcript_json ingestion_timestamp transcription_timestamp",
        ("ok", make_recording_key("done"), DOCUMENT, seconds_after_noon(-1), NOON),
        # Intentionally truncated JSON.
        ("old", make_recording_key("lost"), DOCUMENT[:-1], NOON, seconds_after_noon(5)),
        ("old", make_recording_key("lost"), DOCUMENT, seconds_after_noon(1), None),
    ),
    "serving_endpoints": table(
        "endpoint_id workspace_id name ai_gateway",
        (
            1,
            7,
            "hosted-birch-4",
            make_gateway(
                ("endpoint", "minute", 2),
                ("endpoint", "hour", 1),
                ("user", "minute", 1),
            ),
        ),
        (2, 7, "hosted-other", make_gateway(usage_tracking=True)),
        (3, 7, "hosted-alder-70b", None),
    ),
    "endpoint_calls": table(
        "request_id endpoint_id requester request_time input_tokens",
        (3, 1, "ann", seconds_after_noon(1)),
        (3, 1, "ann", seconds_after_noon(1)),
        (2, 1, "ann", seconds_after_noon(59)),
        (1, 1, None, seconds_after_noon(59)),
        (4, 2, "ann", seconds_after_noon(60), 11),
        (5, 9, "bo", seconds_after_noon(60)),
    ),
}

EXPECTED = {
    "customer_support_summary": [
        (None, 2, None, 1, 0, None, 0),
        ("A", 2, 2.0, 1, 1, 7.0, 1),
    ],
    "latest_usage": [("A", "2024-7", 30.0, None, 15, None, None)],
    "churn_dataset_row_counts": [
        ("TOTAL", 30),
        ("accounts", 3),
        ("billing_payments", 5),
        ("churn_labels", 4),
        ("customers", 4),
        ("network_quality", 4),
        ("support_tickets", 4),
        ("usage_data", 6),
    ],
    "churn_rate_by_segment": [
        (4 * no_plan + 2 * no_contract + no_state, plan, contract, state, *counts)
        for no_plan, plan in enumerate(["Basic", None])
        for no_contract, groups in enumerate(
            [{None: (1, 0, 0), MONTHLY: (2, 1, 50)}, {None: (3, 1, 33.33)}]
        )
        for no_state, state in enumerate(["CA", None])
        for contract, counts in groups.items()
    ],
    "churn_reasons_by_month": [
        (make_date(7), None, 1, 0.5, 0),
        (make_date(7), "Price", 1, 0.5, 100),
    ],
    "cohort_retention": [
        (
            make_date(1),
            make_date(month + 1) - timedelta(days=1),
            3,
            retained,
            retained / 3,
        )
        for month, retained in zip(range(5, 11), [3, 3, 2, 2, 2, 2], strict=True)
    ],
    "churn_survival_by_contract": [(None, 37, 1, 0, 1.0), (MONTHLY, 2, 2, 1, 0.5)],
    "churn_by_service_experience": [
        ("failed_payments", 0, 3, 1, 1 / 3, 2 / 3),
        ("failed_payments", 1, 1, 1, 1.0, 2.0),
        ("poor_network", 0, 3, 1, 1 / 3, 2 / 3),
        ("poor_network", 1, 1, 1, 1.0, 2.0),
        ("tickets", 0, 3, 2, 2 / 3, 4 / 3),
        ("tickets", 2, 1, 0, 0.0, 0.0),
    ],
    "customer_activity_features": [
        ("A", 0, 3, 20.0, 2, 1, 0, 0, 0, None, 5.0, None),
        ("B", 1, 0, None, 0, 0, 2, 1, 1, 10, 6.0, 30.0),
        ("C", 0, 0, None, 0, 0, 0, 0, 0, None, None, None),
        ("D", 1, 0, None, 0, 0, 0, 0, 0, None, None, None),
    ],
    "retention_call_list": [("CA", 1, "A", 85, 170)],
    "revenue_at_risk": [
        ("Basic", None, 1, 0, 50, 0),
        ("Basic", MONTHLY, 1, 1, 200, 170),
    ],
    "scorecard_calibration": [
        (0, 1, 0, 0.0, 1 / 3, 1.0),
        (65, 1, 1, 1.0, 0.5, 1.0),
        (85, 1, 0, 0.0, 0.0, 0.0),
    ],
    "usage_drop_alerts": [("A", "2024-05", 5, 20.0, 0.75)],
    "monthly_billing_report": [
        (make_date(4), None, 2, 1, 1, 4.0, 100, 100),
        (make_date(7), None, 1, 0, 0, None, 100, 200),
        (make_date(8), None, 1, 0, 0, None, -30, 170),
    ],
    "payments_after_churn": [("B", make_date(7, 31), 1, -30, make_date(8, 2), 2)],
    "ticket_backlog_by_day": [
        (None, make_date(4), 2, 0, 2),
        (None, make_date(4, 3), 2, 2, 2),
        (None, make_date(5), 0, 1, 1),
    ],
    "ticket_resolution_report": [(None, None, 4, 2, 2, 30, 0.25, 4.0)],
    "network_quality_by_city": [
        (None, None, make_date(4, 8), 1, 1, None, None, None, None),
        ("CA", "Elm", make_date(4), 2, 2, None, 30.0, 5.5, 98),
    ],
    "dense_surrogate_ids": [
        ("q1", "B", make_date(4, 7), 3, "QUA00000003"),
        ("q2", "A", make_date(4), 2, "QUA00000002"),
        ("q3", "?", make_date(4, 8), 1, "QUA00000001"),
    ],
    "unsubmitted_audio_files": [(make_recording_key("new"), "new.wav", None, NOON)],
    "recording_ledger_reconciliation": [
        (make_recording_key("done"), "changed", 1, NOON, seconds_after_noon(-1)),
        (make_recording_key("hard"), "pending", 0, NOON, None),
        (make_recording_key("lost"), "gone", 1, None, seconds_after_noon(1)),
        (make_recording_key("new"), "pending", 0, NOON, None),
    ],
    "transcription_job_outcomes": [
        (
            "no",
            make_recording_key("hard"),
            NOON,
            "REFUSED",
            None,
            None,
            None,
            "too large",
        ),
        (
            "ok",
            make_recording_key("done"),
            NOON,
            "COMPLETED",
            seconds_after_noon(90),
            "s3://results.example/ok.json",
            seconds_after_noon(80),
            None,
        ),
        (
            "slow",
            make_recording_key("hard"),
            seconds_after_noon(10),
            "TIMEOUT",
            None,
            None,
            None,
            None,
        ),
    ],
    "transcription_job_monitor": [(NOON.date(), 3, 1, 1, 0, 1, 90.0, 90.0, True)],
    "transcription_job_cleanup": [
        ("ok", "delete_failed", 1, True),
        ("slow", "to_delete", 0, False),
    ],
    "transcription_retry_list": [
        (make_recording_key("hard"), 2, seconds_after_noon(10), "TIMEOUT", True)
    ],
    "transcription_first_run": [(1, 2, 60.0, 2.0, seconds_after_noon(80))],
    "call_summary_stats": [(1, 2, 60.0, 2.0, NOON)],
    "call_transcripts_build": [
        (
            job,
            make_recording_key(name),
            None,
            None,
            segments,
            completed_at,
            ingested_at,
            datetime(2024, 11, 1),
        )
        for job, name, segments, completed_at, ingested_at in [
            (
                "ok",
                "done",
                [segment | {"items": None} for segment in SEGMENTS],
                NOON,
                seconds_after_noon(-1),
            ),
            ("old", "lost", None, seconds_after_noon(5), NOON),
        ]
    ],
    "gateway_compliance_audit": [
        (2, "settings_at_risk", 7, "hosted-other"),
        (2, "unapproved_open", 7, "hosted-other"),
        (3, "approved_no_gateway", 7, "hosted-alder-70b"),
    ],
    "rate_limit_decisions": [
        (1, 1, NOON, 2, 2, True),
        (2, 1, NOON, 3, 2, False),
        (3, 1, NOON, 1, 2, True),
        (4, 2, seconds_after_noon(60), 1, 0, False),
        (5, 9, seconds_after_noon(60), 1, None, True),
    ],
    "user_limit_refusals": [(1, "ann", NOON, 1, 2, 1)],
    "restriction_impact": [(7, "ann", 3, 1, 1 / 3, 1, 11, seconds_after_noon(60))],
    "heavy_requesters_approx": [("ann", 3, 4), ("bo", 1, 4)],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Yield a future for each report's rows. Jobs run concurrently because a single job leaves most cores idle."""
    folder = DataFolder(tmp_path_factory.mktemp("company")).fill(**INPUT_TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_tuples(job(spark, folder)),
                get_all_jobs()[name],
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    def round_values(rows):
        return [
            [round(float(x), 9) if isinstance(x, float | Decimal) else x for x in row]
            for row in rows
        ]

    assert round_values(reports[name].result()) == round_values(EXPECTED[name])
