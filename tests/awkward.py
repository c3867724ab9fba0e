"""Small synthetic tables that satisfy the key constraints but are otherwise full of edge cases.

Values are sampled from short lists of boundary cases, so ties, nulls and extremes often coincide. Each fact
table has one hot key with about a third of its rows. Timestamps span the start of daylight saving time in New York.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

START = datetime(2024, 3, 10, 1, 50)
EDGE_CASE_CUSTOMER_IDS = [f"CUST{n:06d}" for n in range(1, 41)] + [
    "CUST5000000001",
    "CUST1000000",
    "CUST7",
    "CUST0",
    "CUST" + "9" * 18,
    "CUST" + "9" * 19,
    "cust000001",
    "CUST000002 ",
    "CUST000003\n",
    "CUST",
    "",
    "CUST١٢",
    "Ünknown",
    "Ａ",
    "\U0001f600",
]
DAYS = [
    date(2024, 5, 1) + timedelta(days=n)
    for n in (-200, -62, -29, -28, -27, -7, -2, -1, 0, 1, 30, 31, 183, 184)
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        (
            "-12.50",
            "0.00",
            "0.01",
            "5.00",
            "5.01",
            "33.33",
            "100.00",
            "100.01",
            "48250.00",
        ),
    ),
]
FLAGS = [None, True, False]
VALID_TIMES = [
    "0",
    "0.1",
    "1",
    "1.0",
    "2.1",
    "2.3",
    "4.1",
    "4.3",
    "007",
    "10",
    "12.50",
    "30",
]
INVALID_TIMES = ["n/a", "", "12,5", "-1", "1e1", ".5", "3.", "2\n", None]
CONFIDENCES = ["0.6", "0.7", "0.8", "0.9", "0.70", "0", "1.0", "n/a", "", None]
WORDS = ["Nodéa", "nodéa", "nodea", "box", "BOX", "ja", "請求", "", None]
# Deliberately corrupted documents.
MALFORMED_DOCUMENTS = [
    "",
    "{}",
    "[]",
    "null",
    "<Error/>",
    '{"results": {}}',
    '{"results": null}',
    '{"results": []}',
    "{} and more",
    "{}{}",
    '{"results": {"transcripts": []}}',
    '{"results": {"transcripts": [null], "items": [null], "speaker_labels": {"segments": [null]}}}',
    '{"Results": {"transcripts": []}}',
    '[{"results": {"transcripts": [{"transcript": "in a list"}]}}]',
    '{"results": {"speaker_labels": {"segments": "none"}, "items": 7, '
    '"transcripts": [{"transcript": "kept"}]}}',
    '{"results": {"language_code": "en-US", '
    '"speaker_labels": {"segments": [{"start_time": "1", "end_time": "2"}]}, "it',
    "{'results': {}}",
]


class _RandomDataGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def repeated(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        )
        return self.sample(rows, len(rows))

    def sparse(self, **fields):
        return {name: value for name, value in fields.items() if self.random() > 0.06}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return (
        _generate_customer_tables(rng)
        | _generate_call_tables(rng)
        | _generate_endpoint_tables(rng)
        | _generate_live_tables(rng)
    )


def _generate_customer_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def random_customer_id():
        return rng.skewed([*EDGE_CASE_CUSTOMER_IDS, "CUST999999"])

    def random_amount():
        return rng.choice(AMOUNTS)

    months = [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-04",
        "2024-05",
    ] * 4
    months += ["2024-7", "2024-13", "2024-00", "07/2024", "", "2024-01\n"]
    return {
        "customers": [
            {
                "customer_id": customer_id,
                "first_name": rng.one("Ann", " ann", None),
                "age": rng.one(0, 40, 999, None),
                "state": rng.one("XA", "XA", "xa", "", None),
                "city": rng.one("Oldtown", "Newtown", None),
                "credit_score": rng.one(-1, 299, 300, 850, 851, None),
                "registration_date": rng.one(None, *DAYS),
            }
            for customer_id in EDGE_CASE_CUSTOMER_IDS
        ],
        "accounts": [
            {
                "account_id": f"ACC{i}",
                "customer_id": customer_id,
                "plan_type": rng.one("Basic", "basic", None),
                "monthly_charge": random_amount(),
                "contract_type": rng.one(
                    "Month-to-Month",
                    "Month-to-Month",
                    "One Year",
                    "One Year ",
                    "Two Year",
                    None,
                ),
                "autopay_enabled": rng.choice(FLAGS),
                "tenure_months": rng.one(-1, 0, 5, 6, 11, 12, 36, 37, None),
            }
            for i, customer_id in enumerate(
                [EDGE_CASE_CUSTOMER_IDS[0], *EDGE_CASE_CUSTOMER_IDS[4:], "CUST999999"]
            )
        ],
        "churn_labels": [
            {
                "customer_id": customer_id,
                "account_id": "ACC0",
                "churned": rng.one(0, 0, 0, 1, 1, 1, 2),
                "churn_date": rng.one(None, None, *DAYS),
                "churn_reason": rng.one("Price", "price", None),
            }
            for customer_id in [
                *EDGE_CASE_CUSTOMER_IDS[:6],
                *EDGE_CASE_CUSTOMER_IDS[9:],
                "CUST999999",
            ]
        ],
        "usage_data": rng.repeated(
            [
                {
                    "usage_id": f"USG{i}",
                    "customer_id": random_customer_id(),
                    "usage_month": rng.choice(months),
                    "voice_minutes": rng.one(-1, 0, 700, 2**31 - 1, None),
                    "sms_count": rng.one(0, 3, None),
                    "data_usage_gb": random_amount(),
                    "roaming_charges": random_amount(),
                }
                for i in range(900)
            ]
        ),
        "support_tickets": [
            {
                "ticket_id": f"TKT{i}",
                "customer_id": rng.one(
                    None,
                    random_customer_id(),
                    random_customer_id(),
                    random_customer_id(),
                ),
                "ticket_type": rng.one("Outage", "Billing", None),
                "priority": rng.one("P1", "P2", None),
                "status": rng.one("Open", "open", "Closed", "Closed ", None),
                "created_date": rng.choice(DAYS),
                "resolved_date": rng.one(None, None, *DAYS),
                "resolution_time_days": rng.one(-1, 0, 1, None),
                "satisfaction_score": rng.one(0, 1, 4, 5, 6, None),
                "escalated": rng.choice(FLAGS),
            }
            for i in range(160)
        ],
        "billing_payments": rng.repeated(
            [
                {
                    "payment_id": f"PAY{i}",
                    "customer_id": random_customer_id(),
                    "payment_date": rng.choice(DAYS),
                    "amount": random_amount(),
                    "payment_status": rng.one(
                        "Success",
                        "Success",
                        "Failed",
                        "Failed",
                        "Failed",
                        "failed",
                        "Pending",
                        None,
                    ),
                    "late_payment": rng.choice(FLAGS),
                    "days_late": rng.one(-1, 0, 9, None),
                    "payment_method": rng.one("Card", "Cheque", None),
                }
                for i in range(500)
            ]
        ),
        "network_quality": rng.repeated(
            [
                {
                    "quality_id": f"QUA{i}",
                    "customer_id": random_customer_id(),
                    "measurement_date": rng.choice(DAYS),
                    "avg_download_speed_mbps": random_amount(),
                    "call_drop_rate": random_amount(),
                    "network_availability": random_amount(),
                    "latency_ms": random_amount(),
                }
                for i in range(400)
            ]
        ),
    }


def _generate_document(rng: _RandomDataGenerator) -> str:
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_DOCUMENTS)

    def random_span(**extra_fields):
        times = VALID_TIMES + INVALID_TIMES if rng.random() < 0.3 else VALID_TIMES
        return rng.sparse(
            start_time=rng.choice(times), end_time=rng.choice(times), **extra_fields
        )

    def random_alternatives():
        return [
            rng.sparse(confidence=rng.choice(CONFIDENCES), content=rng.choice(WORDS))
            for _ in range(rng.one(0, 1, 1, 1, 2))
        ]

    items = [
        random_span(
            alternatives=random_alternatives(),
            type=rng.one(*["pronunciation"] * 5, "punctuation", None),
        )
        for _ in range(rng.one(0, 2, 20))
    ]
    item_spans = [
        {name: item.get(name) for name in ("start_time", "end_time")} for item in items
    ]
    segments = [
        random_span(
            speaker_label=rng.one("spk_0", "spk_0", "spk_1", "", None),
            items=rng.sample(item_spans, len(item_spans) // 2),
        )
        for _ in range(rng.one(0, 1, 4, 9))
    ]
    results = rng.sparse(
        language_code=rng.one("en-US", "EN-us", None),
        transcripts=[
            {"transcript": rng.one('Grüß "Sie"\n請求', "", None)},
            {"transcript": "second"},
        ],
        speaker_labels={"segments": segments},
        items=items,
    )
    document = {"jobName": "a job", "results": results, "extra": [1, {"a": None}]}
    return json.dumps(
        document, indent=rng.one(None, 2), ensure_ascii=rng.one(True, False)
    )


def _generate_call_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    file_names = [
        "a.mp3",
        "a b.c.m4a",
        "a_b.c.m4a",
        "é.webm",
        ".ogg",
        "a.MP3",
        "a.wav ",
        "a.mp3/",
        "notes.txt",
        "q&a+1%20.flac",
    ]
    keys = [
        f"call-recordings/{team}/{name}" for team in "tuvwxyz" for name in file_names
    ]
    keys += ["voicemail/a.mp3", "call-recordings.mp3"]
    job_names = [f"job {i}" for i in range(120)]
    delays = [
        timedelta(microseconds=n)
        for n in (-1, 0, 0, 1, 90_500_000, 600_000_000, 1_799_999_999, 1_800_000_000)
    ]

    def random_timestamp():
        base_time = rng.one(
            START,
            START,
            datetime(2024, 10, 1),
            datetime(2024, 10, 20),
            datetime(2024, 10, 25),
        )
        return base_time + rng.choice(delays)

    def make_object_row(bucket, key, body=None):
        return {
            "bucket": bucket,
            "file_key": key,
            "size_bytes": rng.one(0, 2**33),
            "last_modified": random_timestamp(),
            "body": body,
        }

    objects = [make_object_row("audio.example", key) for key in keys]
    objects += [make_object_row("backup.example", key) for key in keys[:5]]
    objects += [
        make_object_row(
            "results.example",
            f"{job}.json",
            _generate_document(rng) if rng.random() > 0.05 else None,
        )
        for job in job_names[:110]
    ]
    objects += [
        make_object_row(
            "results.example", f"broken {n}.{rng.one('json', 'JSON')}", text
        )
        for n, text in enumerate(MALFORMED_DOCUMENTS)
    ]
    objects.append(
        make_object_row(
            "backup.example",
            "shared.json",
            '{"results": {"transcripts": [{"transcript": "shared"}]}}',
        )
    )

    start_times = {job: random_timestamp() for job in job_names}
    outcomes = (
        [("submit", "SUBMITTED")] * 6
        + [("poll", "COMPLETED")] * 9
        + [("poll", "FAILED")] * 2
    )
    outcomes += [
        ("submit", "FAILED"),
        ("poll", "ERROR"),
        ("poll", "completed"),
        ("delete", "DELETED"),
        ("delete", "COMPLETED"),
    ]
    events = []
    for event_id in rng.sample(range(-50, 5000), 900):
        job, (event_type, status) = rng.skewed(job_names), rng.choice(outcomes)
        job_uri = f"s3://results.example/{job}.json"
        events.append(
            {
                "event_id": event_id,
                "job_name": job,
                "event_type": event_type,
                "event_time": start_times[job]
                + rng.choice(
                    delays[1:3] * 6 + delays if event_type == "submit" else delays
                ),
                "status": status,
                "file_key": rng.skewed([*keys, None]),
                "transcript_uri": rng.one(
                    *[job_uri] * 12,
                    "s3://backup.example/shared.json",
                    "s3://gone/x",
                    "",
                    None,
                ),
                "completion_time": rng.one(None, *[random_timestamp()] * 5),
                "failure_reason": rng.one("no speech", "", None),
                "error": rng.one("throttled", None),
            }
        )

    versions = dict.fromkeys(
        (rng.skewed(job_names[:70]), random_timestamp()) for _ in range(130)
    )
    transcriptions = [
        {
            "job_name": job,
            "file_key": rng.one(None, "call-recordings/gone.mp3", *keys[10:25]),
            "file_name": rng.one("a.mp3", None),
            "transcript_text": rng.one("Hello there.", "Hello there.", "", None),
            "transcript_json": _generate_document(rng),
            "transcription_timestamp": rng.one(None, *[random_timestamp()] * 5),
            "ingestion_timestamp": ingested_at,
            "sentiment_label": rng.one("negative", "positive", "Positive", None),
        }
        for job, ingested_at in versions
    ]
    return {
        "bucket_objects": objects,
        "job_events": rng.repeated(events),
        "raw_transcriptions": rng.repeated(transcriptions),
    }


def _generate_endpoint_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def random_limit():
        return {
            "key": rng.one("endpoint", "endpoint", "user", None),
            "renewal_period": rng.one("minute", "minute", "hour"),
            "calls": rng.one(0, 1, 3, None),
        }

    def random_gateway():
        return {
            "rate_limits": rng.one(
                None,
                [],
                [None],
                [random_limit()],
                [random_limit(), random_limit()],
                [random_limit(), random_limit()],
            ),
            "usage_tracking": rng.choice(FLAGS),
            "inference_table": rng.one(None, None, ""),
            "guardrails": rng.one(None, [], [None], ["pii"]),
        }

    names = [
        "hosted-alder-70b",
        "hosted-other",
        "hosted-birch-4",
        "hosted-",
        "hosted-birch-4 ",
        "Hosted-birch-4",
        "own",
        "",
        None,
    ]
    endpoints = [
        {
            "endpoint_id": i,
            "workspace_id": rng.randrange(6),
            "name": names[i % len(names)],
            "ai_gateway": rng.one(
                None, random_gateway(), random_gateway(), random_gateway()
            ),
            "api_error": rng.one(None, None, None, "", "denied"),
        }
        for i in range(54)
    ]
    calls = []
    delays = (0, 5, 600_000_000, 600_000_001, -7_200_000_000, 10**11)
    for request_id in rng.sample(range(-50, 9000), 1200):
        request_time = START + timedelta(
            minutes=rng.one(0, 0, 1, 5, 10, 15, 21, 26, 40, 70),
            microseconds=rng.one(0, 0, 1, -1, 30_000_000),
        )
        calls.append(
            {
                "request_id": request_id,
                "endpoint_id": rng.skewed([0, 1, 1, *range(2, 20), 999]),
                "requester": rng.skewed(
                    ["svc", "ann", "Ann", "", None, f"visitor {request_id}"]
                ),
                "request_time": request_time,
                "logged_at": request_time + timedelta(microseconds=rng.choice(delays)),
                "input_tokens": rng.one(None, -5, 0, 100, 100, 2500, 5000, 2**31 - 1),
                "output_tokens": rng.one(None, 0, 0, 2500),
            }
        )
    return {"serving_endpoints": endpoints, "endpoint_calls": rng.repeated(calls)}


def _generate_live_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    results = [
        {
            "result_id": result_id,
            "call_id": rng.skewed(range(12)),
            "segment_no": rng.one(1, 2, 3, 7),
            "revision": rng.one(1, 2, 3),
            "is_final": rng.one(False, False, False, True),
            "speaker_label": rng.one("spk_0", "spk_1", None),
            "start_seconds": rng.one(0.0, 2.5, None),
            "end_seconds": rng.one(1.0, 4.5, None),
            "text": rng.choice(WORDS),
            "emitted_at": START + timedelta(minutes=rng.one(0, 20, 70)),
        }
        for result_id in rng.sample(range(1000), 200)
    ]
    return {"live_results": rng.repeated(results)}
