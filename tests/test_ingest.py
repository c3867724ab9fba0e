"""Tests for the ingest pipeline and its tables: idempotency, crash recovery and quarantined records."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, lit, month, year

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    get_physical_plan,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
    with_read_count,
)
from trunkline.operators.calls import jobs
from trunkline.operators.calls.transcripts import ordered_utterances
from trunkline.plans import (
    AS_OF,
    conversations,
    ingest,
    recordings,
    recovery,
    transcripts,
)
from trunkline.plans.ingest import IngestPipeline
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_table, read_tables
from trunkline.sources.tables import Table
from trunkline.specs import load_expected_sql

SQL = load_expected_sql()
TABLES = (
    "raw_transcriptions",
    "rejected_documents",
    "call_transcripts",
    "speaker_utterances",
)
NOON = datetime(2024, 10, 30, 12)

# Synthetic test documents; the "cut" body is deliberately truncated.
VALID_DOCUMENT = (
    '{"results": {"transcripts": [{"transcript": "Hi."}], '
    '"speaker_labels": {"segments": [{"start_time": "0", "end_time": "6"}]}}}'
)
DOCUMENT_BODIES = {
    "good": VALID_DOCUMENT,
    "cut": VALID_DOCUMENT[:40],
    "silent": '{"results": {"transcripts": []}}',
    "lost": None,
}


@pytest.fixture
def small(data):
    """Create input data for seven recordings, of which only ``good`` has a valid transcript."""
    job_statuses = dict.fromkeys([*DOCUMENT_BODIES, "dead"], "COMPLETED") | {
        "failed": "FAILED",
        "slow": "IN_PROGRESS",
    }
    metadata = {"size_bytes": 1, "last_modified": NOON}
    objects = [
        metadata | {"bucket": "audio.example", "file_key": f"call-recordings/{job}.wav"}
        for job in job_statuses
    ]
    objects += [
        metadata | {"bucket": "results.example", "file_key": job, "body": body}
        for job, body in DOCUMENT_BODIES.items()
    ]
    events = [
        {"job_name": job, "event_time": NOON} | event
        for job, status in job_statuses.items()
        for event in (
            {
                "event_type": "submit",
                "status": "SUBMITTED",
                "file_key": f"call-recordings/{job}.wav",
            },
            {
                "event_type": "poll",
                "status": status,
                "transcript_uri": f"s3://results.example/{job}",
                "completion_time": NOON,
            },
        )
    ]
    return data.fill(
        bucket_objects=objects,
        job_events=[event | {"event_id": n} for n, event in enumerate(events)],
    )


def get_job_names_by_table(schema):
    return {
        name: collect_sorted_tuples(schema.read(name), "job_name") for name in TABLES
    }


def test_invalid_documents_are_rejected_once_and_their_files_stay_pending(
    spark, small, output
):
    first_run_df = ingest.transcription_ingest_run(
        spark, small, schema="twice", output=output
    )
    second_run_df = ingest.transcription_ingest_run(
        spark, small, schema="twice", output=output, run_time=AS_OF + timedelta(days=1)
    )

    assert collect_sorted_tuples(first_run_df) == [
        ("good", "call-recordings/good.wav", "good.wav", "Hi.", NOON)
    ]
    assert collect_sorted_tuples(second_run_df) == []
    ledger_df = spark.table("twice.raw_transcriptions")
    assert collect_sorted_tuples(
        ledger_df, "transcript_json", "ingestion_timestamp"
    ) == [(VALID_DOCUMENT, AS_OF)]
    assert collect_sorted_tuples(
        spark.table("twice.rejected_documents"), "job_name", "reason", "body"
    ) == [
        ("cut", "not_json_object", DOCUMENT_BODIES["cut"]),
        ("dead", "missing", None),
        ("lost", "unreadable", None),
        ("silent", "no_transcript", DOCUMENT_BODIES["silent"]),
    ]
    utterances_df = spark.table("twice.speaker_utterances")
    assert collect_sorted_tuples(utterances_df, "job_name", "duration_seconds") == [
        ("good", 6.0)
    ]


@pytest.mark.parametrize("stop_in", TABLES)
@pytest.mark.parametrize("committed", [False, True])
def test_restart_recovers_from_interruption_at_any_write(
    spark, small, output, monkeypatch, stop_in, committed
):
    original_write = Table._write

    def write_then_interrupt(table, df, load):
        original_write(table, df, load)
        load_dir = Path(table.path_of(load).removeprefix("file:"))
        if load_dir.parent.name == stop_in:
            if not committed:
                (load_dir / "_SUCCESS").unlink()
            raise InterruptedError

    inputs = read_tables(spark, small, "bucket_objects", "job_events")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", write_then_interrupt)
        IngestPipeline(Schema(spark, "stopped", output)).run(*inputs, AS_OF)

    restarted = IngestPipeline(
        Schema(spark, f"restarted_{stop_in}_{committed}", output)
    )
    restarted.run(*inputs, AS_OF)
    rejected = [("cut",), ("dead",), ("lost",), ("silent",)]
    assert get_job_names_by_table(restarted.schema) == dict.fromkeys(
        TABLES, [("good",)]
    ) | {"rejected_documents": rejected}
    assert collect_sorted_tuples(restarted.statistics()) == [(1, 0, 6.0, 0.1, NOON)]


def test_simulated_restart_leaves_uncommitted_load_and_matches_full_rebuild(
    spark, awkward, output
):
    recovery.simulate_transcription_restart(
        spark, awkward, schema="drilled", output=output
    )
    uncommitted_loads = [
        load
        for load in Path(output, "raw_transcriptions").glob("0*")
        if not (load / "_SUCCESS").exists()
    ]
    assert len(uncommitted_loads) == 1
    assert spark.read.parquet(str(uncommitted_loads[0])).count() > 0

    def collect_derived_tables():
        return [
            rows_of(
                spark.table(f"drilled.{name}").drop("load_no", "processed_timestamp")
            )
            for name in TABLES[2:]
        ]

    incremental_tables = collect_derived_tables()
    assert (
        ingest.transcription_ingest_run(
            spark, awkward, schema="drilled", output=output
        ).count()
        == 0
    )
    for incremental_rows, rebuilt_rows in zip(
        incremental_tables, collect_derived_tables(), strict=True
    ):
        assert_same_rows(incremental_rows, rebuilt_rows)


def test_missing_ledger_is_treated_as_empty_but_corrupt_ledger_raises(spark, small):
    ledger_path = Path(small, "raw_transcriptions.parquet")
    ledger_path.write_text("deliberately not Parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        recordings.find_unprocessed_audio_files(spark, small).count()
    ledger_path.unlink()
    assert recordings.find_unprocessed_audio_files(spark, small).count() == 7


def test_utterances_are_written_sorted_by_job_and_start_time(spark, test_data, output):
    utterances_df = transcripts.build_speaker_utterances(
        spark, str(test_data / "sf0.01"), output=output
    )
    file_order_df = utterances_df.orderBy("_metadata.file_name", "_metadata.row_index")
    sort_keys = file_order_df.select(
        "job_name", coalesce("start_time_seconds", lit(-1))
    ).collect()
    assert sort_keys == sorted(sort_keys)


def test_calls_are_shuffled_before_exploding_into_utterances(spark, awkward, output):
    calls_df = transcripts.call_transcripts_build(
        spark, awkward, schema="named_calls", output=output
    )
    downstream_plan, _, upstream_plan = get_physical_plan(
        ordered_utterances(calls_df)
    ).partition("Generate")
    assert (
        "Exchange" in downstream_plan,
        "Exchange rangepartitioning" in upstream_plan,
    ) == (False, True)
    assert spark.table("named_calls.call_transcripts").count() == calls_df.count() > 0


def test_job_outcomes_are_resolved_only_for_pending_recordings(
    spark, small, output, monkeypatch
):
    original_settle_submits = jobs.settle_submits
    jobs_per_run = []

    def settle_submits_spy(submits_df, *args):
        jobs_per_run.append(collect_sorted_tuples(submits_df, "job_name"))
        return original_settle_submits(submits_df, *args)

    monkeypatch.setattr(jobs, "settle_submits", settle_submits_spy)
    for _ in range(2):
        ingest.transcription_first_run(spark, small, output=output)
    assert set(jobs_per_run[0]) - set(jobs_per_run[1]) == {("good",)}


def test_ingest_scans_job_events_once(spark, small, output, no_broadcast):
    objects_df, events_df = read_tables(spark, small, "bucket_objects", "job_events")
    events_df, read_count = with_read_count(events_df)
    appended_df = IngestPipeline(Schema(spark, "read_once", output)).run(
        objects_df, events_df, AS_OF
    )
    assert collect_sorted_tuples(appended_df, "job_name") == [("good",)]
    assert read_count.value == len(read_input_rows(small, "job_events"))


def test_incremental_run_handles_new_events_with_nulls_and_duplicates(
    spark, data, small, output
):
    submit, completion = (
        event
        for event in read_input_rows(small, "job_events")
        if event["job_name"] == "good"
    )
    stale_failure = completion | {
        "event_id": 100,
        "status": "FAILED",
        "event_time": NOON - timedelta(minutes=1),
    }
    events_with_nulls = [
        completion | {name: None}
        for name in ("job_name", "event_type", "event_time", "status")
    ]
    pipeline = IngestPipeline(Schema(spark, "odd_events", output))
    for events, expected in [
        ([], []),
        (
            [*events_with_nulls, stale_failure, submit, submit, completion, completion],
            [("good",)],
        ),
    ]:
        inputs = read_tables(
            spark, data.fill(job_events=events), "bucket_objects", "job_events"
        )
        assert (
            collect_sorted_tuples(pipeline.run(*inputs, AS_OF), "job_name") == expected
        )


def test_schema_evolution_adds_column_and_preserves_existing_data(
    spark, awkward, output
):
    transcripts.ledger_append_new_column(spark, awkward, output=output)
    rerun_df = transcripts.ledger_append_new_column(spark, awkward, output=output)
    assert_matches_sql(rerun_df, SQL["ledger_append_new_column"], awkward)

    ledger_df = read_output_table(rerun_df, output, "raw_transcriptions")
    existing_df = ledger_df.filter(
        year("ingestion_timestamp") * 100 + month("ingestion_timestamp") < 202411
    )
    assert ledger_df.columns[-1] == "language_code"
    assert_same_rows(
        rows_of(existing_df.drop("language_code")),
        read_input_rows(awkward, "raw_transcriptions"),
    )


def test_upsert_ignores_duplicate_and_stale_rows(spark, awkward, output):
    transcripts.call_transcripts_upsert(spark, awkward, output=output)
    table = transcripts.get_current_call_table(spark, output)
    transcripts.merge_calls(
        table, read_table(spark, awkward, "raw_transcriptions"), AS_OF
    )

    assert table.read_loads(table.loads()[-1:]).count() == 0
    assert_matches_sql(
        transcripts.call_transcripts_upsert(spark, awkward, output=output),
        SQL["call_transcripts_upsert"],
        awkward,
    )


def test_invalid_documents_are_quarantined_with_raw_text(spark, small, output):
    parsed_df = transcripts.parse_transcript_documents(spark, small, output=output)
    assert collect_sorted_tuples(
        read_output_table(parsed_df, output, "quarantined_documents")
    ) == [
        ("cut", "not_json_object", DOCUMENT_BODIES["cut"]),
        ("lost", "unreadable", None),
        ("silent", "no_transcript", DOCUMENT_BODIES["silent"]),
    ]


def test_calls_failing_quality_checks_are_quarantined_with_ledger_row(
    spark, awkward, output
):
    violations_df = conversations.transcript_quality_checks(
        spark, awkward, output=output
    )
    quarantine_df = read_output_table(violations_df, output, "quarantined_calls")
    ledger_rows = read_input_rows(awkward, "raw_transcriptions")
    assert collect_sorted_tuples(quarantine_df, "job_name") == collect_sorted_tuples(
        violations_df.select("job_name").distinct()
    )
    assert all(
        row in ledger_rows for row in rows_of(quarantine_df.drop("failed_checks"))
    )
