"""Tests for jobs that call external services, using scripted fakes and a clock that advances without sleeping."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import (
    make_ledger_rows,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
)
from trunkline.operators.calls.service import SpeechRateLimits
from trunkline.operators.endpoints.inventory import count_outcomes
from trunkline.operators.remote import Clock, RateLimits
from trunkline.plans import conversations, services
from trunkline.plans.ingest import IngestPipeline
from trunkline.session import register_pickle_by_value
from trunkline.sources.tables import Table
from trunkline.sources.workspace import split_into_batches

register_pickle_by_value(__name__)

NOON = datetime(2024, 10, 30, 12)


class SkippingClock:
    moment = NOON

    def now(self):
        return self.moment

    def wait_until(self, target_time):
        self.moment = max(self.moment, target_time)


class ScriptedService:
    """Fake transcription service whose responses are determined by keywords in the job name."""

    def __init__(self):
        self.asked = Counter()

    def submit(self, request):
        assert (request["channel_identification"], request["show_alternatives"]) == (
            False,
            False,
        )
        self.delete(request)

    def delete(self, job):
        job_name = job["job_name"]
        self.asked[job_name] += 1
        if "refused" in job_name:
            raise ValueError("no")
        if "unreachable" in job_name or (
            "throttled" in job_name and self.asked[job_name] < 3
        ):
            raise TimeoutError("later")

    def poll(self, job_name):
        self.asked[job_name] += 1
        if "flaky" in job_name and self.asked[job_name] == 2:
            raise ConnectionError("dropped")
        if "stuck" in job_name or self.asked[job_name] < 4:
            return {"status": "IN_PROGRESS"}
        if "noisy" in job_name:
            return {"status": "FAILED", "failure_reason": "noise"}
        return {
            "status": "COMPLETED",
            "transcript_uri": f"s3://r/{job_name}",
            "completion_time": NOON,
        }


PACING = SpeechRateLimits(lanes=2, clock=SkippingClock)


def make_recording_objects(names):
    metadata = {"bucket": "audio.example", "size_bytes": 1, "last_modified": NOON}
    return [metadata | {"file_key": f"call-recordings/{name}.wav"} for name in names]


@pytest.fixture
def submit(spark, data, output):
    def run(names, rate_limits=PACING, **options):
        folder = data.fill(bucket_objects=make_recording_objects(names))
        outcomes_df = services.transcribe_recordings(
            spark,
            folder,
            service=ScriptedService,
            pacing=rate_limits,
            output=output,
            **options,
        )
        outcomes_by_name = {
            row["file_key"].removeprefix("call-recordings/").removesuffix(".wav"): row
            for row in rows_of(outcomes_df)
        }
        return outcomes_by_name, sorted(
            rows_of(read_output_table(outcomes_df, output, "job_events")),
            key=lambda event: event["event_time"],
        )

    return run


def test_each_response_type_is_logged_and_mapped_to_an_outcome(submit):
    expected = {
        "fine": "COMPLETED",
        "throttled": "COMPLETED",
        "flaky": "COMPLETED",
        "noisy": "FAILED",
        "refused": "REFUSED",
        "unreachable": "REFUSED",
        "stuck": "TIMEOUT",
    }
    outcomes, events = submit(expected)

    def get_job_events(name):
        return [
            event for event in events if event["job_name"] == outcomes[name]["job_name"]
        ]

    assert {name: row["outcome"] for name, row in outcomes.items()} == expected
    assert [event["status"] for event in get_job_events("flaky")] == [
        "SUBMITTED",
        "ERROR",
        "IN_PROGRESS",
        "COMPLETED",
    ]
    assert [event["event_type"] for event in get_job_events("refused")] == ["submit"]
    assert [event["event_type"] for event in get_job_events("unreachable")] == [
        "retry",
        "retry",
        "retry",
        "submit",
    ]
    attempt_times = [event["event_time"] for event in get_job_events("unreachable")]
    assert [
        (later - earlier).seconds for earlier, later in pairwise(attempt_times)
    ] == [2, 4, 8]
    elapsed = (
        get_job_events("stuck")[-1]["event_time"] - outcomes["stuck"]["submit_time"]
    )
    assert timedelta(minutes=29) < elapsed < timedelta(minutes=30)
    assert len({event["event_id"] for event in events}) == len(events)


def test_respects_rate_and_concurrency_limits(submit):
    outcomes, events = submit(
        [f"call-{n}" for n in range(120)], replace(PACING, running_jobs=40)
    )
    submit_times = [
        event["event_time"] for event in events if event["event_type"] == "submit"
    ]
    max_submits_per_10s = max(
        sum(
            start <= timestamp < start + timedelta(seconds=10)
            for timestamp in submit_times
        )
        for start in submit_times
    )
    max_concurrent_jobs = max(
        sum(
            job["submit_time"] <= timestamp < job["decided_at"]
            for job in outcomes.values()
        )
        for timestamp in submit_times
    )
    assert (len(outcomes), max_submits_per_10s, max_concurrent_jobs) == (120, 20, 40)


def test_files_with_same_basename_get_unique_job_names(submit):
    outcomes, _ = submit(["a/call", "b/call"])
    assert len({row["job_name"] for row in outcomes.values()}) == 2


def test_empty_input_submits_no_jobs(submit):
    assert submit([]) == ({}, [])


def test_real_clock_waits_between_polls(submit):
    outcomes, _ = submit(
        ["call"],
        replace(PACING, clock=Clock, poll_interval=timedelta(milliseconds=200)),
    )
    assert outcomes["call"]["decided_at"] - outcomes["call"][
        "submit_time"
    ] >= timedelta(milliseconds=550)


def test_resumed_run_submits_only_unlogged_batches(submit, monkeypatch, spark, output):
    names = [f"call-{n}" for n in range(30)]
    rate_limits = replace(PACING, wave_size=10)
    original_append = Table.append

    def append_then_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_interrupt)
        submit(names, rate_limits)
    assert (
        0
        < Table(spark, f"{output}/job_events")
        .read()
        .filter("event_type = 'submit'")
        .count()
        < 30
    )

    outcomes, events = submit(names, rate_limits)
    assert sorted(outcomes) == sorted(names)
    assert sum(event["event_type"] == "submit" for event in events) == 30


def test_rerun_resubmits_only_failed_jobs(spark, submit, output):
    names = ["fine", "stuck", "noisy", "refused"]
    for minutes in (0, 1):
        submit(names, run_time=NOON + timedelta(minutes=minutes))
    assert count_submissions(spark, output) == {
        "fine": 1,
        "stuck": 1,
        "noisy": 2,
        "refused": 2,
    }

    submit(names, run_time=NOON + timedelta(days=1), resubmit_after=("TIMEOUT",))
    assert count_submissions(spark, output) == {
        "fine": 1,
        "stuck": 2,
        "noisy": 2,
        "refused": 2,
    }


def test_each_batch_reads_only_its_own_files(spark):
    batches = list(split_into_batches(spark.range(100), "id", 25))
    files = [file for batch_df in batches for file in batch_df.inputFiles()]
    assert len(files) == len(set(files)) == 4
    assert sorted(
        row for batch_df in batches for row in collect_sorted_tuples(batch_df)
    ) == collect_sorted_tuples(spark.range(100))


def test_rate_limit_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        RateLimits(requests_per_second=0)


def test_deletes_only_ingested_jobs_not_already_deleted(spark, data, output):
    events = [
        (job, "poll", "COMPLETED") for job in ("kept", "done", "throttled", "refused")
    ]
    events += [("done", "delete", "DELETED"), ("throttled", "delete", "ERROR")]
    folder = data.fill(
        job_events=[
            {
                "event_id": n,
                "job_name": job,
                "event_type": event_type,
                "status": status,
                "event_time": NOON,
            }
            for n, (job, event_type, status) in enumerate(events)
        ],
        raw_transcriptions=make_ledger_rows(job_name=["done", "throttled", "refused"]),
    )
    for expected in (
        [("refused", "ERROR"), ("throttled", "DELETED")],
        [("refused", "ERROR")],
    ):
        result_df = services.delete_ingested_jobs(
            spark, folder, service=ScriptedService, pacing=PACING, output=output
        )
        assert (
            collect_sorted_tuples(
                result_df.filter("event_type = 'delete'"), "job_name", "status"
            )
            == expected
        )


def scripted_document(uri):
    """Return synthetic transcript JSON, or raise ``FileNotFoundError`` if the URI contains ``lost``."""
    if "lost" in uri:
        raise FileNotFoundError(uri)
    segments = [{"speaker_label": "spk_0", "start_time": "0", "end_time": "6"}]
    return json.dumps(
        {
            "results": {
                "transcripts": [{"transcript": "Hi."}],
                "speaker_labels": {"segments": segments},
            }
        }
    )


@pytest.fixture
def scheduled_run(spark, tmp_path, output):
    """Return a function that runs end-to-end ingestion for a given day from recordings on disk, with no input tables."""
    (tmp_path / "call-recordings").mkdir()
    for name in ("fine", "noisy", "lost"):
        (tmp_path / "call-recordings" / f"{name}.wav").touch()

    return lambda day: services.transcribe_and_ingest(
        spark,
        str(tmp_path / "no tables"),
        service=ScriptedService,
        read_document=scripted_document,
        pacing=PACING,
        tree=str(tmp_path),
        allowed_attempts=1,
        schema="whole_way",
        run_time=NOON + timedelta(days=day),
        output=output,
    )


def count_submissions(spark, output):
    submissions_df = (
        Table(spark, f"{output}/job_events").read().filter("event_type = 'submit'")
    )
    return Counter(
        Path(key).stem for (key,) in collect_sorted_tuples(submissions_df, "file_key")
    )


def test_end_to_end_ingestion_processes_each_recording_once(
    spark, scheduled_run, output
):
    assert collect_sorted_tuples(scheduled_run(0), "file_name", "transcript_text") == [
        ("fine.wav", "Hi.")
    ]
    ((reason, error),) = collect_sorted_tuples(
        spark.table("whole_way.rejected_documents"), "reason", "error"
    )
    assert (reason, error.partition(":")[0]) == ("unreadable", "FileNotFoundError")

    assert collect_sorted_tuples(scheduled_run(1)) == []
    assert count_submissions(spark, output) == {"fine": 1, "noisy": 1, "lost": 1}
    assert collect_sorted_tuples(
        spark.table("whole_way.speaker_utterances"), "duration_seconds"
    ) == [(6.0,)]
    assert collect_sorted_tuples(
        conversations.speaker_talk_time(spark, output), "talk_seconds"
    ) == [(6.0,)]


def test_resumed_run_ingests_completed_jobs_without_resubmitting(
    spark, scheduled_run, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IngestPipeline, "run", interrupt)
        scheduled_run(0)
    assert collect_sorted_tuples(scheduled_run(1), "file_name") == [("fine.wav",)]
    assert count_submissions(spark, output)["fine"] == 1


class FakeGatewayAdmin:
    """Fake admin client that stores each endpoint's gateway config in a file. Workspace 2 is unreachable."""

    def __init__(self, folder):
        self.folder = folder

    def file(self, endpoint):
        if endpoint["workspace_id"] == 2:
            raise ConnectionError("unreachable")
        return self.folder / f"{endpoint['endpoint_id']}.json"

    def get_gateway(self, endpoint):
        return (
            json.loads(self.file(endpoint).read_text())
            if self.file(endpoint).exists()
            else None
        )

    def put_gateway(self, endpoint, gateway):
        self.file(endpoint).write_text(json.dumps(gateway))


def test_policy_updates_only_unapproved_foundation_endpoints(
    spark, data, tmp_path, output
):
    endpoints = [
        (1, "hosted-other"),
        (1, "hosted-birch-4"),
        (1, "hosted-alder-70b"),
        (1, "own"),
        (1, None),
        (2, "hosted-"),
    ]
    folder = data.fill(
        serving_endpoints=[
            {"endpoint_id": n, "workspace_id": workspace_id, "name": name}
            for n, (workspace_id, name) in enumerate(endpoints)
        ]
    )
    (tmp_path / "1.json").write_text("{}")
    rate_limits = RateLimits(lanes=2, wave_size=3, clock=SkippingClock)
    responses_df = services.enforce_endpoint_policy(
        spark,
        folder,
        admin=partial(FakeGatewayAdmin, tmp_path),
        pacing=rate_limits,
        output=output,
    )

    assert collect_sorted_tuples(
        responses_df, "endpoint_id", "action", "has_gateway", "error", "tries"
    ) == [
        (0, "RESTRICT", True, None, 1),
        (1, "KEEP", True, None, 1),
        (2, "KEEP", False, None, 1),
        (5, "RESTRICT", None, "ConnectionError: unreachable", 4),
    ]
    assert collect_sorted_tuples(
        count_outcomes(read_output_table(responses_df, output, "admin_answers"))
    ) == [(1, 2, 1, 0), (2, 0, 0, 1)]
    blocking_config = {
        "rate_limits": [{"key": "endpoint", "renewal_period": "minute", "calls": 0}]
    }
    assert {
        file.stem: json.loads(file.read_text()) for file in tmp_path.glob("*.json")
    } == {
        "0": blocking_config
        | dict.fromkeys(["usage_tracking", "inference_table", "guardrails"]),
        "1": {},
    }

    (tmp_path / "0.json").write_text("untouched")
    rerun_df = services.enforce_endpoint_policy(
        spark,
        folder,
        admin=partial(FakeGatewayAdmin, tmp_path),
        pacing=replace(rate_limits, tries=2),
        output=output,
    )
    assert collect_sorted_tuples(rerun_df, "endpoint_id", "tries") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (5, 2),
    ]
    assert (tmp_path / "0.json").read_text() == "untouched"
