"""Streaming jobs produce the same tables regardless of batching, arrival order, redelivery and restarts."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    read_input_rows,
    get_physical_plan,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
    with_read_count,
    write_rows,
)
from trunkline.jobs import get_all_jobs
from trunkline.schemas import SCHEMAS
from trunkline.sources.folders import Folder
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import Table
from trunkline.specs import load_expected_sql
from trunkline.streaming import call_log, call_stats, intake, usage
from trunkline.streaming.feeds import FileStreamSource
from trunkline.streaming.repeats import pre_deduplicate

SQL = load_expected_sql()
NOON = datetime(2024, 10, 30, 12)

# Each job builder takes a function that opens a feed, a function that reads a static table, and an output folder.
BUILDERS = {
    "stream_audio_intake": lambda open_feed, read_static, folder: intake.audio_queue(
        open_feed("bucket_objects").stream(), read_static("raw_transcriptions"), folder
    ),
    "stream_job_outcomes": lambda open_feed, _, folder: intake.job_outcomes(
        open_feed("job_events").stream(), folder
    ),
    "stream_transcript_landing": lambda open_feed, _, folder: intake.build_transcript_landing_job(
        open_feed("job_events").stream(), open_feed("bucket_objects").stream(), folder
    ),
    "stream_daily_call_stats": lambda open_feed, _, folder: call_stats.daily_call_stats(
        open_feed("raw_transcriptions").stream(), folder
    ),
    "stream_calls_per_minute": lambda open_feed, _, folder: call_log.build_minute_counts_job(
        open_feed("endpoint_calls").stream(), folder
    ),
    "stream_blocked_call_alerts": lambda open_feed, read_static, folder: call_log.blocked_call_alerts(
        open_feed("endpoint_calls").stream(), read_static("serving_endpoints"), folder
    ),
    "stream_usage_summary_upsert": lambda open_feed, _, folder: usage.usage_summary(
        open_feed("usage_data").stream(), folder
    ),
}


def create_empty_feed(spark, folder, ddl):
    folder.mkdir(parents=True)
    return FileStreamSource(spark, str(folder), ddl)


def append_to_feed(feed, rows):
    folder = Path(feed.path)
    write_rows(folder / f"{len(list(folder.iterdir()))}.parquet", feed.schema, rows)


def run_batch(job, feed, *rows):
    append_to_feed(feed, rows)
    job.catch_up(state_partitions=2)
    return job.table.read()


@pytest.mark.parametrize("name", BUILDERS)
def test_handles_out_of_order_data_crashes_and_redelivery(
    spark, awkward, tmp_path, monkeypatch, name
):
    folder = tmp_path / "a folder with 100% spaces"
    batches_by_feed = {}

    def open_feed(table):
        feed = create_empty_feed(spark, folder / table, SCHEMAS[table])
        rows = read_input_rows(awkward, table)
        batches_by_feed[feed] = [rows[batch_index::4] for batch_index in range(4)]
        return feed

    job = BUILDERS[name](
        open_feed, lambda table: read_table(spark, awkward, table), str(folder)
    )
    original_load = Table._load
    interrupted_tables = []

    def load_then_interrupt(table, df, full, label):
        written = original_load(table, df, full, label)
        if label.partition(".")[0] == "batch-2":
            interrupted_tables.append(table)
            raise InterruptedError
        return written

    monkeypatch.setattr(Table, "_load", load_then_interrupt)
    for batch_index in range(4):
        for feed, batches in batches_by_feed.items():
            append_to_feed(feed, batches[batch_index])
        for _ in range(4):
            try:
                job.catch_up(state_partitions=2)
                break
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
    assert interrupted_tables == [*job.side_tables, job.table]

    helper_columns = ("minute", "last_minute", "transcript_json")
    assert_matches_sql(job.table.read().drop(*helper_columns), SQL[name], awkward)
    for feed, batches in batches_by_feed.items():
        append_to_feed(feed, [row for batch in batches for row in batch])
    job.catch_up()
    assert_matches_sql(job.table.read().drop(*helper_columns), SQL[name], awkward)


def test_job_rejects_existing_tables_without_checkpoint(spark, tmp_path, output):
    job = usage.usage_summary(
        create_empty_feed(spark, tmp_path / "feed", SCHEMAS["usage_data"]).stream(),
        output,
    )
    job.table.upsert(job.table.read(), "batch-0")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up()


def test_job_restarts_after_interrupted_first_offset_write(
    spark, awkward, tmp_path, output
):
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["usage_data"])
    job = usage.usage_summary(feed.stream(), output)
    job.catch_up()
    (offsets_dir,) = Path(output).rglob("offsets")
    (offsets_dir / ".0.unfinished.tmp").touch()

    summary_df = run_batch(job, feed, *read_input_rows(awkward, "usage_data"))
    assert_matches_sql(summary_df, SQL["stream_usage_summary_upsert"], awkward)


def test_pre_deduplicate_reduces_duplicates_before_shuffle(spark):
    skewed_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id", "'a' AS text"
    )
    deduplicated_rows = collect_sorted_tuples(pre_deduplicate(skewed_df))
    assert set(deduplicated_rows) == set(collect_sorted_tuples(skewed_df))
    assert deduplicated_rows.count((None, "a")) < 10


def test_late_events_update_job_outcome(spark, tmp_path, output):
    def make_event(minutes, event_type, status):
        return {
            "event_id": minutes,
            "job_name": "j",
            "event_type": event_type,
            "status": status,
            "event_time": NOON + timedelta(minutes=minutes),
        }

    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["job_events"])
    job = intake.job_outcomes(feed.stream(), output)
    for events, expected_outcomes in [
        ([make_event(5, "poll", "FAILED"), make_event(15, "poll", "COMPLETED")], []),
        ([make_event(10, "submit", "SUBMITTED")], [("COMPLETED",)]),
        ([make_event(0, "submit", "SUBMITTED")], [("FAILED",)]),
        ([make_event(-25, "submit", "SUBMITTED")], [("TIMEOUT",)]),
    ]:
        assert (
            collect_sorted_tuples(run_batch(job, feed, *events), "outcome")
            == expected_outcomes
        )


def make_completion_event(job_name, file_key, **more):
    event = {"job_name": job_name, "event_type": "poll", "status": "COMPLETED"}
    return event | {"transcript_uri": f"s3://results.example/{file_key}"} | more


def make_result_document(file_key, body="{}"):
    return {
        "bucket": "results.example",
        "file_key": file_key,
        "last_modified": NOON,
        "body": body,
    }


@pytest.fixture
def landing_feeds(spark, tmp_path):
    return [
        create_empty_feed(spark, tmp_path / table, SCHEMAS[table])
        for table in ("job_events", "bucket_objects")
    ]


def test_landing_reads_each_event_and_pending_completion_once(
    landing_feeds, output, monkeypatch
):
    event_feed, object_feed = landing_feeds
    events_df, event_read_count = with_read_count(event_feed.stream())
    job = intake.build_transcript_landing_job(events_df, object_feed.stream(), output)
    run_batch(
        job,
        event_feed,
        make_completion_event("a", "first"),
        make_completion_event("b", "second"),
    )

    pending_table, _ = job.side_tables
    pending_df, pending_read_count = with_read_count(pending_table.read())
    monkeypatch.setattr(pending_table, "read", lambda without: pending_df)
    assert collect_sorted_tuples(
        run_batch(job, object_feed, make_result_document("first")), "job_name"
    ) == [("a",)]
    assert (event_read_count.value, pending_read_count.value) == (2, 2)


def test_landing_handles_nulls_duplicates_and_shared_uri(landing_feeds, output):
    event_feed, object_feed = landing_feeds
    job = intake.build_transcript_landing_job(
        event_feed.stream(), object_feed.stream(), output
    )
    append_to_feed(
        object_feed,
        [
            make_result_document("shared"),
            make_result_document("shared"),
            make_result_document("blank", body=None),
        ],
    )
    missing_uri_events = [
        make_completion_event("c", "shared", transcript_uri=uri) for uri in (None, "")
    ]
    unusable_events = [
        make_completion_event("d", "blank"),
        make_completion_event("e", "absent"),
        make_completion_event(None, "unnamed"),
    ]
    run_batch(
        job,
        event_feed,
        make_completion_event("a", "shared"),
        make_completion_event("a", "shared"),
        *missing_uri_events,
        *unusable_events,
    )
    run_batch(job, event_feed)
    landed_df = run_batch(
        job,
        event_feed,
        make_completion_event("a", "shared"),
        make_completion_event("b", "shared"),
    )

    pending_table, quarantine_table = job.side_tables
    assert collect_sorted_tuples(
        landed_df, "job_name", "transcript_text", "transcript_json"
    ) == [("a", "", "{}"), ("b", "", "{}")]
    assert collect_sorted_tuples(quarantine_table.read(), "job_name", "reason") == [
        ("d", "unreadable")
    ]
    assert collect_sorted_tuples(pending_table.read(), "job_name") == [("e",)]


def test_late_call_merges_two_sessions(spark, data, tmp_path, output):
    def make_calls(*minutes):
        return (
            {
                "request_id": n,
                "endpoint_id": 1,
                "request_time": NOON + timedelta(minutes=n),
            }
            for n in minutes
        )

    folder = data.fill(
        serving_endpoints=[
            {"endpoint_id": 1, "workspace_id": 1, "name": "hosted-other"}
        ]
    )
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["endpoint_calls"])
    job = call_log.blocked_call_alerts(
        feed.stream(), read_table(spark, folder, "serving_endpoints"), output
    )
    assert collect_sorted_tuples(
        run_batch(job, feed, *make_calls(0, 1, 2, 12, 13, 14, 30, 31)), "calls"
    ) == [(3,), (3,)]
    assert collect_sorted_tuples(
        run_batch(job, feed, *make_calls(7)), "first_call", "last_call", "calls"
    ) == [(NOON, NOON + timedelta(minutes=14), 7)]


def test_reingested_call_is_removed_from_its_previous_date(spark, tmp_path, output):
    def make_transcription(day):
        timestamp = datetime(2024, 10, day)
        return {
            "job_name": "j",
            "transcript_json": "{}",
            "transcription_timestamp": timestamp,
            "ingestion_timestamp": timestamp,
        }

    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["raw_transcriptions"])
    job = call_stats.daily_call_stats(feed.stream(), output)
    for day, expected_day in [(2, 2), (3, 3), (1, 3)]:
        assert collect_sorted_tuples(run_batch(job, feed, make_transcription(day))) == [
            (date(2024, 10, expected_day), 1, 0, 0.0)
        ]


def test_final_segments_replace_partial_segments_in_any_order(spark, tmp_path, output):
    def make_live_result(segment_no, revision, text, is_final=False):
        return {
            "call_id": 1,
            "segment_no": segment_no,
            "revision": revision,
            "is_final": is_final,
            "text": text,
        }

    # Synthetic speech recognition output.
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["live_results"])
    job = call_stats.build_live_transcripts_job(feed.stream(), output)
    partial_df = run_batch(
        job, feed, make_live_result(1, 2, "good mor"), make_live_result(1, 1, "good")
    )
    assert collect_sorted_tuples(partial_df, "text") == [("good mor",)]
    run_batch(
        job,
        feed,
        make_live_result(1, 3, "good morning", is_final=True),
        make_live_result(2, 1, "hel"),
    )
    job.table.compact()
    segments_df = run_batch(
        job,
        feed,
        make_live_result(1, 4, "a straggler"),
        make_live_result(2, 2, "hello"),
    )
    assert collect_sorted_tuples(segments_df, "segment_no", "is_final", "text") == [
        (1, True, "good morning"),
        (2, False, "hello"),
    ]


def test_counted_and_late_calls_sum_to_total(spark, awkward, output):
    minute_counts_df = call_log.stream_calls_per_minute(spark, awkward, output=output)
    delay_by_request = {
        row["request_id"]: row["logged_at"] - row["request_time"]
        for row in read_input_rows(awkward, "endpoint_calls")
    }
    late_ids = sorted(
        (request_id,)
        for request_id, delay in delay_by_request.items()
        if delay > timedelta(minutes=10)
    )
    assert (
        collect_sorted_tuples(
            read_output_table(minute_counts_df, output, "late_calls"), "request_id"
        )
        == late_ids
    )
    assert sum(
        calls for (calls,) in collect_sorted_tuples(minute_counts_df, "calls")
    ) + len(late_ids) == len(delay_by_request)


def test_out_of_order_file_loses_no_calls_and_prunes_seen_id_loads(
    spark, tmp_path, output, monkeypatch
):
    def make_call(request_id, hours, delay_minutes=0):
        request_time = NOON + timedelta(hours=hours)
        logged_at = request_time + timedelta(minutes=delay_minutes)
        return {
            "request_id": request_id,
            "endpoint_id": 1,
            "request_time": request_time,
            "logged_at": logged_at,
        }

    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["endpoint_calls"])
    job = call_log.build_minute_counts_job(feed.stream(), output)
    run_batch(job, feed, make_call(1, 0))
    run_batch(job, feed, make_call(2, 50))

    seen_requests, late_calls = job.side_tables
    original_names = Folder.names
    original_read_loads = seen_requests.read_loads
    listed_folders = []
    scanned_loads = []
    with monkeypatch.context() as patch:
        patch.setattr(
            seen_requests,
            "read_loads",
            lambda loads: scanned_loads.extend(loads) or original_read_loads(loads),
        )
        patch.setattr(
            Folder,
            "names",
            lambda folder: listed_folders.append(Path(folder.uri).name)
            or original_names(folder),
        )
        append_to_feed(
            feed, [make_call(1, 0), make_call(3, 0), make_call(4, 0, delay_minutes=11)]
        )
        job.catch_up()
    assert collect_sorted_tuples(job.table.read(), "minute_start", "calls") == [
        (NOON, 2),
        (NOON + timedelta(hours=50), 1),
    ]
    assert collect_sorted_tuples(late_calls.read(), "request_id") == [(4,)]
    assert [load.number for load in scanned_loads] == [1]
    assert [
        listed_folders.count(table)
        for table in ("calls_per_minute", "seen_requests", "late_calls")
    ] == [1, 1, 1]


def logged_call(request_id, made=NOON, **more):
    return {
        "request_id": request_id,
        "endpoint_id": 1,
        "request_time": made,
        "logged_at": made,
    } | more


def test_minute_counts_read_each_call_once_and_push_down_id_range(
    spark, tmp_path, output, monkeypatch
):
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["endpoint_calls"])
    calls_df, read_count = with_read_count(feed.stream())
    job = call_log.build_minute_counts_job(calls_df, output)
    original_cached = call_log.cached
    plans = []

    def cached_spy(df, **options):
        plans.append(get_physical_plan(df))
        return original_cached(df, **options)

    monkeypatch.setattr(call_log, "cached", cached_spy)
    run_batch(job, feed, *map(logged_call, [1, 3, 5, 7]))
    assert collect_sorted_tuples(
        run_batch(job, feed, *map(logged_call, [3, 4, 5])), "calls"
    ) == [(5,)]
    assert read_count.value == 7
    assert (
        "GreaterThanOrEqual(request_id,3), LessThanOrEqual(request_id,5)" in plans[-1]
    )


def test_minute_counts_handle_nulls_empty_batch_and_conflicting_duplicates(
    spark, tmp_path, output, no_broadcast
):
    later_time = NOON + timedelta(hours=50)
    late_call = logged_call(
        5,
        NOON - timedelta(hours=1),
        logged_at=NOON,
        requester="ann",
        input_tokens=1,
        output_tokens=2,
    )
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["endpoint_calls"])
    job = call_log.build_minute_counts_job(feed.stream(), output)

    null_time_calls = [
        logged_call(2, request_time=None),
        logged_call(3, logged_at=None),
    ]
    null_id_calls = [
        logged_call(None),
        logged_call(None),
        logged_call(4, endpoint_id=None),
    ]
    run_batch(
        job,
        feed,
        logged_call(1, input_tokens=7),
        *null_time_calls,
        *null_id_calls,
        late_call,
        late_call,
    )
    run_batch(job, feed)
    # Only the second row for request 1 is logged in the same minute as the original record.
    minute_counts_df = run_batch(
        job,
        feed,
        logged_call(1, later_time),
        logged_call(1),
        logged_call(None, later_time),
    )

    assert collect_sorted_tuples(minute_counts_df.drop("minute")) == [
        (None, NOON, 1, 0),
        (1, NOON, 2, 7),
        (1, later_time, 1, 0),
    ]
    seen_requests, late_calls = job.side_tables
    assert collect_sorted_tuples(seen_requests.read()) == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows_of(late_calls.read()) == [late_call]


def test_resumed_job_lists_tables_once_across_batches(
    spark, tmp_path, output, monkeypatch
):
    feed = replace(
        create_empty_feed(spark, tmp_path / "feed", SCHEMAS["live_results"]),
        files_per_batch=1,
    )
    job = call_stats.build_live_transcripts_job(feed.stream(), output)
    live_results = [
        {"result_id": n, "call_id": 1, "segment_no": n, "revision": 1, "is_final": True}
        for n in range(4)
    ]
    run_batch(job, feed, live_results[0])
    for result in live_results[1:3]:
        append_to_feed(feed, [result])

    original_names, listed_folders = Folder.names, []
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "names",
            lambda folder: listed_folders.append(Path(folder.uri).name)
            or original_names(folder),
        )
        job.catch_up()
    assert len(job.table.loads()) == 3
    assert listed_folders.count("live_segments") == 1

    call_stats.build_live_transcripts_job(feed.stream(), output).table.compact()
    assert collect_sorted_tuples(
        run_batch(job, feed, live_results[3]), "segment_no"
    ) == [(0,), (1,), (2,), (3,)]
    assert [load.number for load in job.table.loads()] == [4, 5]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_audio_intake", "bucket_objects"),
        ("stream_transcript_landing", "job_events"),
        ("stream_calls_per_minute", "endpoint_calls"),
        ("stream_usage_summary_upsert", "usage_data"),
    ],
)
def test_stream_resumes_when_source_grows_from_one_file_to_five(
    spark, awkward, tmp_path, output, name, table
):
    for other_table in SCHEMAS.keys() - {table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            f"{awkward}/{other_table}.parquet"
        )
    feed = create_empty_feed(spark, tmp_path / f"{table}.parquet", SCHEMAS[table])
    rows = read_input_rows(awkward, table)
    for file_indexes in ([0], [1, 2, 3, 4]):
        for file_index in file_indexes:
            append_to_feed(feed, rows[file_index::5])
        result_df = get_all_jobs()[name](spark, str(tmp_path), output=output)
    assert_matches_sql(result_df, SQL[name], awkward)
    assert f"{table}_feed" not in os.listdir(output)


def test_each_source_table_load_is_copied_once(spark, awkward, tmp_path, output):
    source_table = Table(spark, f"{tmp_path}/usage_data")
    usage_df = read_table(spark, awkward, "usage_data")
    for bucket in (0, 1, 1):
        source_table.append(
            usage_df.filter(f"pmod(hash(usage_id), 2) = {bucket}"), f"half-{bucket}"
        )
        summary_df = usage.stream_usage_summary_upsert(
            spark, str(tmp_path), output=output
        )
    assert_matches_sql(summary_df, SQL["stream_usage_summary_upsert"], awkward)
    assert (
        read_output_table(summary_df, output, "usage_data_feed").count()
        == usage_df.count()
    )


def test_merges_sessions_only_for_requesters_in_batch(
    spark, data, tmp_path, output, monkeypatch
):
    def make_calls(start_id, *requesters):
        base_call = {"endpoint_id": 1, "request_time": NOON}
        return (
            base_call | {"request_id": n, "requester": name}
            for n, name in enumerate(requesters, start_id)
        )

    folder = data.fill(
        serving_endpoints=[
            {"endpoint_id": 1, "workspace_id": 1, "name": "hosted-other"}
        ]
    )
    feed = create_empty_feed(spark, tmp_path / "feed", SCHEMAS["endpoint_calls"])
    job = call_log.blocked_call_alerts(
        feed.stream(), read_table(spark, folder, "serving_endpoints"), output
    )
    run_batch(job, feed, *make_calls(0, "ann", "bo", None, None))

    original_merge = call_log._merge
    merged_requesters = []

    def merge_spy(bursts_df, sessions_df, gap):
        merged_requesters.extend(collect_sorted_tuples(sessions_df, "requester"))
        return original_merge(bursts_df, sessions_df, gap)

    monkeypatch.setattr(call_log, "_merge", merge_spy)
    assert collect_sorted_tuples(
        run_batch(job, feed, *make_calls(10, None)), "requester", "calls"
    ) == [(None, 3)]
    assert merged_requesters == [(None,)]


def test_single_file_table_is_split_into_batches_and_rerun_is_noop(
    spark, awkward, output
):
    for _ in range(2):
        usage.stream_usage_summary_upsert(spark, awkward, output=output)
    assert [load.label for load in Table(spark, f"{output}/usage_summary").loads()] == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]


def test_multi_file_table_streams_in_place_and_rerun_reads_only_new_files(
    spark, awkward, tmp_path, output
):
    feed = create_empty_feed(
        spark, tmp_path / "usage_data.parquet", SCHEMAS["usage_data"]
    )
    rows = read_input_rows(awkward, "usage_data")
    for file_index in range(3):
        append_to_feed(feed, rows[file_index::4])
    usage.stream_usage_summary_upsert(spark, str(tmp_path), output=output)

    append_to_feed(feed, rows[3::4])
    old_timestamp = datetime(2020, 1, 1).timestamp()
    os.utime(Path(feed.path, "3.parquet"), (old_timestamp, old_timestamp))
    summary_df = usage.stream_usage_summary_upsert(spark, str(tmp_path), output=output)

    assert_matches_sql(summary_df, SQL["stream_usage_summary_upsert"], awkward)
    assert len(Table(spark, f"{output}/usage_summary").loads()) == 4
    assert sorted(os.listdir(output)) == ["checkpoint", "usage_summary"]
