"""Vacuum, drop and purge operations delete only the files written by the same run."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_ledger_rows, collect_sorted_tuples
from trunkline.plans import retention
from trunkline.schemas import LEDGER_TABLE
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import Table

NOON = datetime(2024, 10, 30, 12)
BUCKET = "audio.example"
TABLES = (LEDGER_TABLE, *retention.CALL_TABLES)


@pytest.fixture
def folder(data):
    """Create synthetic calls. Only the ``gone`` recording was deleted from the bucket; its backup still exists."""
    document = json.dumps(
        {"results": {"speaker_labels": {"segments": [{"start_time": "0"}] * 2}}}
    )
    files = [
        ("gone", "a"),
        ("gone", "a"),
        ("gone", None),
        ("moved", "a"),
        ("moved", "b"),
        ("unnamed", None),
    ]
    jobs, keys = zip(*files, strict=True)
    ledger = make_ledger_rows(
        job_name=jobs, file_key=keys, transcript_text=[f"said in {job}" for job in jobs]
    )
    return data.fill(
        raw_transcriptions=[
            row | {"transcript_json": document, "transcription_timestamp": NOON}
            for row in ledger
        ],
        bucket_objects=[
            {"bucket": BUCKET, "file_key": "b"},
            {"bucket": "backup.example", "file_key": "a"},
        ],
    )


@pytest.fixture
def published(spark, folder, output):
    schema = Schema(spark, "kept_calls", output)
    retention.publish_call_tables(
        schema,
        schema.replace_table(LEDGER_TABLE, read_table(spark, folder, LEDGER_TABLE)),
    )
    return schema


def read_stored_transcripts(output):
    file_contents = (
        pq.read_table(file).to_pydict() for file in Path(output).rglob("*.parquet")
    )
    return {
        text for columns in file_contents for text in columns.get("transcript_text", ())
    }


def test_purge_removes_all_stored_copies_and_is_idempotent(spark, folder, output):
    expected = [
        ("gone", True, 0, 0, 0),
        ("moved", False, 2, 2, 4),
        ("unnamed", False, 1, 1, 2),
    ]
    assert (
        collect_sorted_tuples(
            retention.purge_deleted_recordings(spark, folder, output=output)
        )
        == expected
    )
    assert read_stored_transcripts(output) == {"said in moved", "said in unnamed"}

    files_before = sorted(Path(output).rglob("*"))
    assert (
        collect_sorted_tuples(
            retention.purge_deleted_recordings(spark, folder, output=output)
        )
        == expected
    )
    assert sorted(Path(output).rglob("*")) == files_before


@pytest.mark.parametrize("same_run", [True, False])
def test_interrupted_purge_resumes_and_reports_paths_owned_by_other_runs(
    spark, folder, published, output, monkeypatch, same_run
):
    def interrupt(*_):
        raise InterruptedError

    objects_df = read_table(spark, folder, "bucket_objects")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "expire", interrupt)
        retention.purge(published, objects_df, BUCKET)

    skipped_paths = retention.purge(
        published if same_run else Schema(spark, published.name, output),
        objects_df,
        BUCKET,
    )
    assert all(
        published.read(name).filter("job_name = 'gone'").isEmpty() for name in TABLES
    )
    assert [Path(path).parent.name for path in skipped_paths] == (
        [] if same_run else list(TABLES)
    )
    assert ("said in gone" in read_stored_transcripts(output)) != same_run


def test_vacuum_and_drop_preserve_files_of_other_tables_and_runs(
    spark, folder, published, output
):
    second_run = Schema(spark, published.name, output)
    for _ in range(2):
        retention.publish_call_tables(
            second_run,
            read_table(spark, folder, LEDGER_TABLE).filter("job_name = 'moved'"),
        )
    first_run_paths = [
        published.table(name).stored_paths()[0] for name in retention.CALL_TABLES
    ]
    assert retention.vacuum_call_tables(second_run) == first_run_paths
    assert [
        len(second_run.table(name).stored_paths()) for name in retention.CALL_TABLES
    ] == [2, 2]
    assert second_run.read("speaker_utterances").count() == 4

    assert retention.drop_call_tables(second_run) == first_run_paths
    assert retention.drop_call_tables(published) == []
    assert [table.name for table in spark.catalog.listTables(published.name)] == [
        LEDGER_TABLE
    ]
    assert {file.parent.parent.name for file in Path(output).rglob("*.parquet")} == {
        LEDGER_TABLE
    }
