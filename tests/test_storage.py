"""Tests for table storage, the catalog, the shared checkpoint directory and file sources."""

import os
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.support import get_physical_plan, read_output_table, collect_sorted_tuples
from trunkline.plans import recordings, transcripts
from trunkline.session import cached, session_settings
from trunkline.sources.catalog import Schema
from trunkline.sources.files import DOWNLOAD_RATE_LIMITS, download_transcripts
from trunkline.sources.tables import KeyedTable, Table
from trunkline.sources.workspace import (
    leaves_only_its_result,
    materialize,
    generate_folder_path,
    get_shared_folder,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_replace_and_append_do_not_modify_existing_files(spark, output):
    table = Table(spark, output)
    snapshot_df = table.replace(spark.range(2))
    mtimes_before = get_file_mtimes(output)
    table.replace(spark.range(5, 6))
    table.append(spark.range(7, 8).withColumn("extra", lit("new")), "more")

    assert collect_sorted_tuples(table.read()) == [(5, None), (7, "new")]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert mtimes_before.items() <= get_file_mtimes(output).items()


def test_append_is_idempotent_per_label(spark, output):
    table = Table(spark, output)
    table.append(spark.range(1), "batch-1")
    assert (
        collect_sorted_tuples(table.append(spark.range(9), "batch-1"))
        == collect_sorted_tuples(table.read())
        == [(0,)]
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(1))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(SPARK_EXCEPTIONS):
            write(failing_df, "again")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(1, 2), "again")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, output):
    assert Table(spark, output, "id bigint").read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_read_rejects_directory_with_unrecognized_files(spark, output):
    spark.range(1).write.parquet(output)
    with pytest.raises(ValueError, match="does not name a load"):
        Table(spark, output, "id bigint").read()


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        Table(spark, output).append(spark.range(1), "x/../../elsewhere")


def test_follow_processes_loads_incrementally(spark, output):
    source = Table(spark, f"{output}/source")
    target = Table(spark, f"{output}/doubled")
    batch_sizes = []

    def double_ids(df):
        batch_sizes.append(df.count())
        return df.select((col("id") * 2).alias("id"))

    source.append(spark.range(3), "first")
    target.follow(source, double_ids)
    source.append(spark.range(3, 4), "second")
    target.follow(source, double_ids)
    target.follow(source, double_ids)
    assert collect_sorted_tuples(target.read()) == [(0,), (2,), (4,), (6,)]

    source.replace(spark.range(8, 10))
    target.follow(source, double_ids)
    assert collect_sorted_tuples(target.read()) == [(16,), (18,)]
    assert batch_sizes == [3, 1, 2]


def test_upsert_updates_inserts_and_deletes_by_key(spark, output):
    table = KeyedTable(spark, output, "key string, value int", ["key"])
    table.replace(
        spark.sql(
            "VALUES ('kept', 1), ('changed', 1), ('gone', 1), (NULL, 1) AS t(key, value)"
        )
    )
    table.upsert(
        spark.sql("VALUES ('changed', 2), ('new', 2), (NULL, 2) AS t(key, value)"),
        "one",
    )
    table.upsert(
        spark.sql(
            "VALUES ('changed', 0, false), ('gone', 0, true) AS t(key, value, is_deleted)"
        ),
        "two",
    )
    expected = [(None, 2), ("changed", 0), ("kept", 1), ("new", 2)]
    assert collect_sorted_tuples(table.read()) == expected

    table.compact()
    table.upsert(spark.sql("VALUES ('replayed', 9) AS t(key, value)"), "one")
    assert collect_sorted_tuples(table.read()) == expected
    assert "Exchange" not in get_physical_plan(table.read())


def test_keyed_table_compacts_automatically(spark, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_OPEN_LOADS", 3)
    table = KeyedTable(spark, output, "id bigint, value int", ["id"])
    for value in range(5):
        table.upsert(
            spark.range(value, value + 2).withColumn("value", lit(value)),
            f"batch-{value}",
        )
        assert len(table.loads()) <= 3
    assert collect_sorted_tuples(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_upsert_ignores_stale_versions(spark, output):
    table = KeyedTable(
        spark, output, "key string, version int", ["key"], newest_by=["version"]
    )
    table.replace(spark.sql("VALUES ('a', 5), ('b', 5) AS t(key, version)"))
    table.upsert(spark.sql("VALUES ('a', 4), ('b', 6) AS t(key, version)"), "late")
    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 6)]


def test_catalog_table_includes_all_committed_loads(spark, tmp_path):
    schema = Schema(spark, "with_loads", str(tmp_path / "it's a folder"))
    schema.table("log").append(spark.range(1), "one")
    schema.table("log").append(spark.range(1, 2).withColumn("extra", lit("new")), "two")
    schema.register_loads("log")
    assert collect_sorted_tuples(
        spark.sql("SELECT id, extra, load_no FROM with_loads.log")
    ) == [
        (0, None, 1),
        (1, "new", 2),
    ]


def test_schema_accepts_catalog_qualified_name(spark, output):
    schema = Schema(spark, "spark_catalog.three_parts", output)
    for label in ("one", "two"):
        schema.table("log").append(spark.range(1), label)
        schema.register_loads("log")
    assert [table.name for table in spark.catalog.listTables("three_parts")] == ["log"]
    assert collect_sorted_tuples(spark.table("three_parts.log")) == [(0, 1), (0, 2)]


def test_drop_preserves_data_files(spark):
    schema = Schema(spark, "in_the_warehouse")
    df = schema.replace_table("numbers", spark.range(3))
    schema.drop(tables=["numbers", "never_made"])
    assert not spark.catalog.tableExists("in_the_warehouse.numbers")
    assert df.count() == 3


def test_drop_rejects_managed_tables(spark, output):
    schema = Schema(spark, "shared_with_others", output)
    spark.range(3).write.saveAsTable("shared_with_others.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        schema.drop(tables=["theirs"])
    assert schema.read("theirs").count() == 3


def test_generated_paths_are_unique_and_under_checkpoint_dir(spark):
    assert generate_folder_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    assert generate_folder_path(spark) != generate_folder_path(spark)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "3"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_small_cached_dataframe_is_written_as_one_file_and_unpersisted(spark, output):
    with cached(
        spark.range(1000).groupBy(col("id") % 100).count().toDF("key", "rows")
    ) as counts_df:
        assert len(Table(spark, output).replace(counts_df).inputFiles()) == 1
    assert not counts_df.storageLevel.useMemory


def test_directory_listing_includes_empty_hidden_and_nested_recordings(spark, tmp_path):
    audio_files = {
        "a.mp3": 3,
        ".ogg": 1,
        "_x/empty.wav": 0,
        "a/b/c/d/q&a 1%20é.m4a": 2,
        "dir.mp3/a.mp3": 1,
    }
    excluded_keys = [
        "call-recordings/a.MP3",
        "call-recordings/notes.txt",
        "call-recordings.mp3",
        "voicemail/a.mp3",
    ]
    modified_at = datetime(2024, 3, 10, 2, 30)
    sizes = {f"call-recordings/{name}": size for name, size in audio_files.items()}
    for key, size in (sizes | dict.fromkeys(excluded_keys, 1)).items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * size)
        os.utime(tmp_path / key, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    files_df = recordings.find_unprocessed_audio_files(
        spark, str(tmp_path / "no tables"), tree=str(tmp_path)
    )
    assert collect_sorted_tuples(files_df) == sorted(
        (key, Path(key).name, size, modified_at) for key, size in sizes.items()
    )


def test_listing_empty_directory_returns_empty_dataframe(spark, tmp_path):
    files_df = recordings.discover_audio_files(spark, "", tree=str(tmp_path))
    assert (files_df.columns, files_df.count()) == (
        ["file_key", "file_name", "size_bytes", "last_modified"],
        0,
    )


def test_reads_whole_result_files_and_records_malformed_ones(spark, tmp_path, output):
    # Synthetic test data; the malformed content is intentional.
    valid_json = '{\r\n "jobName": "j",\n "results": {"transcripts": [{"transcript": "Grüß 請求"}]}\n}\n'
    files = {
        "2024-10-01/a.json": valid_json,
        "2024-10-01/same.json": valid_json,
        "day=2024-10-02/cut.json": valid_json[:30],
        "2024-10-03/b.json": "{}",
    }
    for name, text in files.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_bytes(text.encode())

    result_df = transcripts.load_result_files(
        spark, str(tmp_path / "tree"), output=output
    )
    valid_row = (date(2024, 10, 1), len(valid_json.encode()), True, "j", "Grüß 請求")
    assert collect_sorted_tuples(result_df) == [
        valid_row,
        valid_row,
        (date(2024, 10, 2), 30, False, None, None),
        (date(2024, 10, 3), 2, True, None, None),
    ]
    invalid_paths = collect_sorted_tuples(
        read_output_table(result_df, output, "invalid_files"), "path"
    )
    assert [Path(path).name for (path,) in invalid_paths] == ["cut.json"]


def test_download_deduplicates_uris_and_continues_after_failures(spark, tmp_path):
    (tmp_path / "q&a 1%20é#.json").write_text("Grüß", encoding="utf-8")
    # Intentionally invalid UTF-8.
    (tmp_path / "binary.json").write_bytes(b"\xff")
    bodies_by_uri = {
        f"file://{tmp_path}/binary.json": None,
        f"file://{tmp_path}/missing.json": None,
        f"file://{tmp_path}/q&a 1%20é#.json": "Grüß",
        "no address": None,
    }
    jobs_df = spark.createDataFrame(
        [(uri,) for uri in [*bodies_by_uri, *bodies_by_uri, "", None]],
        "transcript_uri string",
    )
    downloads = collect_sorted_tuples(download_transcripts(jobs_df))
    assert [(uri, body) for uri, body, _ in downloads] == list(bodies_by_uri.items())
    assert all((body is None) == (error is not None) for _, body, error in downloads)


def test_download_retries_only_transient_errors(spark):
    attempts = Counter()

    def read_document(uri):
        attempts[uri] += 1
        if uri == "denied":
            raise PermissionError(f"try {attempts[uri]}")
        if uri == "down" or attempts[uri] < 3:
            raise TimeoutError(f"try {attempts[uri]}")
        return "text"

    jobs_df = spark.createDataFrame(
        [("denied",), ("down",), ("slow",)], "transcript_uri string"
    )
    assert collect_sorted_tuples(
        download_transcripts(
            jobs_df,
            read_document,
            replace(DOWNLOAD_RATE_LIMITS, first_backoff=timedelta(0)),
        )
    ) == [
        ("denied", None, "PermissionError: try 1"),
        ("down", None, "TimeoutError: try 4"),
        ("slow", "text", None),
    ]


def test_hidden_empty_and_binary_files_each_produce_one_row(spark, tmp_path, output):
    partition_dir = tmp_path / "100% a tree" / "2024-10-01"
    partition_dir.mkdir(parents=True)
    # The last file is intentionally invalid UTF-8.
    for name, content in {
        "_b.json": b"{}",
        ".c.json": b"{}",
        "empty.json": b"",
        "binary.gz": b"\xff",
    }.items():
        (partition_dir / name).write_bytes(content)

    result_df = transcripts.load_result_files(
        spark, str(partition_dir.parent), output=output
    )
    assert collect_sorted_tuples(result_df, "content_bytes", "is_valid") == [
        (0, False),
        (1, False),
        (2, True),
        (2, True),
    ]
    invalid_paths = collect_sorted_tuples(
        read_output_table(result_df, output, "invalid_files"), "path"
    )
    assert [Path(path).name for (path,) in invalid_paths] == ["binary.gz", "empty.json"]


def test_materialized_dataframe_reads_only_from_checkpoint_dir(spark):
    df = materialize(spark.range(10).groupBy((col("id") % 2).alias("odd")).count())
    assert collect_sorted_tuples(df) == [(0, 5), (1, 5)]
    assert "Exchange" not in get_physical_plan(df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_step_deletes_intermediate_tables_but_preserves_input_and_result(spark):
    intermediate_dfs = []

    @leaves_only_its_result
    def add_two(df):
        intermediate_dfs.append(materialize(df.selectExpr("id + 1 AS id")))
        return intermediate_dfs[-1].selectExpr("id + 1 AS id")

    input_df = materialize(spark.range(1))
    result_df = leaves_only_its_result(lambda: add_two(add_two(input_df)))()
    assert (collect_sorted_tuples(input_df), collect_sorted_tuples(result_df)) == (
        [(0,)],
        [(4,)],
    )
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )
