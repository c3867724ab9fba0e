"""Transcript retention: replace, vacuum and drop the call tables, and purge data for deleted recordings.

The library only deletes folders it created in the same run, that is, through the same ``Schema`` instance.
Old versions written by earlier runs are still removed from the tables, but their folders remain in storage.
Those paths are logged and returned so that the storage owner can delete them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from trunkline.functions.times import timestamp_literal
from trunkline.operators.calls import discovery, transcripts
from trunkline.operators.calls.discovery import DEFAULT_LOCATION
from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import union_all
from trunkline.plans import AS_OF
from trunkline.schemas import LEDGER_TABLE
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import make_unique_label
from trunkline.sources.workspace import resolve_output_folder

CALL_TABLES = ("call_transcripts", "speaker_utterances")
_ERASED_JOBS_SCHEMA = "job_name string, erased_at timestamp_ntz"
_TABLE_STATS_SCHEMA = "stage string, table_name string, in_catalog boolean, row_count bigint, stored_rows bigint"


def publish_call_tables(
    schema: Schema, ledger: DataFrame, run_time: datetime = AS_OF
) -> None:
    """Create or replace the schema's call and utterance tables from ledger rows."""
    calls = schema.replace_table(
        "call_transcripts", transcripts.call_transcripts(ledger, run_time)
    )
    schema.replace_table("speaker_utterances", transcripts.ordered_utterances(calls))


def vacuum_call_tables(schema: Schema) -> list[str]:
    """Expire the superseded versions of both tables. Returns other runs' folders, which are not deleted."""
    return [path for name in CALL_TABLES for path in schema.table(name).expire()]


def drop_call_tables(schema: Schema) -> list[str]:
    """Drop both tables if they exist and expire all their versions. Returns other runs' leftover folders."""
    schema.drop(tables=CALL_TABLES)
    return [
        path
        for name in CALL_TABLES
        for path in schema.table(name).expire(current_too=True)
    ]


def purge(
    schema: Schema, objects: DataFrame, bucket: str, run_time: datetime = AS_OF
) -> list[str]:
    """Delete jobs with no recordings left in the bucket from the ledger and both call tables.

    Job names are written to ``erased_jobs`` first, so the next purge can complete an interrupted one.
    Tables with no matching jobs are not rewritten. Returns leftover folders from other runs, which may still
    contain purged text and must be deleted by their owner.
    """
    erasure_log = schema.table("erased_jobs", _ERASED_JOBS_SCHEMA)
    orphaned_jobs = discovery.find_orphaned_jobs(
        schema.table(LEDGER_TABLE).read(), objects, bucket
    )
    unlogged_jobs = orphaned_jobs.join(erasure_log.read(), "job_name", "left_anti")
    if not unlogged_jobs.isEmpty():
        erasure_log.append(
            unlogged_jobs.withColumn("erased_at", timestamp_literal(run_time)),
            make_unique_label("purge"),
        )

    erased_jobs = erasure_log.read().select("job_name")
    leftover_paths = []
    for table in map(schema.table, (LEDGER_TABLE, *CALL_TABLES)):
        df = table.read()
        if (
            not df.select("job_name")
            .distinct()
            .join(erased_jobs, "job_name", "left_semi")
            .isEmpty()
        ):
            table.replace(
                lookup_join(
                    df, erased_jobs, "job_name", "left_anti", spread_by="job_name"
                ),
                "purged",
            )
        leftover_paths += table.expire()
    return leftover_paths


def run_transcript_tables_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "trunkline_lifecycle",
    first_ingested_before: datetime = datetime(2024, 10, 1),
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish, replace and drop the call tables, reporting the catalog and storage state after each stage."""
    target_schema = Schema(spark, schema, resolve_output_folder(spark, output))
    ledger = read_table(spark, data_dir, LEDGER_TABLE)
    initial_batch = ledger.filter(
        col("ingestion_timestamp") < timestamp_literal(first_ingested_before)
    )

    table_stats = []
    for stage, df in (("published", initial_batch), ("replaced", ledger)):
        publish_call_tables(target_schema, df, run_time)
        vacuum_call_tables(target_schema)
        table_stats += [
            (stage, *_get_table_stats(target_schema, name)) for name in CALL_TABLES
        ]
    drop_call_tables(target_schema)
    table_stats += [
        ("dropped", *_get_table_stats(target_schema, name)) for name in CALL_TABLES
    ]
    return spark.createDataFrame(table_stats, _TABLE_STATS_SCHEMA)


def purge_deleted_recordings(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_LOCATION.bucket,
    schema: str = "trunkline_purged",
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Purge deleted recordings from a copy of the ledger and its derived tables; count remaining rows per job."""
    target_schema = Schema(spark, schema, resolve_output_folder(spark, output))
    ledger, calls, utterances = map(target_schema.table, (LEDGER_TABLE, *CALL_TABLES))
    ledger.start_from(read_table(spark, data_dir, LEDGER_TABLE))
    calls.start_from(transcripts.call_transcripts(ledger.read(), run_time))
    utterances.start_from(transcripts.ordered_utterances(calls.read()))
    purge(
        target_schema, read_table(spark, data_dir, "bucket_objects"), bucket, run_time
    )

    tables_to_count = {
        "ledger_rows": ledger,
        "call_rows": calls,
        "utterance_rows": utterances,
    }
    tables = tables_to_count | {
        "erased": target_schema.table("erased_jobs", _ERASED_JOBS_SCHEMA)
    }
    combined_df = union_all(
        table.read().select("job_name", lit(True).alias(name))
        for name, table in tables.items()
    )
    return combined_df.groupBy("job_name").agg(
        (count("erased") > 0).alias("erased"),
        *(count(name).alias(name) for name in tables_to_count),
    )


def _get_table_stats(schema: Schema, name: str) -> tuple[str, bool, int | None, int]:
    in_catalog = schema.spark.catalog.tableExists(schema.qualified(name))
    paths = schema.table(name).stored_paths()
    stored_row_count = (
        schema.spark.read.schema("job_name string").parquet(*paths).count()
        if paths
        else 0
    )
    return (
        name,
        in_catalog,
        schema.read(name).count() if in_catalog else None,
        stored_row_count,
    )
