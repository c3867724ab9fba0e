"""Jobs that parse result documents and maintain the ledger and the tables derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from trunkline.functions.documents import PARSED_OK
from trunkline.functions.times import timestamp_literal
from trunkline.operators.calls import results, transcripts
from trunkline.operators.calls.discovery import DEFAULT_SETTINGS
from trunkline.plans import AS_OF
from trunkline.schemas import LEDGER_TABLE
from trunkline.session import cached
from trunkline.sources.catalog import Schema
from trunkline.sources.files import read_landed_files
from trunkline.sources.folders import Folder
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import KeyedTable, Table, save_table, make_unique_label
from trunkline.sources.workspace import resolve_output_folder

RESULTS_BUCKET = DEFAULT_SETTINGS.output_bucket


def parse_transcript_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = RESULTS_BUCKET,
    output: str | None = None,
) -> DataFrame:
    """Parse every result document into its transcript and counts, and quarantine invalid documents."""
    folder = resolve_output_folder(spark, output)
    objects = read_table(spark, data_dir, "bucket_objects")
    parsed = save_table(
        results.parse_results(objects, bucket), "parsed_documents", folder
    )
    rejected = parsed.filter(col("parse_status") != PARSED_OK).select(
        "file_key",
        col("parse_status").alias("reason"),
        col("rejected_body").alias("body"),
    )
    save_table(rejected, "quarantined_documents", folder)
    return parsed.drop("rejected_body")


def load_result_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recursively load result files, one document per file, and save the paths of invalid files."""
    folder = resolve_output_folder(spark, output)
    parsed = results.parse_landed_files(
        read_landed_files(spark, Folder(spark, data_dir).uri)
    )
    files = save_table(parsed, "result_files", folder)
    invalid = files.filter(~col("is_valid")).select(
        "path", "landed_date", "content_bytes"
    )
    save_table(invalid, "invalid_files", folder)
    return files.drop("path")


def call_transcripts_build(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "trunkline_calls",
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the schema's call table from the ledger, extracting the speaker segments from each document."""
    calls = transcripts.call_transcripts(
        read_table(spark, data_dir, LEDGER_TABLE), run_time
    )
    return Schema(spark, schema, resolve_output_folder(spark, output)).replace_table(
        "call_transcripts", calls
    )


def build_speaker_utterances(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "trunkline_calls",
    output: str | None = None,
) -> DataFrame:
    """Rebuild the schema's utterance table from the ledger, one row per speaker segment, in call order."""
    target_schema = Schema(spark, schema, resolve_output_folder(spark, output))
    with cached(
        transcripts.call_transcripts(
            read_table(spark, data_dir, LEDGER_TABLE), AS_OF, with_items=False
        )
    ) as calls:
        return target_schema.replace_table(
            "speaker_utterances", transcripts.ordered_utterances(calls)
        )


def call_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calls, speaker labels, mean utterance length, audio minutes and the latest transcription."""
    calls = transcripts.call_transcripts(
        read_table(spark, data_dir, LEDGER_TABLE), AS_OF, with_items=False
    )
    return transcripts.summarise_utterances(transcripts.explode_utterances(calls))


def ledger_append_new_column(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = RESULTS_BUCKET,
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Append the results bucket's documents, with their language as a new column, to a copy of the ledger.

    Existing rows are not rewritten. The append is idempotent for a given ``run_time``.
    """
    ledger = Table(spark, f"{resolve_output_folder(spark, output)}/{LEDGER_TABLE}")
    ledger.start_from(read_table(spark, data_dir, LEDGER_TABLE))
    batch = results.build_language_tagged_rows(
        read_table(spark, data_dir, "bucket_objects"), bucket, run_time
    )
    ledger.append(batch, f"backfill-{run_time:%Y%m%dT%H%M%S}")
    return ledger.read().select(
        "job_name",
        "file_key",
        "transcription_timestamp",
        "ingestion_timestamp",
        "language_code",
    )


def get_current_call_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the call table maintained by ``merge_calls``, with one row per job."""
    schema = transcripts.CALL_TRANSCRIPTS_SCHEMA + ", merge_action string"
    return KeyedTable(spark, f"{folder}/current_call_transcripts", schema, ["job_name"])


def merge_calls(table: KeyedTable, ledger_rows: DataFrame, run_time: datetime) -> None:
    """Upsert ledger rows into the current call table, creating it if needed.

    Only the given rows are parsed and only changed calls are written. An older row never replaces a newer one.
    """
    calls = transcripts.call_transcripts(ledger_rows, run_time)
    if table.loads():
        table.upsert(
            transcripts.detect_upserts(table.read(), calls), make_unique_label("merge")
        )
    else:
        table.replace(
            transcripts.get_latest_transcripts(calls).withColumn(
                "merge_action", lit("unchanged")
            )
        )


def call_transcripts_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested_since: datetime = datetime(2024, 10, 1),
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Upsert ledger rows ingested at or after ``ingested_since`` into the current call table.

    If the table does not exist yet, it is first built from the rows ingested before that time.
    """
    ledger = read_table(spark, data_dir, LEDGER_TABLE)
    is_recent = col("ingestion_timestamp") >= timestamp_literal(ingested_since)
    table = get_current_call_table(spark, resolve_output_folder(spark, output))
    if not table.loads():
        merge_calls(table, ledger.filter(~is_recent), run_time)
    merge_calls(table, ledger.filter(is_recent), run_time)
    return table.read().select(
        "job_name",
        "file_key",
        "transcript_text",
        "transcription_timestamp",
        "ingestion_timestamp",
        array_size("speaker_segments").alias("segment_count"),
        "merge_action",
    )
