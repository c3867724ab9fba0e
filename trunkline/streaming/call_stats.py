"""Streaming jobs over transcribed calls: daily statistics, and live transcripts of calls in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, transform

from trunkline.functions import documents, numbers
from trunkline.functions.arrays import length
from trunkline.functions.times import date_literal
from trunkline.operators.calls.results import with_document
from trunkline.operators.ranking import latest_per_key
from trunkline.operators.rows import union_all
from trunkline.schemas import LEDGER_TABLE, SCHEMAS
from trunkline.sources.tables import KeyedTable
from trunkline.sources.workspace import resolve_output_folder
from trunkline.streaming.feeds import backfill, create_table_source
from trunkline.streaming.runner import StreamJob

_CALL_METRICS_SCHEMA = (
    f"call_date date, job_name string, utterances int, seconds {numbers.NUMBER}"
)
_DAILY_METRICS_SCHEMA = (
    "call_date date, calls bigint, utterances bigint, audio_minutes double"
)


def daily_call_stats(ledger_rows: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains ``daily_call_stats``; a reloaded call replaces its earlier metrics.

    The state holds each transcription job's latest metrics and every date it has been counted under. Each batch
    moves its calls to their current date in ``call_figures`` and re-aggregates only the affected dates.
    """
    spark = ledger_rows.sparkSession
    calls_table = KeyedTable(
        spark, f"{folder}/call_figures", _CALL_METRICS_SCHEMA, ["call_date", "job_name"]
    )
    daily_table = KeyedTable(
        spark, f"{folder}/daily_call_stats", _DAILY_METRICS_SCHEMA, ["call_date"]
    )

    def write_batch(changed_calls_df: DataFrame, label: str) -> None:
        changes_df = calls_table.upsert(
            _build_call_metric_changes(changed_calls_df), label
        )
        daily_table.upsert(
            _compute_daily_totals(
                calls_table.read(), changes_df.select("call_date").distinct()
            ),
            label,
        )

    return StreamJob(
        _get_latest_call_metrics(ledger_rows),
        folder,
        daily_table,
        write_batch,
        [calls_table],
        "update",
    )


def build_live_transcripts_job(live_results: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the best result so far for each call segment into ``live_segments``.

    A later revision replaces an earlier one and a final result replaces any partial one, regardless of
    arrival order. Ties are broken by the latest ``emitted_at``, then the highest id. The table resolves
    this on read, so the stream is stateless.
    """
    segment_key = ["call_id", "segment_no"]
    order_by = ["is_final", "revision", "emitted_at", "result_id"]
    spark = live_results.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/live_segments",
        SCHEMAS["live_results"],
        segment_key,
        newest_by=order_by,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(latest_per_key(batch_df, segment_key, order_by), label)

    return StreamJob(live_results, folder, table, write_batch)


def stream_daily_call_stats(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the ledger into a table of daily call statistics, counting a reloaded call only once."""
    folder = resolve_output_folder(spark, output)
    source = create_table_source(spark, data_dir, LEDGER_TABLE, folder)
    return backfill(daily_call_stats(source.stream(), folder), source)


def stream_live_transcription(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream live speech recognition results into a table with the best result so far for each call segment."""
    folder = resolve_output_folder(spark, output)
    source = create_table_source(spark, data_dir, "live_results", folder)
    return backfill(build_live_transcripts_job(source.stream(), folder), source).drop(
        "result_id", "revision", "emitted_at"
    )


def _get_latest_call_metrics(ledger_rows: DataFrame) -> DataFrame:
    segments = col("segments")
    call_date = col("transcription_timestamp").cast("date")
    durations = transform(
        segments, lambda segment: numbers.difference(segment["end"], segment["start"])
    )
    metrics = struct(
        "ingestion_timestamp",
        call_date.alias("day"),
        length(segments).alias("utterances"),
        numbers.array_sum(durations).alias("seconds"),
    )
    return (
        with_document(
            ledger_rows.filter(call_date.isNotNull()),
            "transcript_json",
            documents.SEGMENT_SPANS_FIELD,
        )
        .withColumn("segments", documents.extract_valid_segments(col("document")))
        .select("job_name", metrics.alias("figures"))
        .groupBy("job_name")
        .agg(
            F.max("figures").alias("latest"), collect_set("figures.day").alias("dates")
        )
    )


def _build_call_metric_changes(changed_calls_df: DataFrame) -> DataFrame:
    """Build an upsert of each call's metrics for its current date, and tombstones for its previous dates."""
    return changed_calls_df.withColumn("call_date", explode("dates")).select(
        "call_date",
        "job_name",
        "latest.utterances",
        "latest.seconds",
        (col("call_date") != col("latest.day")).alias(KeyedTable.DELETED),
    )


def _compute_daily_totals(calls: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Aggregate call metrics for the given dates, marking dates with no remaining calls as deleted.

    Distinct dates are few enough to collect, and filtering on them as literals lets the scan skip all other days.
    """
    date_filter = col("call_date").isin(
        [date_literal(row.call_date) for row in dates_df.collect()]
    )
    return (
        union_all([calls.filter(date_filter), dates_df])
        .groupBy("call_date")
        .agg(
            count("job_name").alias("calls"),
            F.sum("utterances").alias("utterances"),
            (numbers.group_sum(col("seconds"))["rounded"] / 60).alias("audio_minutes"),
            (count("job_name") == 0).alias(KeyedTable.DELETED),
        )
    )
