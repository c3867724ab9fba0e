"""Streaming transcription ingestion: queue recordings, track job outcomes and land transcripts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from trunkline.functions.documents import PARSED_OK
from trunkline.functions.recordings import is_audio, media_format
from trunkline.functions.times import interval, minute_number
from trunkline.operators.calls import discovery, jobs, results
from trunkline.operators.calls.discovery import DEFAULT_LOCATION, AudioLocation
from trunkline.operators.calls.jobs import MAX_WAIT
from trunkline.operators.lookup import prefilter_by_keys
from trunkline.operators.rows import union_all
from trunkline.schemas import LEDGER_TABLE
from trunkline.session import cached
from trunkline.sources.inputs import read_optional_table
from trunkline.sources.tables import KeyedTable, Table
from trunkline.sources.workspace import resolve_output_folder
from trunkline.streaming.feeds import backfill, create_table_source
from trunkline.streaming.repeats import pre_deduplicate
from trunkline.streaming.runner import StreamJob

_OUTCOMES_SCHEMA = """
    job_name string, file_key string, submit_time timestamp_ntz, outcome string, decided_at timestamp_ntz,
    transcript_uri string"""
_LANDED_TRANSCRIPTS_SCHEMA = """
    job_name string, transcript_uri string, transcript_text string, document_time timestamp_ntz,
    transcript_json string"""
_COMPLETION_KEY = ["job_name", "transcript_uri"]


def audio_queue(
    objects_df: DataFrame,
    ledger_df: DataFrame,
    folder: str,
    location: AudioLocation = DEFAULT_LOCATION,
) -> StreamJob:
    """Build a job that appends each recording not in the ledger to ``audio_queue`` exactly once.

    The ledger scan is pruned to the batch's key range, then filtered to the batch's keys before any shuffle.
    """
    file_key = col("file_key")
    audio_files_df = discovery.filter_audio_files(objects_df, location).dropDuplicates(
        ["file_key"]
    )
    recordings_df = audio_files_df.withColumn("media_format", media_format(file_key))
    queue_table = Table(
        objects_df.sparkSession, f"{folder}/audio_queue", recordings_df.schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            pruned_ledger_df = ledger_df.select(file_key).filter(
                file_key.between(
                    *batch_df.agg(F.min(file_key), F.max(file_key)).first()
                )
            )
            queue_table.append(
                discovery.find_unlogged_files(
                    batch_df, prefilter_by_keys(pruned_ledger_df, batch_df, "file_key")
                ),
                label,
            )

    return StreamJob(recordings_df, folder, queue_table, write_batch)


def job_outcomes(
    events_df: DataFrame, folder: str, max_wait: timedelta = MAX_WAIT
) -> StreamJob:
    """Build a job that upserts into ``job_outcomes`` from status events that may arrive out of order.

    The state holds each transcription job's earliest submission and earliest terminal event, which determine
    nearly every outcome. The next terminal event is looked up in a log only when the earliest one precedes
    the submission, so a job's events are never collected into a list. A job is reported as timed out until
    its terminal event arrives.
    """
    spark = events_df.sparkSession
    # Aggregate each terminal event twice: per job (null ``verdict_id``) and per event, for the log.
    grouping_ids = when(jobs.is_verdict(), array(lit(None), "event_id")).otherwise(
        array(lit(None))
    )
    earliest_events_df = (
        events_df.filter(jobs.is_submit() | jobs.is_verdict())
        .withColumn("verdict_id", explode(grouping_ids))
        .groupBy("job_name", "verdict_id")
        .agg(
            F.min(jobs.submit_struct()).alias("submit"),
            F.min(jobs.verdict_struct()).alias("verdict"),
        )
        .withColumn("minute", minute_number(col("verdict.event_time")))
    )
    log_table = Table(spark, f"{folder}/job_log", earliest_events_df.schema)
    outcomes_table = KeyedTable(
        spark, f"{folder}/job_outcomes", _OUTCOMES_SCHEMA, ["job_name"]
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        updated_jobs_df = log_table.append(batch_df, label).filter(
            col("submit").isNotNull()
        )
        jobs_df = _replace_premature_outcomes(
            updated_jobs_df.select("job_name", "submit", "verdict"), log_table, max_wait
        )
        outcomes_table.upsert(
            jobs.derive_outcomes(jobs_df, max_wait).drop(
                "completion_time", "failure_reason"
            ),
            label,
        )

    return StreamJob(
        earliest_events_df, folder, outcomes_table, write_batch, [log_table], "update"
    )


def build_transcript_landing_job(
    events_df: DataFrame, objects_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that joins completion events to their documents and appends to ``landed_transcripts``.

    Either side may arrive first. Invalid documents go to ``quarantined_documents``. Documents are buffered in
    the state of a stream-stream join, which emits one whenever its URI is requested. Completions bypass that
    join and are buffered in ``waiting_completions``, so any number of jobs can reference the same URI.
    Recordings never enter the state.
    """
    spark = events_df.sparkSession
    landed_table = Table(
        spark, f"{folder}/landed_transcripts", _LANDED_TRANSCRIPTS_SCHEMA
    )
    quarantine_table = Table(
        spark, f"{folder}/quarantined_documents", results.REJECTED_SCHEMA
    )
    waiting_table = KeyedTable(
        spark,
        f"{folder}/waiting_completions",
        "job_name string, transcript_uri string",
        _COMPLETION_KEY,
    )

    is_completed = (
        jobs.is_verdict()
        & (col("status") == jobs.COMPLETED)
        & (col("transcript_uri") != "")
    )
    # The join and the deduplication reuse the same shuffle, so the status log is scanned only once.
    completions_df = pre_deduplicate(
        events_df.filter(is_completed).select(_COMPLETION_KEY)
    ).repartition(*_COMPLETION_KEY)
    document_objects_df = results.with_uri(
        objects_df.filter(col("body").isNotNull() | ~is_audio(col("file_key")))
    )
    documents_df = document_objects_df.select(
        "transcript_uri", col("last_modified").alias("document_time"), "body"
    )
    requested_documents_df = pre_deduplicate(
        completions_df.select("transcript_uri")
    ).join(documents_df, "transcript_uri")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with (
            cached(batch_df),
            cached(
                _get_pending_completions(batch_df, waiting_table.read(without=label)),
                eager=False,
            ) as pending_df,
            cached(_join_documents(pending_df, batch_df), eager=False) as joined_df,
        ):
            has_document = col("parse_status") != results.MISSING
            changes_df = joined_df.filter(has_document != col("is_new")).select(
                *_COMPLETION_KEY, has_document.alias(KeyedTable.DELETED)
            )
            waiting_table.upsert(changes_df, label)
            quarantine_table.append(
                results.build_rejected_rows(joined_df.filter(has_document)), label
            )
            valid_df = joined_df.filter(col("parse_status") == PARSED_OK).drop(
                "is_new", "parse_status"
            )
            landed_table.append(
                valid_df.withColumnRenamed("body", "transcript_json"), label
            )

    combined_df = union_all([completions_df.distinct(), requested_documents_df])
    return StreamJob(
        combined_df,
        folder,
        landed_table,
        write_batch,
        [waiting_table, quarantine_table],
    )


def stream_audio_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    output: str | None = None,
) -> DataFrame:
    """Stream the object store listing into a queue of recordings awaiting transcription."""
    folder = resolve_output_folder(spark, output)
    objects_source = create_table_source(
        spark, data_dir, "bucket_objects", folder, without=["body"]
    )
    ledger_df = read_optional_table(spark, data_dir, LEDGER_TABLE)
    return backfill(
        audio_queue(objects_source.stream(), ledger_df, folder, location),
        objects_source,
    )


def stream_job_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_wait: timedelta = MAX_WAIT,
    output: str | None = None,
) -> DataFrame:
    """Stream the status log into a live table of job outcomes, in place of a polling loop."""
    folder = resolve_output_folder(spark, output)
    events_source = create_table_source(spark, data_dir, "job_events", folder)
    return backfill(
        job_outcomes(events_source.stream(), folder, max_wait), events_source
    )


def stream_transcript_landing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the status log and the object store, and land each completed job's transcript exactly once."""
    folder = resolve_output_folder(spark, output)
    events_source = create_table_source(spark, data_dir, "job_events", folder)
    objects_source = create_table_source(spark, data_dir, "bucket_objects", folder)
    landed_df = backfill(
        build_transcript_landing_job(
            events_source.stream(), objects_source.stream(), folder
        ),
        events_source,
        objects_source,
    )
    return landed_df.drop("transcript_json")


def _replace_premature_outcomes(
    jobs_df: DataFrame, log_table: Table, max_wait: timedelta
) -> DataFrame:
    """Replace each terminal event that precedes its job's submission with the next one in the log, if any."""
    submit_time = col("submit.event_time")
    is_premature = (col("verdict.event_time") < submit_time).eqNullSafe(True)
    premature_df = jobs_df.filter(is_premature).drop("verdict")
    start_minute, end_minute = premature_df.agg(
        minute_number(F.min(submit_time)),
        minute_number(F.max(submit_time) + interval(max_wait)),
    ).first()
    if start_minute is None:
        return jobs_df
    terminal_events_df = (
        log_table.read()
        .filter(col("minute").between(start_minute, end_minute))
        .select("job_name", "verdict")
    )
    return jobs_df.filter(~is_premature).unionByName(
        jobs.with_next_verdict(premature_df, terminal_events_df)
    )


def _get_pending_completions(batch_df: DataFrame, waiting_df: DataFrame) -> DataFrame:
    """Union the batch's completions with previously buffered ones, distinguished by ``is_new``."""
    new_df = batch_df.filter(col("job_name").isNotNull()).select(
        *_COMPLETION_KEY, lit(True).alias("is_new")
    )
    return new_df.unionByName(waiting_df.withColumn("is_new", lit(False)))


def _join_documents(completions_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Left join completions to the documents in the current batch."""
    documents_df = (
        batch_df.filter(col("job_name").isNull())
        .drop("job_name")
        .dropDuplicates(["transcript_uri"])
    )
    return results.fetch_transcripts(completions_df, documents_df)
