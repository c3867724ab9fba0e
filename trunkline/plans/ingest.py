"""Ingest the transcription results of pending recordings into the ledger and its derived tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trunkline.functions.times import timestamp_literal
from trunkline.operators.calls import discovery, jobs, results, transcripts
from trunkline.operators.calls.discovery import DEFAULT_LOCATION, AudioLocation
from trunkline.operators.lookup import lookup_join
from trunkline.plans import AS_OF
from trunkline.schemas import LEDGER_TABLE, SCHEMAS
from trunkline.session import cached, run_concurrently
from trunkline.sources.catalog import Schema
from trunkline.sources.files import download_transcripts
from trunkline.sources.inputs import read_optional_table, read_tables
from trunkline.sources.tables import Table, make_unique_label
from trunkline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

APPENDED_COLUMNS = (
    "job_name",
    "file_key",
    "file_name",
    "transcript_text",
    "transcription_timestamp",
)

# Schemas of the pipeline's tables. The ledger has no fixed schema because a load may add columns.
_TABLE_SCHEMAS = {
    LEDGER_TABLE: None,
    "rejected_documents": f"{results.REJECTED_SCHEMA}, rejected_at timestamp_ntz",
    "call_transcripts": transcripts.CALL_TRANSCRIPTS_SCHEMA,
    "speaker_utterances": transcripts.SPEAKER_UTTERANCES_SCHEMA,
}


@dataclass(frozen=True)
class IngestPipeline:
    """Pipeline that ingests transcripts into one schema.

    All state lives in the schema's tables, and each write is atomic. A run interrupted at any point
    can be completed by rerunning it, without data loss or duplicates.

    Result documents are read from the listing's ``body`` column, or downloaded with ``read_document`` if set.
    """

    schema: Schema
    location: AudioLocation = DEFAULT_LOCATION
    max_wait: timedelta = jobs.MAX_WAIT
    read_document: Callable[[str], str] | None = None

    def adopt(self, ledger: DataFrame) -> None:
        """Initialise the schema's ledger as a copy of an existing one. No-op if already initialised."""
        self._table(LEDGER_TABLE).start_from(ledger)

    def ledger(self) -> DataFrame:
        """Read the ledger, which is empty before the first run."""
        return self.schema.table(LEDGER_TABLE, SCHEMAS[LEDGER_TABLE]).read()

    def pending_files(self, objects: DataFrame) -> DataFrame:
        """Return the recordings in the object listing that are not yet in the ledger."""
        return discovery.find_unlogged_files(
            discovery.filter_audio_files(objects, self.location), self.ledger()
        )

    def run(
        self,
        objects: DataFrame,
        events: DataFrame,
        run_time: datetime,
        submitted_before: datetime | None = None,
        rebuild: bool = False,
    ) -> DataFrame:
        """Append the transcripts of pending recordings to the ledger and return the appended rows.

        ``call_transcripts`` and ``speaker_utterances`` are then updated incrementally, or fully refreshed
        from the ledger if ``rebuild`` is set. Recordings without a usable result stay pending.
        """
        with (
            # Two joins and their hot key detection share one scan of the event log, which is mostly non-terminal polls.
            cached(
                events.filter(jobs.is_submit() | jobs.is_verdict()), eager=False
            ) as relevant_events,
            cached(
                self._pending_submits(objects, relevant_events, submitted_before)
            ) as submissions,
            cached(self._completed(submissions, relevant_events)) as completed,
            cached(self._fetch(completed, objects), eager=False) as fetched_df,
        ):
            self._set_aside(results.build_rejected_rows(fetched_df), run_time)
            appended_df = self._table(LEDGER_TABLE).append(
                results.build_ledger_rows(fetched_df, run_time),
                make_unique_label("run"),
            )
        self._refresh_call_tables(run_time, rebuild)
        run_concurrently(self.schema.spark, self.schema.register_loads, _TABLE_SCHEMAS)
        return appended_df

    def statistics(self) -> DataFrame:
        """Compute call statistics from the stored utterances."""
        return transcripts.summarise_utterances(
            self._table("speaker_utterances").read()
        )

    def _table(self, name: str) -> Table:
        return self.schema.table(name, _TABLE_SCHEMAS[name])

    def _pending_submits(
        self, objects: DataFrame, events: DataFrame, submitted_before: datetime | None
    ) -> DataFrame:
        """Return the first submission of each job for a pending recording. Only these jobs need an outcome."""
        submissions = jobs.get_first_submits(events).withColumn(
            "file_key", col("submit.file_key")
        )
        if submitted_before:
            submissions = submissions.filter(
                col("submit.event_time") < timestamp_literal(submitted_before)
            )
        pending_keys = self.pending_files(objects).select("file_key")
        submit_events = events.filter(jobs.is_submit())
        return lookup_join(
            submissions,
            pending_keys,
            "file_key",
            "left_semi",
            spread_by="job_name",
            skewed_like=submit_events,
        )

    def _completed(self, submissions: DataFrame, events: DataFrame) -> DataFrame:
        return jobs.settle_submits(submissions, events, self.max_wait).filter(
            col("outcome") == jobs.COMPLETED
        )

    def _fetch(self, completed: DataFrame, objects: DataFrame) -> DataFrame:
        if self.read_document:
            return results.fetch_transcripts(
                completed, download_transcripts(completed, self.read_document)
            )
        return results.fetch_transcripts(
            completed, results.get_transcript_bodies(objects, completed)
        )

    def _set_aside(self, rejections: DataFrame, run_time: datetime) -> None:
        table = self._table("rejected_documents")
        new_rejections = rejections.join(
            table.read(), ["job_name", "reason"], "left_anti"
        )
        table.append(
            new_rejections.withColumn("rejected_at", timestamp_literal(run_time)),
            make_unique_label("run"),
        )

    def _refresh_call_tables(self, run_time: datetime, rebuild: bool) -> None:
        ledger = self.schema.table(LEDGER_TABLE, SCHEMAS[LEDGER_TABLE])
        calls = self._table("call_transcripts")
        calls.follow(
            ledger, lambda df: transcripts.call_transcripts(df, run_time), rebuild
        )
        self._table("speaker_utterances").follow(
            calls, transcripts.ordered_utterances, rebuild
        )


def transcription_ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    schema: str = "trunkline_transcriptions",
    run_time: datetime = AS_OF,
    rebuild: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Run one incremental ingest on a copy of the input ledger and return the appended transcripts."""
    pipeline = IngestPipeline(
        Schema(spark, schema, resolve_output_folder(spark, output)), location
    )
    pipeline.adopt(read_optional_table(spark, data_dir, LEDGER_TABLE))
    objects, events = read_tables(spark, data_dir, "bucket_objects", "job_events")
    appended_df = pipeline.run(objects, events, run_time, rebuild=rebuild)
    log.info(
        "call statistics of %s: %s", schema, pipeline.statistics().first().asDict()
    )
    return appended_df.select(*APPENDED_COLUMNS)


def transcription_first_run(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    schema: str = "trunkline_first_run",
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run the initial load of every table, without an existing ledger, and return the call statistics."""
    pipeline = IngestPipeline(
        Schema(spark, schema, resolve_output_folder(spark, output)), location
    )
    pipeline.run(
        *read_tables(spark, data_dir, "bucket_objects", "job_events"), run_time
    )
    return pipeline.statistics()
