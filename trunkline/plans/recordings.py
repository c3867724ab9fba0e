"""Jobs that discover recordings to transcribe and track the speech service's transcription jobs."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from trunkline.operators.calls import discovery, jobs
from trunkline.operators.calls.discovery import (
    DEFAULT_LOCATION,
    DEFAULT_SETTINGS,
    AudioLocation,
    RequestSettings,
)
from trunkline.operators.calls.jobs import MAX_ATTEMPTS, MAX_WAIT
from trunkline.plans import AS_OF
from trunkline.schemas import LEDGER_TABLE
from trunkline.sources.files import list_files_recursive
from trunkline.sources.inputs import read_optional_table, read_table
from trunkline.sources.tables import save_table

log = logging.getLogger(__name__)


def read_object_listing(
    spark: SparkSession, data_dir: str, location: AudioLocation, tree: str | None
) -> DataFrame:
    """List the files under the directory ``tree`` if given, otherwise read the object listing from ``data_dir``."""
    if tree:
        return list_files_recursive(spark, tree, location.bucket, location.prefix)
    return read_table(spark, data_dir, "bucket_objects")


def discover_audio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    tree: str | None = None,
) -> DataFrame:
    """Return all recordings under the prefix, from the object listing or the directory ``tree``."""
    return discovery.filter_audio_files(
        read_object_listing(spark, data_dir, location, tree), location
    )


def find_unprocessed_audio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    tree: str | None = None,
) -> DataFrame:
    """Return the recordings not yet in the ledger, or all recordings if there is no ledger."""
    audio_files = discover_audio_files(spark, data_dir, location=location, tree=tree)
    return discovery.find_unlogged_files(audio_files, _read_ledger(spark, data_dir))


def unsubmitted_audio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    tree: str | None = None,
) -> DataFrame:
    """Return unprocessed recordings that never had an accepted job, to avoid duplicate transcription charges."""
    unprocessed_files = find_unprocessed_audio_files(
        spark, data_dir, location=location, tree=tree
    )
    return jobs.find_never_accepted_files(
        unprocessed_files, read_optional_table(spark, data_dir, "job_events")
    )


def transcription_job_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    settings: RequestSettings = DEFAULT_SETTINGS,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Build a speech-to-text request for each untranscribed recording and flag job name collisions."""
    unprocessed_files = find_unprocessed_audio_files(spark, data_dir, location=location)
    return discovery.build_job_requests(unprocessed_files, location, run_time, settings)


def recording_ledger_reconciliation(
    spark: SparkSession, data_dir: str, *, location: AudioLocation = DEFAULT_LOCATION
) -> DataFrame:
    """Reconcile the object store with the ledger, marking recordings as pending, transcribed, changed or deleted."""
    audio_files = discover_audio_files(spark, data_dir, location=location)
    return discovery.reconcile(audio_files, _read_ledger(spark, data_dir))


def transcription_job_outcomes(
    spark: SparkSession, data_dir: str, *, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Classify each submitted job as completed, failed, timed out or rejected."""
    return jobs.resolve_job_outcomes(
        read_table(spark, data_dir, "job_events"), max_wait
    )


def transcription_retry_list(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_attempts: int = MAX_ATTEMPTS,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Return the recordings whose attempts all failed, and whether each is eligible for a retry."""
    events = read_table(spark, data_dir, "job_events")
    return jobs.find_retry_candidates(
        events, _read_ledger(spark, data_dir), allowed_attempts, max_wait
    )


def transcription_job_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    least_completed_share: float = 0.8,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Report daily job outcomes and wait times, with an alert when the completion rate is below the threshold."""
    outcomes = transcription_job_outcomes(spark, data_dir, max_wait=max_wait)
    return jobs.compute_daily_health(outcomes, least_completed_share)


def transcription_job_cleanup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report which completed jobs still count against the service quota and which deletions succeeded or failed."""
    events = read_table(spark, data_dir, "job_events")
    cleanup_states = save_table(
        jobs.get_cleanup_states(events, _read_ledger(spark, data_dir)),
        "job_cleanup",
        output,
    )
    state_col = col("cleanup_state")
    state_counts = cleanup_states.agg(
        *(
            count_if(state_col == state)
            for state in ("deleted", "delete_failed", "to_delete")
        )
    )
    log.info(
        "%d jobs are deleted, %d could not be, %d are still to delete",
        *state_counts.first(),
    )
    return cleanup_states


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional_table(spark, data_dir, LEDGER_TABLE)
