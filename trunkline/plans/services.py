"""Jobs that call external services: the speech service and the serving platform's admin API.

Each job takes a client factory, which runs on the executors so that credentials stay there. Every
response is logged to a table under ``output``, one batch at a time.
"""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trunkline.functions.gateway import DEFAULT_POLICY, ModelApprovalPolicy
from trunkline.operators.calls import discovery, jobs
from trunkline.operators.calls.discovery import (
    DEFAULT_LOCATION,
    AudioLocation,
    ServiceSettings,
)
from trunkline.operators.calls.service import (
    SpeechRateLimits,
    SpeechService,
    delete_jobs,
    transcribe,
)
from trunkline.operators.endpoints.admin import (
    ADMIN_RESPONSE_SCHEMA,
    EndpointAdmin,
    enforce_policy,
)
from trunkline.operators.remote import RateLimits
from trunkline.operators.rows import union_all
from trunkline.plans import AS_OF
from trunkline.plans.ingest import APPENDED_COLUMNS, IngestPipeline
from trunkline.plans.recordings import read_object_listing, transcription_job_requests
from trunkline.schemas import LEDGER_TABLE, SCHEMAS
from trunkline.sources.catalog import Schema
from trunkline.sources.files import read_uri
from trunkline.sources.inputs import read_optional_table, read_table
from trunkline.sources.tables import KeyedTable, Table, make_unique_label
from trunkline.sources.workspace import resolve_output_folder, split_into_batches

SERVICE_SETTINGS = ServiceSettings()
RESUBMIT_OUTCOMES = (jobs.REFUSED, jobs.FAILED)
SPEECH_RATE_LIMITS = SpeechRateLimits()
ADMIN_RATE_LIMITS = RateLimits(requests_per_second=10.0)


def submit_requests(
    requests: DataFrame,
    event_log: Table,
    service: Callable[[], SpeechService],
    pacing: SpeechRateLimits,
    resubmit_after: Collection[str] = RESUBMIT_OUTCOMES,
) -> None:
    """Submit requests from ``build_job_requests`` to the service and append the responses to ``event_log``.

    A file is resubmitted only if all its logged jobs, regardless of run time, have an outcome in
    ``resubmit_after``. This lets an interrupted run resume and, by default, avoids duplicate charges.
    """
    outcomes = jobs.resolve_job_outcomes(event_log.read(), pacing.max_wait)
    eligible = discovery.find_unlogged_files(
        requests, outcomes.filter(~col("outcome").isin(*resubmit_after))
    )
    unsubmitted = discovery.with_distinct_job_names(eligible).join(
        outcomes, "job_name", "left_anti"
    )
    for batch in split_into_batches(unsubmitted, "job_name", pacing.wave_size):
        event_log.append(
            transcribe(batch, service, pacing), make_unique_label("submit")
        )


def get_event_log_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of speech service responses, shared by all jobs with the same output folder."""
    return Table(spark, f"{folder}/job_events", SCHEMAS["job_events"])


def transcribe_recordings(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Callable[[], SpeechService],
    pacing: SpeechRateLimits = SPEECH_RATE_LIMITS,
    location: AudioLocation = DEFAULT_LOCATION,
    settings: ServiceSettings = SERVICE_SETTINGS,
    resubmit_after: tuple[str, ...] = RESUBMIT_OUTCOMES,
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Submit every untranscribed recording to the speech service, poll it, and return each job's outcome."""
    event_log = get_event_log_table(spark, resolve_output_folder(spark, output))
    requests = transcription_job_requests(
        spark, data_dir, location=location, settings=settings, run_time=run_time
    )
    submit_requests(requests, event_log, service, pacing, resubmit_after)
    return jobs.resolve_job_outcomes(event_log.read(), pacing.max_wait)


def transcribe_and_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Callable[[], SpeechService],
    read_document: Callable[[str], str] = read_uri,
    pacing: SpeechRateLimits = SPEECH_RATE_LIMITS,
    location: AudioLocation = DEFAULT_LOCATION,
    tree: str | None = None,
    settings: ServiceSettings = SERVICE_SETTINGS,
    resubmit_after: tuple[str, ...] = RESUBMIT_OUTCOMES,
    allowed_attempts: int = jobs.MAX_ATTEMPTS,
    schema: str = "trunkline_speech",
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: submit pending recordings, download their results and update all tables.

    Returns the transcripts appended by this run. Intended to be scheduled with the same ``output``: each run
    first ingests results left by an interrupted run, and skips recordings that have reached the retry limit.
    """
    folder = resolve_output_folder(spark, output)
    pipeline = IngestPipeline(
        Schema(spark, schema, folder), location, pacing.max_wait, read_document
    )
    pipeline.adopt(read_optional_table(spark, data_dir, LEDGER_TABLE))
    objects = read_object_listing(spark, data_dir, location, tree)
    event_log = get_event_log_table(spark, folder)

    appended = []
    pending = pipeline.pending_files(objects)
    if event_log.loads():
        appended.append(pipeline.run(objects, event_log.read(), run_time))
        retry_candidates = jobs.find_retry_candidates(
            event_log.read(), pipeline.ledger(), allowed_attempts, pacing.max_wait
        )
        pending = discovery.find_unlogged_files(
            pipeline.pending_files(objects), retry_candidates.filter(~col("retry"))
        )

    requests = discovery.build_job_requests(pending, location, run_time, settings)
    submit_requests(requests, event_log, service, pacing, resubmit_after)
    appended.append(pipeline.run(objects, event_log.read(), run_time))
    return union_all(appended).select(*APPENDED_COLUMNS)


def delete_ingested_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Callable[[], SpeechService],
    pacing: SpeechRateLimits = SPEECH_RATE_LIMITS,
    output: str | None = None,
) -> DataFrame:
    """Delete completed jobs whose results are in the ledger to free service quota, and return the responses.

    Reads the event logs in both ``data_dir`` and ``output``, so a rerun skips deletions that already succeeded.
    """
    event_log = get_event_log_table(spark, resolve_output_folder(spark, output))
    all_events = read_optional_table(spark, data_dir, "job_events").unionByName(
        event_log.read()
    )
    previous_loads = event_log.loads()
    states = jobs.get_cleanup_states(
        all_events, read_optional_table(spark, data_dir, LEDGER_TABLE)
    )
    deletable = states.filter(col("in_ledger") & (col("cleanup_state") != "deleted"))
    for batch in split_into_batches(deletable, "job_name", pacing.wave_size):
        event_log.append(
            delete_jobs(batch, service, pacing), make_unique_label("delete")
        )
    return event_log.read_loads(event_log.loads()[len(previous_loads) :])


def enforce_endpoint_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    admin: Callable[[], EndpointAdmin],
    pacing: RateLimits = ADMIN_RATE_LIMITS,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Block unapproved foundation endpoints through the admin API and return each request's outcome.

    A rerun with the same ``output`` sends requests only for endpoints whose action has not succeeded yet.
    """
    responses = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/admin_answers",
        ADMIN_RESPONSE_SCHEMA,
        ["endpoint_id"],
    )
    endpoints = read_table(spark, data_dir, "serving_endpoints").filter(
        policy.is_foundation()
    )
    planned = endpoints.withColumn("action", policy.action())
    pending = planned.join(
        responses.read().filter("ok"), ["endpoint_id", "action"], "left_anti"
    ).drop("action")
    for batch in split_into_batches(pending, "endpoint_id", pacing.wave_size):
        responses.upsert(
            enforce_policy(batch, policy, admin, pacing), make_unique_label("policy")
        )
    return responses.read()
