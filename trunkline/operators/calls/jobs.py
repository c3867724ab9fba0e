"""Resolve transcription job outcomes from the speech service event log.

A *verdict* is a poll event with a terminal status, COMPLETED or FAILED. An accepted submission takes its outcome
from the job's first verdict at or after the submit time, or times out if none arrives within ``max_wait``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from trunkline.functions.measures import decimal_literal, mean
from trunkline.functions.times import interval, seconds_between
from trunkline.operators.calls.discovery import find_unlogged_files
from trunkline.operators.lookup import lookup_join
from trunkline.operators.ordered import Ordering, with_following_min
from trunkline.operators.rows import deduplicate_rows

MAX_WAIT = timedelta(minutes=30)
MAX_ATTEMPTS = 3

# Event log statuses. COMPLETED and FAILED are also job outcomes, along with REFUSED and TIMEOUT.
SUBMITTED = "SUBMITTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
DELETED = "DELETED"
ERROR = "ERROR"
REFUSED, TIMEOUT = "REFUSED", "TIMEOUT"


def is_submit() -> Column:
    """Return whether an event is a submission, accepted or not."""
    return col("event_type") == "submit"


def is_verdict() -> Column:
    """Return whether an event is a poll with a terminal status."""
    return (col("event_type") == "poll") & col("status").isin(COMPLETED, FAILED)


def submit_struct() -> Column:
    """Return a submit event as a struct that sorts in log order, or null for other events."""
    return when(
        is_submit(), struct("event_time", "event_id", "status", "file_key", "error")
    )


def verdict_struct() -> Column:
    """Return a verdict as a struct that sorts in log order, or null for other events."""
    detail_cols = ("status", "transcript_uri", "completion_time", "failure_reason")
    return when(is_verdict(), struct("event_time", "event_id", *detail_cols))


def resolve_job_outcomes(
    events: DataFrame, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Return the outcome of each job's first submission. Job names with no submit event are excluded."""
    return settle_submits(get_first_submits(events), events, max_wait)


def get_first_submits(events: DataFrame) -> DataFrame:
    """Return the earliest ``submit`` for each ``job_name``."""
    return (
        events.filter(is_submit())
        .groupBy("job_name")
        .agg(F.min(submit_struct()).alias("submit"))
    )


def settle_submits(
    submits: DataFrame, events: DataFrame, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Resolve outcomes for a subset of the rows from ``get_first_submits``. Reads ``submits`` twice."""
    verdicts = events.filter(is_verdict()).select(
        "job_name", verdict_struct().alias("verdict")
    )
    return derive_outcomes(with_next_verdict(submits, verdicts), max_wait)


def with_next_verdict(submits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the first ``verdict`` at or after each ``submit``, or null if none exists. Expects one submit per job."""
    submit_times = submits.select("job_name", col("submit.event_time").alias("since"))
    first_verdicts = (
        lookup_join(verdicts, submit_times, "job_name", spread_by="verdict.event_id")
        .filter(col("verdict.event_time") >= col("since"))
        .groupBy("job_name")
        .agg(F.min("verdict").alias("verdict"))
    )
    return submits.join(first_verdicts, "job_name", "left")


def derive_outcomes(submits_with_verdicts: DataFrame, max_wait: timedelta) -> DataFrame:
    """Derive job outcomes from rows of ``job_name``, ``submit`` and the next ``verdict``."""
    submit = col("submit")
    outcome = col("outcome")
    terminal_event = when(outcome.isin(COMPLETED, FAILED), col("verdict"))
    return submits_with_verdicts.withColumn(
        "outcome", _outcome(submit, col("verdict"), max_wait)
    ).select(
        "job_name",
        submit["file_key"].alias("file_key"),
        submit["event_time"].alias("submit_time"),
        outcome,
        terminal_event["event_time"].alias("decided_at"),
        terminal_event["transcript_uri"].alias("transcript_uri"),
        terminal_event["completion_time"].alias("completion_time"),
        when(outcome == REFUSED, submit["error"])
        .otherwise(terminal_event["failure_reason"])
        .alias("failure_reason"),
    )


def find_never_accepted_files(files: DataFrame, events: DataFrame) -> DataFrame:
    """Return the files, one row each, that have no accepted submission."""
    return find_unlogged_files(
        files, events.filter(is_submit() & (col("status") == SUBMITTED))
    )


def find_retry_candidates(
    events: DataFrame,
    ledger: DataFrame,
    allowed_attempts: int,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Return untranscribed files whose attempts all failed, and flag those eligible for a retry.

    Every submission counts as an attempt, including resubmissions of a job name. Each attempt's next verdict
    is found in one ordered pass over the job's events, which avoids joining attempts to verdicts.
    """
    timeline = events.filter(
        is_verdict() | (is_submit() & col("file_key").isNotNull())
    ).select(
        "job_name",
        "event_time",
        is_verdict().alias("is_verdict"),
        "event_id",
        "status",
        "file_key",
    )
    # Sort attempts first on timestamp ties, since a verdict applies to attempts with the same timestamp.
    ordering = Ordering.of(
        timeline,
        ["event_time", "is_verdict", "event_id"],
        ["job_name"],
        drop_copies=True,
    )
    event = struct("event_time", "event_id", "status")
    attempts = (
        with_following_min(
            timeline, ordering, when(col("is_verdict"), event), "verdict"
        )
        .filter(~col("is_verdict"))
        .withColumn("outcome", _outcome(event, col("verdict"), max_wait))
    )
    file_stats = attempts.groupBy("file_key").agg(
        count("*").alias("attempts"),
        F.max(struct("event_time", "event_id", "outcome")).alias("last"),
        bool_or(col("outcome") == COMPLETED).alias("done"),
    )
    return find_unlogged_files(file_stats.filter(~col("done")), ledger).select(
        "file_key",
        "attempts",
        col("last.event_time").alias("last_submit_time"),
        col("last.outcome").alias("last_outcome"),
        (col("attempts") < allowed_attempts).alias("retry"),
    )


def get_cleanup_states(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the service-side deletion state of each job that ever completed, and whether it is in the ledger."""
    status = col("status")
    is_delete = col("event_type") == "delete"
    is_completed = is_verdict() & (status == COMPLETED)
    jobs = (
        deduplicate_rows(
            events.filter(is_completed | is_delete),
            "event_id",
            "job_name",
            "event_type",
            "status",
        )
        .groupBy("job_name")
        .agg(
            bool_or(is_completed).alias("completed"),
            bool_or(is_delete & (status == DELETED)).alias("deleted"),
            count_if(is_delete & (status != DELETED)).alias("failed_deletes"),
        )
    )
    state = (
        when(col("deleted"), "deleted")
        .when(col("failed_deletes") > 0, "delete_failed")
        .otherwise("to_delete")
    )
    ledger_jobs = ledger.select("job_name").distinct().withColumn("kept", lit(True))
    return (
        jobs.filter("completed")
        .join(ledger_jobs, "job_name", "left")
        .select(
            "job_name",
            state.alias("cleanup_state"),
            "failed_deletes",
            col("kept").isNotNull().alias("in_ledger"),
        )
    )


def compute_daily_health(
    job_outcomes: DataFrame, min_completion_rate: float
) -> DataFrame:
    """Aggregate outcomes and wait times by submit date, and flag days below ``min_completion_rate``."""
    outcome = col("outcome")
    wait_seconds = when(
        outcome == COMPLETED, seconds_between(col("submit_time"), col("decided_at"))
    )
    outcome_by_col = {
        "refused": REFUSED,
        "completed": COMPLETED,
        "failed": FAILED,
        "timed_out": TIMEOUT,
    }
    daily_stats = job_outcomes.groupBy(
        col("submit_time").cast("date").alias("submit_date")
    ).agg(
        count("*").alias("jobs"),
        *(
            count_if(outcome == value).alias(name)
            for name, value in outcome_by_col.items()
        ),
        mean(wait_seconds).alias("avg_wait_seconds"),
        F.max(wait_seconds).cast("double").alias("max_wait_seconds"),
    )
    return daily_stats.withColumn(
        "alert", col("completed") < col("jobs") * decimal_literal(min_completion_rate)
    )


def _outcome(submit: Column, verdict: Column, max_wait: timedelta) -> Column:
    within_timeout = verdict["event_time"] < submit["event_time"] + interval(max_wait)
    return (
        when(submit["status"] != SUBMITTED, REFUSED)
        .when(within_timeout, verdict["status"])
        .otherwise(TIMEOUT)
    )
