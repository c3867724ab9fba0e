"""Submitting, polling and deleting jobs at an outside speech service.

Every answer becomes a row in the format of ``job_events``. See ``operators.remote`` for pacing and errors.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from trunkline.operators.calls.jobs import (
    COMPLETED,
    DELETED,
    ERROR,
    FAILED,
    MAX_WAIT,
    SUBMITTED,
)
from trunkline.operators.remote import (
    RateLimits,
    Record,
    Throttle,
    format_error,
    run_in_workers,
)
from trunkline.schemas import SCHEMAS
from trunkline.session import register_pickle_by_value

register_pickle_by_value(__name__)


class SpeechService(Protocol):
    """A client of the speech service."""

    def submit(self, request: Record) -> None:
        """Start a job from a row of ``job_requests``. This must succeed if the job exists already."""

    def poll(self, job_name: str) -> Record:
        """The job's ``status`` and any ``transcript_uri``, ``completion_time`` or ``failure_reason``."""

    def delete(self, job: Record) -> None:
        """Free the quota that a row's ``job_name`` takes. This must succeed if the job is gone already."""


@dataclass(frozen=True)
class SpeechRateLimits(RateLimits):
    """The pace of submitting and deleting, and that of polling. Limits hold for all lanes together."""

    polls_per_second: float = 20.0
    running_jobs: int = 1000
    poll_interval: timedelta = timedelta(seconds=30)
    max_wait: timedelta = MAX_WAIT


def transcribe(
    requests: DataFrame, connect: Callable[[], SpeechService], pacing: SpeechRateLimits
) -> DataFrame:
    """Submit every request and poll its job until it ends or the wait is over; return all the answers.

    Computing the result calls the service, so store it before using it. ``connect`` runs on the executors.
    """
    return _run_as_events(
        requests, pacing, lambda rows: _SpeechWorker(connect(), pacing).transcribe(rows)
    )


def delete_jobs(
    jobs: DataFrame, connect: Callable[[], SpeechService], pacing: SpeechRateLimits
) -> DataFrame:
    """Delete each ``job_name`` at the service and return all the answers, which should be stored likewise."""
    return _run_as_events(
        jobs, pacing, lambda rows: _SpeechWorker(connect(), pacing).delete(rows)
    )


def _run_as_events(
    work: DataFrame,
    pacing: RateLimits,
    run: Callable[[Iterable[Record]], Iterable[Record]],
) -> DataFrame:
    answers = run_in_workers(work, "job_name", pacing.lanes, run, SCHEMAS["job_events"])
    return answers.withColumn(
        "event_id", xxhash64("job_name", "event_type", "event_time")
    )


class _SpeechWorker:
    """One task's conversation with the service. It remembers only the jobs that it is waiting for."""

    def __init__(self, service: SpeechService, pacing: SpeechRateLimits):
        self._service = service
        self._pacing = pacing
        self._clock = pacing.clock()
        self._requests = Throttle(self._clock, pacing, pacing.requests_per_second)
        self._polls = Throttle(self._clock, pacing, pacing.polls_per_second)
        self._deadlines: dict[str, datetime] = {}
        self._next_sweep = self._clock.now() + pacing.poll_interval

    def transcribe(self, requests: Iterable[Record]) -> Iterator[Record]:
        """Submit while there is room for more running jobs, and poll whenever it is time to."""
        room = max(1, self._pacing.running_jobs // self._pacing.lanes)
        for request in requests:
            if self._clock.now() >= self._next_sweep:
                yield from self._sweep()
            while len(self._deadlines) >= room:
                yield from self._sweep()
            yield from self._submit(request)
        while self._deadlines:
            yield from self._sweep()

    def delete(self, jobs: Iterable[Record]) -> Iterator[Record]:
        """Delete one job after another."""
        for job in jobs:
            for attempt in self._requests.attempts(self._service.delete, job):
                kind = "delete" if attempt.is_last else "retry"
                yield self._answer(
                    job["job_name"],
                    kind,
                    ERROR if attempt.error else DELETED,
                    error=attempt.error,
                )

    def _submit(self, request: Record) -> Iterator[Record]:
        job_name = request["job_name"]
        file_key = request["file_key"]
        for attempt in self._requests.attempts(self._service.submit, request):
            if not attempt.is_last:
                yield self._answer(job_name, "retry", ERROR, error=attempt.error)
            elif attempt.error:
                yield self._answer(
                    job_name, "submit", FAILED, file_key=file_key, error=attempt.error
                )
            else:
                self._deadlines[job_name] = self._clock.now() + self._pacing.max_wait
                yield self._answer(job_name, "submit", SUBMITTED, file_key=file_key)

    def _sweep(self) -> Iterator[Record]:
        """Poll every running job once. A failed poll leaves the job to the next sweep."""
        self._clock.wait_until(self._next_sweep)
        for job_name, deadline in list(self._deadlines.items()):
            self._polls.take_turn()
            if self._clock.now() >= deadline:
                del self._deadlines[job_name]
                continue
            try:
                state = self._service.poll(job_name)
            except Exception as error:
                state = {"status": ERROR, "error": format_error(error)}
            if state["status"] in (COMPLETED, FAILED):
                del self._deadlines[job_name]
            yield self._answer(job_name, "poll", **state)
        self._next_sweep = self._clock.now() + self._pacing.poll_interval

    def _answer(
        self, job_name: str, event_type: str, status: str, **details: Any
    ) -> Record:
        now = self._clock.now()
        return {
            "job_name": job_name,
            "event_type": event_type,
            "event_time": now,
            "status": status,
        } | details
