"""Calling an outside service from the executors, at a limited pace.

The work is split into a fixed number of *lanes*, one task each, and each lane keeps to its share of the
allowed request rate. A lost task is run again, so every request must be safe to repeat.

A client raises ``ConnectionError`` or ``TimeoutError`` if trying again may help, as when it is throttled,
and any other exception if the request was refused for good. Neither stops the other requests.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.session import register_pickle_by_value

register_pickle_by_value(__name__)

Record = Mapping[str, Any]
_RESPONSES_PER_BATCH = 1000


class Clock:
    """Telling the time and waiting. A test can put one in its place that never sleeps."""

    def now(self) -> datetime:
        """The time in UTC, without a zone."""
        return datetime.now(UTC).replace(tzinfo=None)

    def wait_until(self, moment: datetime) -> None:
        """Sleep until the moment, unless it has passed."""
        time.sleep(max(0.0, (moment - self.now()).total_seconds()))


@dataclass(frozen=True)
class RateLimits:
    """How hard a service may be pressed, by all lanes together.

    A request is sent up to ``tries`` times, with a pause that doubles. Answers are stored after every
    ``wave_size`` rows of work, which is all that a stopped run has to repeat.
    """

    lanes: int = 8
    requests_per_second: float = 2.0
    tries: int = 4
    first_backoff: timedelta = timedelta(seconds=2)
    wave_size: int = 100_000
    clock: Callable[[], Clock] = Clock

    def __post_init__(self) -> None:
        if min(self.lanes, self.requests_per_second, self.tries, self.wave_size) <= 0:
            raise ValueError(
                "lanes, requests_per_second, tries and wave_size must be positive"
            )


@dataclass(frozen=True)
class Attempt:
    """One try at a request: its ``result`` or ``error``, and whether another try follows."""

    result: Any = None
    error: str | None = None
    is_last: bool = True


class Throttle:
    """Keeps one lane to its share of a request rate."""

    def __init__(self, clock: Clock, pacing: RateLimits, per_second: float):
        self._clock = clock
        self._pacing = pacing
        self._pause = timedelta(seconds=pacing.lanes / per_second)
        self._next_turn = clock.now()

    def take_turn(self) -> None:
        """Wait until the next request may be sent."""
        self._clock.wait_until(self._next_turn)
        self._next_turn = self._clock.now() + self._pause

    def attempts(self, send: Callable[..., Any], *arguments: Any) -> Iterator[Attempt]:
        """Send a request until it succeeds, is refused or runs out of tries, and yield every attempt."""
        for tried in range(1, self._pacing.tries + 1):
            self.take_turn()
            try:
                attempt = Attempt(send(*arguments))
            except (ConnectionError, TimeoutError) as error:
                attempt = Attempt(
                    error=format_error(error), is_last=tried == self._pacing.tries
                )
            except Exception as error:
                attempt = Attempt(error=format_error(error))
            yield attempt
            if attempt.is_last:
                return
            self._clock.wait_until(
                self._clock.now() + self._pacing.first_backoff * 2 ** (tried - 1)
            )


def format_error(error: Exception) -> str:
    """An error as it is logged."""
    return f"{type(error).__name__}: {error}"


def run_in_workers(
    work: DataFrame,
    key: str,
    lanes: int,
    run: Callable[[Iterable[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Deal the work out to the lanes by ``key`` and return the answers that ``run`` gives in each.

    Computing the result calls the service, so store it before using it.
    """
    columns = StructType.fromDDL(schema)
    arrow_columns = to_arrow_schema(columns)

    def lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = run(row for batch in batches for row in batch.to_pylist())
        for some in batched(answers, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(some), arrow_columns)

    return work.repartition(lanes, key).mapInArrow(lane, columns)
