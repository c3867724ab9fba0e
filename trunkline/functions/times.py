"""Date, month and ``timestamp_ntz`` helpers that are independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving time (DST) gap. These expressions avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, substring

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def epoch_seconds(timestamp: datetime) -> int:
    """Convert a datetime to whole seconds since the Unix epoch."""
    return (as_utc(timestamp) - _EPOCH) // timedelta(seconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Convert a Python date to a date literal."""
    return lit(day.isoformat()).cast("date")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def minute_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the minute."""
    return timestamp_literal(datetime.min) + _to_minute_interval(timestamp)


def minute_number(timestamp: Column) -> Column:
    """Return a timestamp's minute index as a bigint, which supports data skipping, unlike ``timestamp_ntz``."""
    return _to_minute_interval(timestamp).cast("bigint")


def is_month(text: Column) -> Column:
    """Return whether a string is a valid month in ``yyyy-MM`` format."""
    return text.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z")


def month_number(month: Column) -> Column:
    """Convert a ``yyyy-MM`` string to a month index, so that consecutive months differ by 1."""
    return substring(month, 1, 4).try_cast("int") * 12 + substring(
        month, 6, 2
    ).try_cast("int")


def _to_minute_interval(timestamp: Column) -> Column:
    # The interval cast truncates towards zero, so measure from an origin earlier than any real timestamp.
    return (timestamp - timestamp_literal(datetime.min)).cast("interval minute")
