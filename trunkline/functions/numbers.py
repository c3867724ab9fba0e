"""Exact decimal arithmetic that falls back to doubles on overflow.

Times and confidences are compared with thresholds such as 2.0 or 0.7, where doubles cause rounding errors, but a
corrupt value may overflow every decimal type. Each number is therefore a struct of ``rounded`` (the nearest double)
and ``exact`` (the decimal, null on overflow). These structs sort and compare by numeric value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    lit,
    struct,
    try_sum,
    when,
)

_DECIMAL_TYPE = "decimal(37,18)"
NUMBER = f"struct<rounded: double, exact: {_DECIMAL_TYPE}>"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string into a number struct."""
    return struct(
        text.cast("double").alias("rounded"),
        text.try_cast(_DECIMAL_TYPE).alias("exact"),
    )


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` as a number struct."""
    return _build_number_struct(
        left["rounded"] - right["rounded"], left["exact"] - right["exact"]
    )


def is_below(number: Column, threshold: Column) -> Column:
    """Return whether a number struct is less than a decimal threshold."""
    return coalesce(number["exact"] < threshold, number["rounded"] < threshold)


def group_sum(number: Column) -> Column:
    """Sum number structs over a group. Both fields are null if the group has no non-null values."""
    all_exact = count(number["exact"]) == count(number["rounded"])
    return _build_number_struct(
        F.sum(number["rounded"]), when(all_exact, try_sum(number["exact"]))
    )


def array_sum(numbers: Column) -> Column:
    """Sum an array of non-null number structs. Return 0 for an empty or null array."""

    def add(acc: Column, number: Column) -> Column:
        exact = (acc["exact"] + number["exact"]).try_cast(_DECIMAL_TYPE)
        return struct(
            (acc["rounded"] + number["rounded"]).alias("rounded"), exact.alias("exact")
        )

    zero = struct(lit(0), lit(0)).cast(NUMBER)
    return aggregate(
        coalesce(numbers, array()),
        zero,
        add,
        lambda acc: _build_number_struct(acc["rounded"], acc["exact"]),
    )


def _build_number_struct(rounded: Column, exact: Column) -> Column:
    return struct(
        coalesce(exact.cast("double"), rounded).alias("rounded"),
        exact.try_cast(_DECIMAL_TYPE).alias("exact"),
    )
