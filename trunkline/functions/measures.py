"""Aggregates and ratios with the output types and empty-group defaults that the reports require."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def sum_amounts(amount: str | Column, places: int = 2) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{places})")


def mean(value: str | Column) -> Column:
    """Return the unrounded mean as a double, or null if there are no values.

    ``avg`` would round a decimal to its input scale plus four. The sum is exact, so row order has no effect.
    """
    return ratio(F.sum(value), F.count(value))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percentage(count: str | Column, total: str | Column) -> Column:
    """Return ``100 * count / total``, rounded half up to two decimal places, or null if the total is 0."""
    return try_divide(
        _to_column(count).cast("decimal(19,0)") * 100, _to_column(total)
    ).cast("decimal(5,2)")


def zero_if_null(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from the number's string form, so that a threshold such as 0.7 compares exactly."""
    return lit(Decimal(str(number)))


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
