"""Expressions on array columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def length(array: Column) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive expression only once however often ``func`` references it."""
    return transform(F.array(value), func)[0]


def count_leading(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching ``predicate`` using binary search. All matches must precede all non-matches."""
    max_exponent = floor(log2(greatest(length(array), lit(1))) + 0.5).cast("int")

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(predicate(get(array, next_count - 1)), next_count).otherwise(count)

    return aggregate(sequence(max_exponent, lit(0), lit(-1)), lit(0), advance)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true for the row, in input order."""
    return array_compact(
        F.array(*(when(condition, name) for name, condition in conditions.items()))
    )
