"""Deterministic pseudo-random columns.

Each sample is derived from a hash of the row's keys and a salt, so it is stable across repartitioning
and task retries. Samples with different salts are independent.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    from_json,
    get,
    lit,
    when,
)

_UNIFORM_STEPS = 10_000


class HashSampler:
    """Sample values by hashing key columns. Key types matter: 7 hashes differently as an int and as a bigint."""

    def __init__(self, *keys: str | Column):
        self._keys = keys

    def below(self, salt: int, bound: int) -> Column:
        """Sample an integer from 0 to ``bound - 1``."""
        # Cast to bigint first, because abs overflows on the minimum 32-bit integer.
        return (F.abs(F.hash(*self._keys, lit(salt)).cast("bigint")) % bound).cast(
            "int"
        )

    def integer(self, salt: int, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return self.below(salt, high - low + 1) + low

    def chance(self, salt: int, percent: int) -> Column:
        """Return true for ``percent`` % of the keys. A smaller percentage selects a subset of a larger one."""
        return self.below(salt, 100) < percent

    def outcome(self, salt: int, percent: Column) -> Column:
        """Return true with a per-row probability, given as a percentage with two decimal places."""
        return self.below(salt, 10_000) < percent * 100

    def uniform(self, salt: int, low: float, high: float) -> Column:
        """Sample one of 10,000 evenly spaced decimals in ``[low, high)`` and round it to two places."""
        start, end = Decimal(str(low)), Decimal(str(high))
        step = (end - start) / _UNIFORM_STEPS
        return F.round(self.below(salt, _UNIFORM_STEPS) * lit(step) + lit(start), 2)

    def hundredths(self, salt: int, low: int, high: int) -> Column:
        """Sample a decimal in ``[low, high)`` in steps of 0.01."""
        return self.integer(salt, 100 * low, 100 * high - 1) * lit(Decimal("0.01"))

    def day(self, salt: int, start_date: date, days: int) -> Column:
        """Sample a date from the ``days`` days starting on ``start_date``."""
        return date_add(
            lit(start_date.isoformat()).cast("date"), self.below(salt, days)
        )

    def day_before(self, salt: int, end_date: date, days: int) -> Column:
        """Sample a date from the ``days`` days immediately before ``end_date``."""
        return date_sub(
            lit(end_date.isoformat()).cast("date"), self.integer(salt, 1, days)
        )


@dataclass(frozen=True)
class WeightedChoice:
    """Weighted choice among labels using a single sample. Weights are percentages."""

    salt: int
    weights: Mapping[str, int]

    def __post_init__(self) -> None:
        if sum(self.weights.values()) != 100 or min(self.weights.values()) < 0:
            raise ValueError("weights are percentages that add up to 100")

    def pick(self, sampler: HashSampler) -> Column:
        """Sample a label for each row."""
        buckets = [
            label for label, weight in self.weights.items() for _ in range(weight)
        ]
        return get(
            from_json(lit(json.dumps(buckets)), "array<string>"),
            sampler.below(self.salt, 100),
        )

    def shares(self) -> dict[str, Fraction]:
        """Return the expected fraction of rows for each label."""
        return {label: Fraction(weight, 100) for label, weight in self.weights.items()}


@dataclass(frozen=True)
class CascadingChoice:
    """Choice that tries labels in order, using an independent sample for each.

    Each percentage applies to the rows not assigned an earlier label. Salts increment from ``salt``.
    """

    salt: int
    chances: Mapping[str | int, int]
    otherwise: str | int

    def pick(self, sampler: HashSampler) -> Column:
        """Sample a label for each row."""
        candidates = (
            when(sampler.chance(salt, percent), label)
            for salt, (label, percent) in enumerate(self.chances.items(), self.salt)
        )
        return coalesce(*candidates, lit(self.otherwise))

    def shares(self) -> dict[str | int, Fraction]:
        """Return the expected fraction of rows for each label."""
        shares, remaining = {}, Fraction(1)
        for label, percent in self.chances.items():
            shares[label] = remaining * percent / 100
            remaining -= shares[label]
        return shares | {self.otherwise: remaining}
