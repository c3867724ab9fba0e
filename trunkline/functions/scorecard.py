"""Capped additive scorecards, including the account churn risk scorecard."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Rule:
    """Points awarded to rows that match a condition. The condition is SQL so that views can reuse it."""

    name: str
    condition: str
    points: int


@dataclass(frozen=True)
class Scorecard:
    """A base score plus the points from each factor's first matching rule, capped at ``cap``.

    A condition that evaluates to null does not match.
    """

    base: int
    cap: int
    factors: Mapping[str, Sequence[Rule]]

    @property
    def rules(self) -> list[Rule]:
        """The rules of all factors as a flat list."""
        return [rule for rules in self.factors.values() for rule in rules]

    def points(self, factor: str) -> Column:
        """Return the points for one factor, or 0 if none of its rules match."""
        return expr(self._points_sql(factor))

    def capped(self) -> Column:
        """Return whether the uncapped total exceeds the cap."""
        return expr(self._total_sql()) > self.cap

    def score(self) -> Column:
        """Return the capped score."""
        return expr(self.score_sql())

    def score_sql(self) -> str:
        """Return ``score`` as a SQL expression for use in a view."""
        return f"CAST(least({self._total_sql()}, {self.cap}) AS decimal(21, 2))"

    def _total_sql(self) -> str:
        return " + ".join([str(self.base), *map(self._points_sql, self.factors)])

    def _points_sql(self, factor: str) -> str:
        when_clauses = " ".join(
            f"WHEN {rule.condition} THEN {rule.points}" for rule in self.factors[factor]
        )
        return f"CASE {when_clauses} ELSE 0 END"


# An account's churn probability, in percentage points.
CHURN_SCORECARD = Scorecard(
    base=15,
    cap=85,
    factors={
        "contract": [
            Rule("month_to_month", "contract_type = 'Month-to-Month'", 25),
            Rule("one_year", "contract_type = 'One Year'", 10),
        ],
        "tenure": [
            Rule("tenure_under_6", "tenure_months < 6", 25),
            Rule("tenure_6_to_11", "tenure_months >= 6 AND tenure_months <= 11", 15),
            Rule("tenure_over_36", "tenure_months > 36", -15),
        ],
        "charge": [Rule("charge_over_100", "monthly_charge > 100", 15)],
        "autopay": [Rule("no_autopay", "NOT autopay_enabled", 10)],
    },
)

# Accounts that score above this threshold are high risk.
HIGH_RISK_SCORE = 60
