"""Refit scorecard rule weights from observed churn."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from trunkline.functions.scorecard import CHURN_SCORECARD, Scorecard
from trunkline.operators.churn.rates import customer_count_aggregates

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-12


def refit_weights(
    labelled_accounts: DataFrame, scorecard: Scorecard = CHURN_SCORECARD
) -> DataFrame:
    """Estimate odds ratios for each rule and the ``base`` intercept by ridge logistic regression (penalty 1).

    Accounts matching the same rules share a feature vector. A single pass counts the accounts for each rule
    combination (a few dozen at most), and those counts are sufficient to find the exact optimum.
    """
    terms = ["base", *(rule.name for rule in scorecard.rules)]
    rule_flags = (
        expr(rule.condition).eqNullSafe(True).alias(rule.name)
        for rule in scorecard.rules
    )
    counts = labelled_accounts.groupBy(lit(True).alias("base"), *rule_flags).agg(
        *customer_count_aggregates()
    )
    table = np.array(sorted(counts.collect()), dtype=float).reshape(-1, len(terms) + 2)
    design = table[:, :-2]
    totals = table[:, -2]
    churned = table[:, -1]

    fitted = zip(
        terms,
        totals @ design,
        np.exp(_fit_ridge_logistic(design, totals, churned)),
        strict=True,
    )
    term_structs = (
        struct(
            lit(term).alias("term"),
            lit(int(count)).cast("bigint").alias("customers"),
            lit(float(odds_ratio)).alias("odds_ratio"),
        )
        for term, count, odds_ratio in fitted
    )
    return labelled_accounts.sparkSession.range(1, numPartitions=1).select(
        inline(array(*term_structs))
    )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit the weights with Newton's method, limiting each step's max norm to 1 to avoid overshooting."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probs - successes) + weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(1.0, step_norm)
        if step_norm < _CONVERGENCE_TOLERANCE:
            break
    return weights
