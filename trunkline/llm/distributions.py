"""Column expressions for exact binomial tail probabilities and hypergeometric sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from trunkline.functions.arrays import evaluate_once

# By Hoeffding's inequality, the sum of n draws deviates from its mean by more than this multiple of sqrt(n)
# with probability below 1e-21, which is negligible at double precision.
_TAIL_CUTOFF = 5
_BISECTION_STEPS = 40


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Compute P(X <= ``successes``) for X ~ Binomial(``trials``, ``probability``) by summing the PMF.

    Requires 0 < ``probability`` < 1.
    """
    max_deviation = ceil(_TAIL_CUTOFF * sqrt(trials))
    upper = least(successes, floor(trials * probability) + max_deviation).cast("bigint")
    lower = greatest(lit(0), upper - 2 * max_deviation)

    def pmf(count: Column) -> Column:
        log_combinations = (
            _log_factorial(trials)
            - _log_factorial(count)
            - _log_factorial(trials - count)
        )
        return exp(
            log_combinations
            + count * log(probability)
            + (trials - count) * log1p(-probability)
        )

    return least(
        lit(1.0),
        aggregate(sequence(lower, upper), lit(0.0), lambda acc, k: acc + pmf(k)),
    )


def binomial_upper_bound(successes: Column, trials: Column, alpha: Column) -> Column:
    """Return the Clopper-Pearson upper bound: the success probability at which P(X <= ``successes``) = ``alpha``."""

    def refine_bound(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(lit(0.5), step)
        return when(
            binomial_cdf(successes, trials, candidate) <= alpha, candidate
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(1.0), refine_bound)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Each outcome's log-probability is computed from the previous one. The Gumbel-max trick (taking the argmax
    after adding Gumbel noise) gives exactly the target distribution, so no normalisation is needed.
    """
    mean = floor(draws.cast("double") * successes / greatest(population, lit(1)))
    max_deviation = ceil(_TAIL_CUTOFF * sqrt(least(draws, successes))) + 1
    lower = greatest(lit(0), draws + successes - population, mean - max_deviation)
    upper = least(draws, successes, mean + max_deviation)

    def update_argmax(state: Column, outcome: Column) -> Column:
        score = state["weight"] - log(-log(_sample_uniform(seed, outcome)))
        numerator = (successes - outcome).cast("double") * (draws - outcome)
        denominator = (outcome + 1).cast("double") * (
            population - successes - draws + outcome + 1
        )
        return struct(
            (state["weight"] + coalesce(log(numerator / denominator), lit(0.0))).alias(
                "weight"
            ),
            greatest(
                state["best"], struct(score.alias("score"), outcome.alias("outcome"))
            ).alias("best"),
        )

    initial_best = struct(
        lit(-math.inf).alias("score"), lit(0).cast("bigint").alias("outcome")
    )
    initial_state = struct(lit(0.0).alias("weight"), initial_best.alias("best"))
    return aggregate(sequence(lower, upper), initial_state, update_argmax)["best"][
        "outcome"
    ]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement. ``counts`` must be a bigint array."""

    def sample_category(state: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, size(state["drawn"]))
        return evaluate_once(
            sample_hypergeometric(
                state["population"], count, state["draws"], category_seed
            ),
            lambda num_drawn: struct(
                (state["population"] - count).alias("population"),
                (state["draws"] - num_drawn).alias("draws"),
                array_append(state["drawn"], num_drawn).alias("drawn"),
            ),
        )

    initial_state = struct(
        aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count).alias(
            "population"
        ),
        draws.cast("bigint").alias("draws"),
        array().cast("array<bigint>").alias("drawn"),
    )
    return aggregate(counts, initial_state, sample_category)["drawn"]


def _sample_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def _log_factorial(number: Column) -> Column:
    """Compute log(n!), using Stirling's series for n >= 21, where it is accurate to double precision."""
    n = number.cast("double")
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)
    ) / n
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(number <= 20, log(factorial(number.cast("int")))).otherwise(stirling)
