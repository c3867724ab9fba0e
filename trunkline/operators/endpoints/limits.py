"""Replay the call log against per-minute rate limits, and measure call rates to size those limits.

Calls are ordered with ``operators.ordered`` so that a hot endpoint or a large burst is split across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from trunkline.functions.gateway import (
    PER_USER,
    ModelApprovalPolicy,
    calls_per_minute,
    build_rate_limited_gateway,
)
from trunkline.functions.measures import decimal_literal, zero_if_null
from trunkline.functions.times import interval, minute_start
from trunkline.operators.lookup import lookup_join
from trunkline.operators.ordered import Ordering, with_row_number, with_running_sum
from trunkline.operators.ranking import nearest_rank, with_cumulative_counts
from trunkline.operators.rows import deduplicate_rows

_MINUTE_KEYS = ("endpoint_id", "minute_start")
_ARRIVAL_ORDER = ("request_time", "request_id")


def admit_calls(
    calls: DataFrame, endpoints: DataFrame, policy: ModelApprovalPolicy
) -> DataFrame:
    """Number the calls per endpoint and clock minute, and flag whether each is within the rate limit.

    Unapproved models have a limit of 0. Unknown endpoints and those without a limit allow all calls.
    """
    limit = when(policy.is_unapproved(), 0).otherwise(
        calls_per_minute(col("ai_gateway"))
    )
    limits = endpoints.filter(limit.isNotNull()).select(
        "endpoint_id", limit.alias("call_limit")
    )
    numbered = with_row_number(
        _with_minute(calls).select(*_MINUTE_KEYS, *_ARRIVAL_ORDER),
        _arrival_ordering(calls),
        "call_no",
    )
    joined = lookup_join(
        numbered,
        limits,
        "endpoint_id",
        "left",
        spread_by="request_id",
        skewed_like=calls,
    )
    is_allowed = col("call_limit").isNull() | (col("call_no") <= col("call_limit"))
    return joined.select(
        "request_id",
        *_MINUTE_KEYS,
        "call_no",
        "call_limit",
        is_allowed.alias("allowed")
    )


def admit_tokens(
    calls: DataFrame, endpoints: DataFrame, policy: ModelApprovalPolicy, budget: int
) -> DataFrame:
    """Count admitted and refused calls and tokens per foundation endpoint under a per-minute token budget.

    A call is admitted while the minute's admitted tokens are below the budget, so the last one may
    exceed it. Token counts are never negative, so the admitted calls are always the earliest in the minute.
    """
    budgets = endpoints.filter(policy.is_foundation()).select(
        "endpoint_id", when(policy.is_approved(), budget).otherwise(0).alias("budget")
    )
    input_tokens, output_tokens = (
        greatest(name, lit(0)).cast("bigint")
        for name in ("input_tokens", "output_tokens")
    )
    calls_with_budget = _with_minute(
        lookup_join(calls, budgets, "endpoint_id", spread_by="request_id")
    ).select(
        *_MINUTE_KEYS,
        *_ARRIVAL_ORDER,
        "budget",
        (input_tokens + output_tokens).alias("tokens")
    )
    tokens = col("tokens")
    is_admitted = col("spent") - tokens < col("budget")
    return (
        with_running_sum(calls_with_budget, _arrival_ordering(calls), tokens, "spent")
        .groupBy(*_MINUTE_KEYS)
        .agg(
            count_if(is_admitted).alias("admitted_calls"),
            count_if(~is_admitted).alias("refused_calls"),
            zero_if_null(F.sum(when(is_admitted, tokens))).alias("admitted_tokens"),
            zero_if_null(F.sum(when(~is_admitted, tokens))).alias("refused_tokens"),
        )
    )


def find_throttled_users(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find the minutes in which a requester exceeded the endpoint's current per-user rate limit."""
    limit = calls_per_minute(col("ai_gateway"), PER_USER)
    limits = endpoints.filter(limit.isNotNull()).select(
        "endpoint_id", limit.alias("user_limit")
    )
    joined = _with_minute(
        lookup_join(calls, limits, "endpoint_id", spread_by="request_id")
    )
    group_cols = ("endpoint_id", "requester", "minute_start", "user_limit")
    return (
        deduplicate_rows(joined, "request_id", *group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("calls"))
        .withColumn("refused_calls", col("calls") - greatest("user_limit", lit(0)))
        .filter(col("refused_calls") > 0)
    )


def compute_call_rates(
    calls: DataFrame, endpoints: DataFrame, policy: ModelApprovalPolicy
) -> DataFrame:
    """Compute p95 and peak calls per minute for each approved endpoint; all metrics are 0 if it has no calls."""
    approved_endpoints = endpoints.filter(policy.is_approved()).select(
        "endpoint_id", "name"
    )
    approved_calls = lookup_join(
        calls, approved_endpoints, "endpoint_id", "left_semi", spread_by="request_id"
    )
    event_ordering = Ordering.of(
        _sliding_window_deltas(calls),
        ["moment", "change", "request_id"],
        ["endpoint_id"],
        drop_copies=True,
    )
    histogram = (
        with_running_sum(
            _sliding_window_deltas(approved_calls),
            event_ordering,
            col("change"),
            "in_window",
        )
        .filter(col("change") > 0)
        .groupBy("endpoint_id", minute_start(col("moment")))
        .agg(count("*").alias("load"), F.max("in_window").alias("in_window"))
        .groupBy("endpoint_id", "load")
        .agg(count("*").alias("minutes"), F.max("in_window").alias("in_window"))
    )
    rates = (
        with_cumulative_counts(histogram, ["endpoint_id"], "load", "minutes")
        .groupBy("endpoint_id")
        .agg(
            F.sum(col("load") * col("minutes")).alias("calls"),
            F.sum("minutes").alias("active_minutes"),
            nearest_rank("load", 95).alias("p95_minute_calls"),
            F.max("load").alias("peak_minute_calls"),
            F.max("in_window").alias("peak_sliding_calls"),
        )
    )
    return approved_endpoints.join(rates, "endpoint_id", "left").fillna(0)


def propose_gateways(
    calls: DataFrame,
    endpoints: DataFrame,
    policy: ModelApprovalPolicy,
    headroom: float,
    min_limit: int,
) -> DataFrame:
    """Propose usage tracking and a rate limit above peak load for each approved endpoint without a gateway."""
    peak = col("peak_sliding_calls")
    limit = greatest(ceil(peak * decimal_literal(headroom)), lit(min_limit))
    rates = compute_call_rates(
        calls, endpoints.filter(col("ai_gateway").isNull()), policy
    )
    gateway = build_rate_limited_gateway(limit, usage_tracking=True)
    return rates.select("endpoint_id", "name", peak, gateway.alias("ai_gateway"))


def _sliding_window_deltas(calls: DataFrame) -> DataFrame:
    """Emit two sliding window deltas per call: +1 at the request time and -1 a minute later."""
    request_time = col("request_time")
    deltas = array(
        struct(request_time.alias("moment"), lit(1).alias("change")),
        struct(
            (request_time + interval(timedelta(minutes=1))).alias("moment"),
            lit(-1).alias("change"),
        ),
    )
    return calls.select("endpoint_id", "request_id", inline(deltas))


def _arrival_ordering(calls: DataFrame) -> Ordering:
    return Ordering.of(
        _with_minute(calls), _ARRIVAL_ORDER, group_by=_MINUTE_KEYS, drop_copies=True
    )


def _with_minute(calls: DataFrame) -> DataFrame:
    return calls.withColumn("minute_start", minute_start(col("request_time")))
