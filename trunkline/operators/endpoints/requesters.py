"""Reports on endpoint traffic by requester."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from trunkline.functions.gateway import ModelApprovalPolicy, call_tokens
from trunkline.functions.measures import ratio
from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import deduplicate_rows

# HyperLogLog sketches of 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def restriction_impact(
    calls: DataFrame, endpoints: DataFrame, policy: ModelApprovalPolicy
) -> DataFrame:
    """Compute the volume and share of calls to unapproved models for each affected workspace and requester."""
    endpoint_lookup = endpoints.select(
        "endpoint_id", "workspace_id", policy.is_unapproved().alias("blocked")
    )
    tokens = call_tokens().alias("tokens")
    call_totals = (
        deduplicate_rows(
            calls, "request_id", "endpoint_id", "requester", "request_time", tokens
        )
        .groupBy("endpoint_id", "requester")
        .agg(
            count("*").alias("made"),
            F.sum("tokens").alias("tokens"),
            F.max("request_time").alias("latest"),
        )
    )
    is_blocked = col("blocked")
    blocked_calls = F.sum(when(is_blocked, col("made")))
    return (
        lookup_join(
            call_totals,
            endpoint_lookup,
            "endpoint_id",
            spread_by="requester",
            skewed_like=calls,
        )
        .groupBy("workspace_id", "requester")
        .agg(
            F.sum("made").alias("calls"),
            blocked_calls.alias("blocked_calls"),
            ratio(blocked_calls, F.sum("made")).alias("blocked_share"),
            count_if(is_blocked).alias("blocked_endpoints"),
            F.sum(when(is_blocked, col("tokens"))).alias("blocked_tokens"),
            F.max(when(is_blocked, col("latest"))).alias("last_blocked_time"),
        )
        .filter(col("blocked_endpoints") > 0)
    )


def estimate_distinct_requesters(
    calls: DataFrame, endpoints: DataFrame, policy: ModelApprovalPolicy
) -> DataFrame:
    """Estimate distinct requesters per foundation model, both daily and overall (null ``call_date``).

    HyperLogLog ignores duplicates, and the overall estimate merges the daily sketches, so the calls are read
    once and never shuffled by requester.
    """
    models = endpoints.filter(policy.is_foundation()).select("endpoint_id", "name")
    # Hash first, because the sketch would skip a requester whose name is an empty string.
    requester_hash = when(col("requester").isNotNull(), xxhash64("requester"))
    return (
        lookup_join(calls, models, "endpoint_id", spread_by="request_time")
        .groupBy("name", col("request_time").cast("date").alias("day"))
        .agg(hll_sketch_agg(requester_hash, _SKETCH_BITS).alias("sketch"))
        .withColumn("call_date", explode(array("day", lit(None))))
        .groupBy("name", "call_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("requesters"))
    )


def find_heavy_requesters(calls: DataFrame, min_percent: float) -> DataFrame:
    """Find requesters that account for at least ``min_percent`` % of calls with a non-null requester.

    Deduplication requires a shuffle that a sketch could not avoid. Exact counts are cheap after that, so
    ``estimated_calls`` is exact.
    """
    deduplicated = deduplicate_rows(
        calls.filter(col("requester").isNotNull()), "request_id", "requester"
    )
    counts = deduplicated.groupBy("requester").agg(count("*").alias("estimated_calls"))
    total = counts.select(F.sum("estimated_calls")).scalar()
    with_total = counts.withColumn("total_calls", total)
    return with_total.filter(
        col("estimated_calls") * 100 >= col("total_calls") * min_percent
    )
