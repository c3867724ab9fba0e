"""Fact-to-dimension joins that handle skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trunkline.operators.sizing import fits_broadcast

MAX_HOT_KEYS = 1000
MIN_ROWS_PER_TASK = 500
_SAMPLE_FRACTION = 0.01
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``facts.join(dimension, key, how)`` without sending a hot key to a single task.

    Broadcasts the dimension if it fits the session's broadcast threshold; otherwise uses ``salted_join``.
    """
    _check_join_type(how)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    return salted_join(
        facts, dimension, key, how, spread_by=spread_by, skewed_like=skewed_like
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys by the ``spread_by`` column to distribute their rows across tasks.

    Only dimension rows for hot keys are replicated, once per salt bucket of that key. Hot key detection scans
    the key column once; if ``facts`` is expensive to compute, pass its source table as ``skewed_like``.
    """
    _check_join_type(how)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common_type = facts.select(key).union(dimension.select(key)).schema[key].dataType
    key_hash = xxhash64(col(key).cast(common_type.simpleString()))
    fan_outs = estimate_hot_key_fan_outs(
        facts if skewed_like is None else skewed_like, key_hash, num_partitions
    )
    if not fan_outs:
        return facts.join(dimension, key, how)

    fan_out_map = map_from_arrays(
        lit(list(fan_outs)).cast("array<bigint>"), lit(list(fan_outs.values()))
    )
    num_buckets = when(key_hash.isin(list(fan_outs)), fan_out_map[key_hash]).otherwise(
        1
    )
    # Adding the partition ID spreads even exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = (pmod(F.hash(spread_by), num_buckets) + spark_partition_id()) % num_buckets
    return (
        facts.withColumn("_salt", salt)
        .join(
            dimension.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1))),
            [key, "_salt"],
            how,
        )
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in ``lookup_df``, if its keys are small enough to broadcast.

    This is only an optimisation ahead of a shuffle; the caller must still join. Supports streaming DataFrames.
    """
    keys = lookup_df.select(key)
    return df.join(broadcast(keys), key, "left_semi") if fits_broadcast(keys) else df


def estimate_hot_key_fan_outs(
    df: DataFrame, hashed_key: Column, tasks: int
) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key, indexed by key hash.

    A key is hot if it has at least half an average partition's rows, given ``tasks`` partitions. Buckets target
    a quarter of a partition but hold at least ``MIN_ROWS_PER_TASK`` rows, so sampling noise never splits a key.
    At most ``MAX_HOT_KEYS`` keys are returned; any key beyond that limit holds under 0.1% of the rows.
    """
    sampled = df.select(hashed_key.alias("hashed")).sample(_SAMPLE_FRACTION, seed=0)
    counts = sampled.rollup("hashed").agg((count("*") / _SAMPLE_FRACTION).alias("rows"))
    counts_total_first = counts.orderBy(col("hashed").isNotNull(), desc("rows"))
    top_counts = counts_total_first.limit(MAX_HOT_KEYS + 1).collect()
    fan_outs = {}
    for key_hash, row_count in top_counts[1:]:
        partition_load = tasks * row_count / top_counts[0]["rows"]
        num_buckets = min(
            math.ceil(4 * partition_load), int(row_count // MIN_ROWS_PER_TASK)
        )
        if partition_load >= 0.5 and num_buckets > 1:
            fan_outs[key_hash] = num_buckets
    return fan_outs


def _check_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup is one of {_JOIN_TYPES}, not {how!r}")
