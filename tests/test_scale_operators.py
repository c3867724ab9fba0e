"""Skew-aware operators match their native Spark equivalents and distribute hot keys across partitions."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    md5,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    collect_sorted_tuples,
)
from trunkline.functions.arrays import count_leading
from trunkline.operators.lookup import (
    estimate_hot_key_fan_outs,
    lookup_join,
    prefilter_by_keys,
)
from trunkline.operators.ordered import (
    Ordering,
    with_following_min,
    with_row_number,
    with_running_sum,
)
from trunkline.operators.ranking import (
    latest_per_key,
    nearest_rank,
    with_cumulative_counts,
)
from trunkline.session import session_settings
from trunkline.sources.tables import save_table

ROWS = 60_000


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    return spark.range(ROWS, numPartitions=16).select(
        row_id,
        when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000).alias("key"),
        when(row_id % 11 > 0, md5((row_id % 500).cast("string"))).alias("text"),
        when(row_id % 7 > 0, F.hash(row_id) % 100).alias("value"),
    )


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield


def largest_task_share(df):
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize("rows_per_block", [ROWS, 300])
def test_running_aggregates_match_window_functions(facts, group_by, rows_per_block):
    ordering = Ordering.of(
        facts, ["text", "id"], group_by, rows_per_block=rows_per_block
    )
    window = Window.partitionBy(*group_by).orderBy("text", "id")
    value = col("value")
    desc_window = Window.partitionBy(*group_by).orderBy(desc("text"), desc("id"))
    for actual_df, expected_col in [
        (with_row_number(facts, ordering, "x"), row_number().over(window)),
        (
            with_running_sum(facts, ordering, value, "x"),
            coalesce(F.sum(value).over(window), lit(0)),
        ),
        (
            with_following_min(facts, ordering, value, "x"),
            F.min(value).over(desc_window),
        ),
    ]:
        assert collect_sorted_tuples(actual_df, "id", "x") == collect_sorted_tuples(
            facts.select("id", expected_col)
        )


def test_row_numbers_are_exact_with_unrepresentative_range_boundaries(facts):
    ordering = Ordering.of(facts.filter("id between 100 and 120"), ["id"], ["key"])
    expected_df = facts.select(
        "id", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_tuples(
        with_row_number(facts, ordering, "n"), "id", "n"
    ) == collect_sorted_tuples(expected_df)


def test_row_numbers_are_independent_of_input_partitioning(facts):
    def collect_row_numbers(df):
        return collect_sorted_tuples(
            with_row_number(df, Ordering.of(df, ["text", "id"]), "n"), "id", "n"
        )

    assert collect_row_numbers(facts.coalesce(1)) == collect_row_numbers(
        facts.repartition(32)
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_skewed_group_is_sorted_across_multiple_tasks(facts, group_by):
    ordering = Ordering.of(facts, ["id"], group_by, rows_per_block=ROWS // 20)
    assert (
        largest_task_share(with_row_number(facts, ordering, "n").filter("n > 0")) < 0.08
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize("crowd", [0, ROWS])
def test_row_numbering_deduplicates_regardless_of_duplicate_count(
    spark, facts, group_by, crowd
):
    source_row = facts.filter("id = 12").first().asDict()
    duplicates_df = spark.range(crowd).select(
        *(lit(value).alias(name) for name, value in source_row.items())
    )
    input_df = facts.union(facts.filter("id < 900")).union(duplicates_df)
    ordering = Ordering.of(
        input_df, ["id"], group_by, drop_copies=True, rows_per_block=ROWS // 20
    )

    expected_df = facts.select(
        "id", row_number().over(Window.partitionBy(*group_by).orderBy("id"))
    )
    assert collect_sorted_tuples(
        with_row_number(input_df, ordering, "n"), "id", "n"
    ) == collect_sorted_tuples(expected_df)
    assert ordering.has_crowded_key == bool(crowd)


def test_small_groups_require_only_one_shuffle(facts):
    ordering = Ordering.of(facts.filter("key > 0"), ["id"], ["key"], drop_copies=True)
    assert (
        get_physical_plan(with_row_number(facts, ordering, "n")).count("Exchange") == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, facts, no_broadcast, how):
    dim_df = spark.range(700).select(
        (col("id") % 600).alias("key"), col("id").alias("detail")
    )
    salted_df = lookup_join(facts, dim_df, "key", how, spread_by="id")
    assert "_salt" in get_physical_plan(salted_df)
    assert salted_df.columns == facts.join(dim_df, "key", how).columns
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(dim_df, "key", how)
    )


def test_lookup_join_distributes_hot_and_null_keys(
    spark, facts, no_broadcast, fixed_partitions
):
    dim_df = spark.range(1000).select(col("id").alias("key"), col("id").alias("detail"))
    assert largest_task_share(facts.join(dim_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(lookup_join(facts, dim_df, "key", "left", spread_by="id"))
        < 0.16
    )
    assert (
        largest_task_share(
            lookup_join(facts.coalesce(1), dim_df, "key", "left", spread_by="id")
        )
        < 0.16
    )


def test_lookup_join_distributes_exact_duplicates(
    spark, facts, no_broadcast, fixed_partitions
):
    dim_df = spark.range(1000).select(col("id").alias("key"), col("id").alias("detail"))
    assert (
        largest_task_share(
            lookup_join(facts.select("key"), dim_df, "key", "left", spread_by="key")
        )
        < 0.16
    )


def test_lookup_join_broadcasts_only_below_threshold(spark, facts):
    small_df, large_df = (spark.range(size).toDF("key") for size in (1000, 10**8))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, small_df, "key", "left", spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, large_df, "key", "left", spread_by="id")
    )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, facts):
    small_df, large_df = (spark.range(1, size).toDF("key") for size in (3, 10**8))
    assert collect_sorted_tuples(
        prefilter_by_keys(facts, small_df, "key").select("key").distinct()
    ) == [(1,), (2,)]
    assert prefilter_by_keys(facts, large_df, "key") is facts


def test_lookup_join_rejects_join_types_incompatible_with_salting(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, "key", "full", spread_by="id")


def test_task_retries_do_not_change_results(spark, facts, no_broadcast):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    dim_df = spark.range(700).toDF("key")
    joined_df = lookup_join(
        inject_failure(facts), dim_df, "key", spread_by="id", skewed_like=facts
    )
    numbered_df = save_table(
        inject_failure(
            with_row_number(
                inject_failure(joined_df), Ordering.of(facts, ["id"], ["key"]), "n"
            )
        ),
        "numbered",
    )
    expected_col = row_number().over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted_tuples(numbered_df, "id", "n") == collect_sorted_tuples(
        facts.join(dim_df, "key").select("id", expected_col)
    )


def test_fan_out_is_estimated_per_hot_key(facts):
    fan_outs = estimate_hot_key_fan_outs(facts, coalesce("key", lit(-1)), tasks=12)
    assert fan_outs == pytest.approx({0: 16, -1: 8}, abs=3)
    assert estimate_hot_key_fan_outs(facts.limit(0), xxhash64("key"), tasks=12) == {}


def test_fan_out_respects_minimum_rows_per_task(spark, facts):
    assert (
        estimate_hot_key_fan_outs(spark.range(1000), xxhash64("id"), tasks=20_000) == {}
    )
    assert (
        sum(estimate_hot_key_fan_outs(facts, xxhash64("key"), tasks=20_000).values())
        <= ROWS / 500
    )


def test_latest_per_key_prunes_rows_before_shuffle(facts):
    latest_df = latest_per_key(facts, ["key"], ["id"])
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    assert_same_rows(
        rows_of(latest_df.select("key", "id")),
        rows_of(facts.groupBy("key").agg(F.max("id").alias("id"))),
    )


@pytest.mark.parametrize(
    ("percent", "expected"),
    [(1, 10), (50, 10), (51, 20), (90, 20), (91, 30), (100, 30)],
)
def test_nearest_rank(spark, percent, expected):
    histogram_df = spark.sql(
        "VALUES (0, 10, 5), (0, 20, 4), (0, 30, 1), (0, NULL, 99) AS t(key, value, n)"
    )
    cumulative_df = with_cumulative_counts(histogram_df, ["key"], "value", "n")
    assert collect_sorted_tuples(cumulative_df.agg(nearest_rank("value", percent))) == [
        (expected,)
    ]


def test_binary_search_for_every_length_and_position(spark):
    cases_df = spark.range(70).select(
        col("id").cast("int").alias("size"),
        explode(sequence(lit(-1), lit(71))).alias("limit"),
    )
    entries = F.slice(sequence(lit(0), lit(100)), 1, col("size"))
    result_df = cases_df.withColumn(
        "found", count_leading(entries, lambda entry: entry < col("limit"))
    )
    assert all(
        count == max(0, min(size, limit))
        for size, limit, count in collect_sorted_tuples(result_df)
    )
