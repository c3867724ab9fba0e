"""Tests for source mixing: targets against brute force, and the distribution and exactness of quota splitting."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    only_in_the_jvm,
    generate_text,
    make_duplicate_rows,
)
from tests.support import rows_of, collect_sorted_tuples
from trunkline.llm import mixing, queries
from trunkline.llm.distributions import sample_multivariate_hypergeometric
from trunkline.llm.mixing import MixConfig, mix_sources, plan_mix, split_quotas
from trunkline.session import session_settings
from trunkline.sources.workspace import materialize


def assert_meets_targets(usage_rows, rows):
    rows_by_id = {row["doc_id"]: row for row in rows}
    targets = brute_force.compute_source_targets(rows)
    sampled_words = Counter()
    assert sorted(usage["doc_id"] for usage in usage_rows) == sorted(rows_by_id)
    for usage in usage_rows:
        row = rows_by_id[usage["doc_id"]]
        assert usage["size"] == len(brute_force.words(row["text"]))
        assert usage["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= usage["taken"] <= 2 * usage["size"]
        sampled_words[row["source"]] += usage["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sample_mix_meets_targets(spark, sample, sample_rows):
    with only_in_the_jvm():
        usage_df = materialize(queries.source_mix(spark, sample))
    assert_meets_targets(rows_of(usage_df), sample_rows)


def test_edge_case_mix_is_independent_of_partitioning(spark, no_broadcast):
    mix = plan_mix(create_corpus_df(spark, make_edge_case_rows()))
    assert_meets_targets(rows_of(mix.usage()), make_edge_case_rows())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        repartitioned_draws = collect_sorted_tuples(
            plan_mix(
                create_corpus_df(spark, make_edge_case_rows()[::-1]).repartition(5)
            ).draws
        )
    assert repartitioned_draws == collect_sorted_tuples(mix.draws)


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 4], 20_000
    draw = sample_multivariate_hypergeometric(
        lit(counts).cast("array<bigint>"), lit(6), col("id")
    )
    for outcome, observed in collect_sorted_tuples(
        spark.range(trials).groupBy(draw.alias("drawn")).count()
    ):
        expected = (
            trials
            * math.prod(map(math.comb, counts, outcome))
            / math.comb(sum(counts), 6)
        )
        assert sum(outcome) == 6
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_quotas_split_exactly_into_balanced_shards_of_disjoint_blocks(spark):
    quotas = {0: 7000, 1: 1, 2: 0, 3: 3010}
    num_shards = 100
    sources_df = spark.createDataFrame(quotas.items(), "group bigint, quota bigint")
    assignments = collect_sorted_tuples(
        mixing._assign_blocks_to_shards(
            split_quotas(sources_df, sum(quotas.values()), num_shards, seed=1), seed=1
        )
    )
    expected_blocks = [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    assert (
        sorted((source, block) for _, source, block in assignments) == expected_blocks
    )
    assert Counter(Counter(shard for shard, _, _ in assignments).values()) == {
        101: 11,
        100: 89,
    }

    largest_source_counts = Counter(
        shard for shard, source, _ in assignments if source == 0
    ).values()
    assert sum(
        (count - 70) ** 2 for count in largest_source_counts
    ) / num_shards == pytest.approx(21, rel=0.4)


def test_whole_documents_are_mixed_by_source_weight_and_shuffled(spark):
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 10),
            "source": ["a", None, "unnamed"][n % 3],
        }
        for n in range(300)
    ]
    docs_df = create_corpus_df(spark, rows)
    config = MixConfig({"a": 3, None: 1}, 0.8, whole_documents=True, block_words=20)
    mixed_df = mix_sources(docs_df, config)
    mixed_rows = rows_of(mixed_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["source"] for row in mixed_rows) == {"a": 180, None: 60}
    assert Counter(Counter(row["doc_id"] for row in mixed_rows).values()) == {
        2: 80,
        1: 80,
    }
    assert len({row["source"] for row in mixed_rows[:40]}) == 2


def test_duplicate_rows_count_as_one_document(spark):
    usage_df = plan_mix(create_corpus_df(spark, make_duplicate_rows())).usage()
    assert collect_sorted_tuples(usage_df, "doc_id", "source_size", "target") == [
        (1, 180, 270),
        (1, 180, 270),
        (2, 180, 270),
    ]


def test_skewed_high_cardinality_sources_meet_targets_without_broadcast(
    spark, no_broadcast
):
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 1 + n % 17),
            "source": f"sité-{n}" if n % 3 else None,
        }
        for n in range(6000)
    ]
    with only_in_the_jvm():
        usage_df = materialize(
            plan_mix(create_corpus_df(spark, rows), MixConfig(block_words=8)).usage()
        )
    assert_meets_targets(rows_of(usage_df), rows)


def test_oversized_mix_caps_weighted_sources_at_upsampling_limit(spark):
    sizes_df = spark.createDataFrame(
        [("a", 10), ("b", 1000), ("unweighted", 7)], "source string, size bigint"
    )
    targets_df = mixing.source_targets(
        sizes_df, MixConfig({"a": 0.7, "b": 0.1}, total_share=9)
    )
    assert collect_sorted_tuples(targets_df, "source", "target") == [
        ("a", 20),
        ("b", 2000),
        ("unweighted", 0),
    ]


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    assert collect_sorted_tuples(
        plan_mix(create_corpus_df(spark, rows)).usage(), "target", "taken"
    ) == [(0, 0)] * len(rows)
