"""Tests for SimHash fingerprints, BK-trees and connected components against brute force."""

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, make_duplicate_rows
from tests.support import collect_sorted_tuples
from trunkline.llm import bk_tree, queries
from trunkline.llm.components import connected_components
from trunkline.llm.simhash import (
    SimHashSettings,
    _assign_buckets,
    find_near_duplicates,
    cluster_fingerprints,
)


def generate_clustered_fingerprints() -> list[int]:
    """Return signed fingerprints: a third form a dense cluster, some form a chain and the rest are random."""
    rng = Random(0)
    centre = rng.getrandbits(64)
    chain_start = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6)))
        for _ in range(150)
    ]
    chain = [chain_start ^ (8**step - 1) for step in range(21)]
    noise = [rng.getrandbits(64) for _ in range(280)]
    return [value - 2**63 for value in rng.sample(cluster + chain + noise, 451)]


def test_sample_matches_brute_force(spark, sample, sample_rows):
    fingerprints = {
        row["doc_id"]: brute_force.compute_simhash(row["text"]) for row in sample_rows
    }
    components = brute_force.find_connected_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_tuples(queries.near_copies(spark, sample)) == expected


def test_edge_case_rows_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: brute_force.compute_simhash(row["text"])
        for row in make_edge_case_rows()
    }
    actual = collect_sorted_tuples(
        find_near_duplicates(create_corpus_df(spark, make_edge_case_rows())),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert {doc_id: value % 2**64 for doc_id, value, _ in actual} == fingerprints
    assert {
        doc_id: component for doc_id, _, component in actual
    } == brute_force.find_connected_components(fingerprints)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_tree_search_finds_all_neighbours_without_full_scan(monkeypatch, radius):
    fingerprints = np.array(generate_clustered_fingerprints())
    tree_ids = np.arange(len(fingerprints)) % 2
    comparison_counts = []
    forest = bk_tree.BkForest.build(
        tree_ids, fingerprints, np.arange(len(fingerprints))
    )
    hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left)) or hamming(left, right),
    )

    pairs = [
        pair
        for level in forest.search(tree_ids, fingerprints, radius)
        for pair in np.column_stack(level).tolist()
    ]
    same_tree = tree_ids[:, None] == tree_ids
    assert (
        sorted(pairs)
        == np.argwhere(
            same_tree & (hamming(fingerprints[:, None], fingerprints) <= radius)
        ).tolist()
    )
    assert sum(comparison_counts) < 0.7 * same_tree.sum()


def test_dense_cluster_is_split_into_bounded_trees_preserving_components(
    spark, no_broadcast
):
    fingerprints = dict(enumerate(generate_clustered_fingerprints()))
    settings = SimHashSettings(tree_size=24, shard_size=200)
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    expected = brute_force.find_connected_components(
        {doc_id: value % 2**64 for doc_id, value in fingerprints.items()}
    )
    assert (
        dict(
            collect_sorted_tuples(
                cluster_fingerprints(fingerprints_df, settings),
                "doc_id",
                "component_id",
            )
        )
        == expected
    )

    bucketed_df = _assign_buckets(
        fingerprints_df.dropDuplicates(["fingerprint"]).toDF("node", "fingerprint"),
        settings,
    )
    assert bucketed_df.groupBy("bucket").count().filter("count > 24").isEmpty()


def test_chain_and_star_components_are_labelled_by_min_node(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(500, leaf) for leaf in range(100, 200)]
        + [(900, 900)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(
        range(41), 0
    ) | dict.fromkeys([*range(100, 200), 500], 100)


def test_duplicate_and_null_ids(spark):
    result_df = find_near_duplicates(create_corpus_df(spark, make_duplicate_rows()))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(find_near_duplicates(create_corpus_df(spark, []))) == []
    )
