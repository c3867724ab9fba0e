"""Distributed connected components using graph contraction, for graphs too large for one machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import empty_dataframe
from trunkline.sources.workspace import materialize

_STEPS_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``left``, ``right``) with its ``component``, the smallest reachable ID.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Early iterations rank by
    node ID, which collapses a star immediately. Later ones use a random order, which shrinks any graph by a constant
    factor, so even a long chain needs only O(log n) iterations. The edges of a high-degree node are never
    collected into a single task.
    """
    merges = []
    edges = materialize(_normalise_edges(edges))
    while not edges.isEmpty():
        merges.append(materialize(_find_representatives(edges, step=len(merges))))
        for endpoint in ("left", "right"):
            edges = _relabel_nodes(
                edges,
                endpoint,
                merges[-1],
                spread_by="right" if endpoint == "left" else "left",
            )
        edges = materialize(_normalise_edges(edges))
    if not merges:
        return empty_dataframe(edges.sparkSession, "node bigint, component bigint")

    ranked_by_id_only = len(merges) <= _STEPS_BY_ID
    labels = merges.pop()
    for earlier_merge in reversed(merges):
        labels = materialize(
            _relabel_nodes(earlier_merge, "leader", labels, spread_by="node")
        )
    if not ranked_by_id_only:
        min_nodes = labels.groupBy("leader").agg(F.min("node")).toDF("node", "leader")
        labels = materialize(
            _relabel_nodes(labels, "leader", materialize(min_nodes), spread_by="node")
        )
    return labels.select("node", col("leader").alias("component"))


def build_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each component's smallest node to each of its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_child = roots != np.arange(len(nodes))
    return nodes[roots[is_child]], nodes[is_child]


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return ordered.filter(col("left") != col("right")).distinct()


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        rank = lit(0) if step < _STEPS_BY_ID else xxhash64(lit(step), node_column)
        return struct(rank.alias("rank"), col(node_column).alias("node"))

    candidate = least(build_sort_key("left"), build_sort_key("right"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("new_name")
    )
    joined = lookup_join(df, mapping, column, "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)
