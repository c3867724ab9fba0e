"""Vectorised BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d
from a node can have matches within radius r only in the subtrees keyed d - r to d + r. All trees in a forest are
built and searched together, one level per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trunkline.llm.buffers import expand_run_indices

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BkForest:
    """BK-tree nodes sorted by their key in ``edges``: ``parent * 65 + distance``, or -1 for roots, which come first.

    ``trees`` holds the sorted tree IDs, one per root, and ``members`` holds the item that each node represents.
    """

    trees: np.ndarray
    edges: np.ndarray
    fingerprints: np.ndarray
    members: np.ndarray

    @classmethod
    def build(
        cls, tree_ids: np.ndarray, fingerprints: np.ndarray, members: np.ndarray
    ) -> "BkForest":
        """Build a forest by inserting ``fingerprints[i]`` into tree ``tree_ids[i]``."""
        unique_tree_ids, inserted, parents = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending, num_nodes = np.arange(len(tree_ids)), len(unique_tree_ids)
        order = [inserted]
        edges = [np.full(num_nodes, -1)]
        parent_rows = inserted[parents]
        while len(pending) > len(inserted):
            pending, parents, parent_rows = (
                np.delete(values, inserted)
                for values in (pending, parents, parent_rows)
            )
            edge_keys = parents * _NUM_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parent_rows]
            )
            new_edges, inserted, child = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            order.append(pending[inserted])
            edges.append(new_edges)
            parents, parent_rows = num_nodes + child, pending[inserted][child]
            num_nodes += len(new_edges)
        order = np.concatenate(order)
        return cls(
            unique_tree_ids, np.concatenate(edges), fingerprints[order], members[order]
        )

    def search(
        self, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding query indices and the members within ``radius``, level by level."""
        queries = np.flatnonzero(np.isin(tree_ids, self.trees))
        nodes = np.searchsorted(self.trees, tree_ids[queries])
        while len(queries):
            distances = hamming(fingerprints[queries], self.fingerprints[nodes])
            within_radius = distances <= radius
            yield queries[within_radius], self.members[nodes[within_radius]]

            start = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            stop = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            frontier_idx, child_offset = expand_run_indices(stop - start)
            queries = queries[frontier_idx]
            nodes = start[frontier_idx] + child_offset


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
