"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one shard.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth. Groups that
are still tied share a long prefix, which makes quicksort slow, so each is sorted with a blind trie. Inserting a
suffix takes a few bit tests and a single full comparison. Every step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trunkline.llm.buffers import sizes_to_offsets, pack_uint64_windows

KEY_BYTES = 8
SHALLOW_BYTES = 32
_COMPARISONS_PER_CHUNK = 4096
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def rank_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes at ``starts`` by their first ``depth`` bytes.

    Tied suffixes share the lowest rank of their group. Every suffix must be at least ``depth`` bytes long.
    """
    ranks = _multikey_quicksort(
        data, starts, min(SHALLOW_BYTES, depth - depth % KEY_BYTES)
    )
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied):
        ranks[tied] += _BlindTries(data, starts[tied], ranks[tied], depth).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank by three-way partitioning on random pivots. Only the equal partition advances to the next eight bytes."""
    keys_at = pack_uint64_windows(data)
    ranks = np.zeros(len(starts), np.int64)
    suffixes = np.random.default_rng(0).permutation(len(starts))
    keys = keys_at[starts[suffixes]].astype(np.uint64)
    partitions = (keys >> np.uint64(48)).view(np.int64)
    sizes = np.bincount(partitions)
    offsets = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    advanced = np.zeros(len(keys), bool)
    while len(suffixes):
        unsorted = (sizes > 1) & (depths < max_depth)
        is_active = unsorted[partitions]
        done = np.flatnonzero(~is_active)
        stale = np.flatnonzero(is_active & advanced)
        active = np.flatnonzero(is_active)
        ranks[suffixes[done]] = offsets[partitions[done]]
        keys[stale] = keys_at[starts[suffixes[stale]] + depths[partitions[stale]]]
        suffixes = suffixes[active]
        keys = keys[active]
        groups = (np.cumsum(unsorted) - 1)[partitions[active]]
        offsets = offsets[unsorted]
        depths = depths[unsorted]

        pivots = np.empty(len(offsets), np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        advanced = keys == pivot
        partitions = 3 * groups + (2 * (keys > pivot).view(np.int8) + advanced)
        sizes = np.bincount(partitions, minlength=3 * len(offsets))
        offsets = (
            offsets[:, None] + sizes.reshape(-1, 3).cumsum(axis=1)
        ).ravel() - sizes
        depths = (depths[:, None] + [0, KEY_BYTES, 0]).ravel()
    return ranks


class _BlindTries:
    """One Patricia trie per group of suffixes. Each internal node stores only the position of its branching bit.

    ``_links`` holds the root of each group, followed by two children per node. A link is either a node index or,
    for a leaf, the bitwise complement of a suffix index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ):
        _, first_leaves, self._groups = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._data = data
        self._starts = starts
        self._prefixes = sliding_window_view(data, depth)
        self._roots = len(first_leaves)
        self._nodes = 0
        self._all_bits = 8 * depth
        self._links = np.concatenate(
            [~first_leaves, np.zeros(2 * len(starts), np.int64)]
        )
        self._bits = np.zeros(len(starts), np.int64)

        pending = np.random.default_rng(0).permutation(
            np.delete(np.arange(len(starts)), first_leaves)
        )
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Rank each suffix within its group by counting the suffixes that branch left where it branches right."""
        ranks = np.zeros(len(self._starts), np.int64)
        left_counts = np.zeros(self._nodes, np.int64)
        suffixes = np.arange(len(self._starts))
        nodes = self._links[self._groups]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            branches = self._bit_of(suffixes, self._bits[nodes])
            np.add.at(left_counts, nodes, 1 - branches)
            ranks[suffixes] += branches * left_counts[nodes]
            nodes = self._links[self._roots + 2 * nodes + branches]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per link and return those still pending. Duplicates of a leaf are skipped."""
        leaves = ~self._links[
            self._descend(suffixes, np.full(len(suffixes), self._all_bits))
        ]
        bits = self._first_difference(suffixes, leaves)
        suffixes = suffixes[bits < self._all_bits]
        bits = bits[bits < self._all_bits]
        links, selected = np.unique(self._descend(suffixes, bits), return_index=True)

        nodes = self._nodes + np.arange(len(links))
        branches = self._bit_of(suffixes[selected], bits[selected])
        self._bits[nodes] = bits[selected]
        self._links[self._roots + 2 * nodes + branches] = ~suffixes[selected]
        self._links[self._roots + 2 * nodes + 1 - branches] = self._links[links]
        self._links[links] = nodes
        self._nodes += len(nodes)
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link where each suffix reaches a leaf or a node that branches at or beyond its bit limit."""
        links = self._groups[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = (
                self._roots
                + 2 * nodes
                + self._bit_of(suffixes[active], self._bits[nodes])
            )
        return links

    def _bit_of(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _first_difference(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the first differing bit position of each suffix pair, or the total bit count if they are equal."""
        bits = np.empty(len(suffixes), np.int64)
        for chunk_start in range(0, len(suffixes), _COMPARISONS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _COMPARISONS_PER_CHUNK)
            differences = (
                self._prefixes[self._starts[suffixes[chunk]]]
                ^ self._prefixes[self._starts[others[chunk]]]
            )
            byte_offsets = (differences != 0).argmax(axis=1)
            values = differences[np.arange(len(byte_offsets)), byte_offsets]
            bits[chunk] = np.where(
                values != 0, 8 * byte_offsets + _LEADING_ZEROS[values], self._all_bits
            )
        return bits
