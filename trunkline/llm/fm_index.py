"""A compressed FM-index over the passages of one shard, used to compute matching statistics.

The index does not store the text. Its Burrows-Wheeler transform is stored in a frequency-shaped wavelet tree,
whose size in bits is close to the symbols' entropy. Matching statistics follow Ohlebusch, Gog and Kügel (2010):
run a backward search and, on a mismatch, shorten the match to the enclosing suffix array interval and retry.
All query passages are processed in lockstep.
"""

from dataclasses import dataclass

import numpy as np

from trunkline.llm.buffers import sizes_to_offsets

_SEPARATOR = 0
_ONE = np.uint64(1)


class FmIndex:
    """An FM-index in which passage ``p`` is ``symbols[offsets[p]:offsets[p + 1]]`` and belongs to ``owners[p]``.

    Symbols must be contiguous integers starting at 0. Matches never cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols + 1, offsets[1:], _SEPARATOR)
        suffix_array, self._shared = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._widened_low, self._widened_high = _find_nearest_smaller(self._shared)

        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        owner_ranks = owner_ranks.astype(np.min_scalar_type(len(owners)))
        self._first_owner = _RangeMinimum(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of the query passages.

        Passage ``p`` is matched only against indexed passages whose owner is less than ``owner_limits[p]``.
        """
        lengths = np.zeros(len(symbols), np.int64)
        starts, pos, rank_limits = (
            offsets[:-1],
            offsets[1:] - 1,
            np.searchsorted(self._owners, owner_limits),
        )
        low, high, match_length = (
            np.zeros_like(pos),
            np.full_like(pos, self._size),
            np.zeros_like(pos),
        )
        while (active := pos >= starts).any():
            starts, pos, rank_limits, low, high, match_length = (
                values[active]
                for values in (starts, pos, rank_limits, low, high, match_length)
            )
            new_low, new_high = self._transform.extend(symbols[pos] + 1, low, high)
            found = new_low < new_high
            found[found] = (
                self._first_owner.least(new_low[found], new_high[found])
                < rank_limits[found]
            )

            needs_retry = ~found & (match_length > 0)
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)[
                needs_retry
            ]
            low[needs_retry], high[needs_retry] = (
                self._widened_low[boundary],
                self._widened_high[boundary],
            )
            match_length[needs_retry] = self._shared[boundary]

            low[found], high[found] = new_low[found], new_high[found]
            match_length += found
            lengths[pos[found]] = match_length[found]
            pos -= ~needs_retry
        return lengths


class WaveletTree:
    """A wavelet tree for symbol rank queries. Every integer from 0 to the largest symbol must occur.

    Each node splits its symbol range to balance the occurrence counts, so frequent symbols have short paths.
    Each level is a single bit vector, with all left children of the previous level before the right children.
    """

    def __init__(self, symbols: np.ndarray):
        self._below = cum_counts = sizes_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        self._levels: list[_Level] = []
        while len(low):
            splits = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            goes_right = symbols >= np.repeat(
                splits, cum_counts[high] - cum_counts[low]
            )
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            sizes, is_internal = cum_counts[high] - cum_counts[low], high - low > 1
            target_offsets = np.where(
                is_internal, sizes_to_offsets(sizes * is_internal)[:-1], cum_counts[low]
            )
            source_offsets = np.concatenate(
                [sizes_to_offsets(side)[:-1] for side in np.split(sizes, 2)]
            )
            children = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                _Level(
                    _BitVector(goes_right),
                    splits,
                    target_offsets - source_offsets,
                    children,
                )
            )

            partitioned = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = partitioned[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]

    @property
    def bits(self) -> int:
        """The total size of all bit vectors, in bits."""
        return sum(level.vector.bits for level in self._levels)

    def extend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward-search step: map each bound to the count of smaller symbols plus the symbol's rank there."""
        extended = self._below.take([symbols, symbols + 1])
        # Extending the full range gives the symbol's own interval, so those queries skip the traversal.
        queries = np.flatnonzero(high - low < self._below[-1])
        symbols, nodes, bounds = (
            symbols.take(queries),
            np.zeros_like(queries),
            np.stack([low, high]).take(queries, 1),
        )
        for level in self._levels:
            goes_right = symbols >= level.splits.take(nodes)
            child = nodes + goes_right * len(level.splits)
            bounds = level.vector.rank(goes_right, bounds) + level.shifts.take(child)
            nodes = level.children.take(child)
            if len(at_leaf := (nodes < 0).nonzero()[0]):
                extended[:, queries.take(at_leaf)] = bounds.take(at_leaf, 1)
                active = (nodes >= 0).nonzero()[0]
                queries, symbols, nodes, bounds = (
                    arr.take(active, -1) for arr in (queries, symbols, nodes, bounds)
                )
            if not len(queries):
                break
        return extended[0], extended[1]


class _BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word."""

    def __init__(self, values: np.ndarray):
        self.bits = len(values)
        self._words = np.packbits(
            np.pad(values, (0, 64 - self.bits % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the bits before each position that equal the corresponding entry of ``values``."""
        word_idx = positions >> 6
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        ones = self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask
        )
        return np.abs(positions * ~values - ones)


@dataclass(frozen=True)
class _Level:
    """One level of a wavelet tree.

    ``splits`` holds the first symbol of each node's right child. ``shifts`` and ``children`` hold each child's
    position offset and its node index in the next level (-1 for a leaf).
    """

    vector: _BitVector
    splits: np.ndarray
    shifts: np.ndarray
    children: np.ndarray


class _RangeMinimum:
    """A sparse table for range minimum queries, storing the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            prev_minima = self._minima[level - 1]
            half = 2 ** (level - 1)
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each separator is treated as a distinct symbol. The LCP array has a -1 sentinel at both ends.
    """
    is_separator = text == _SEPARATOR
    keys = np.where(is_separator, np.cumsum(is_separator), text + len(text))
    rank_history = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty_like(suffix_array)
        ranks[suffix_array] = sizes_to_offsets(np.diff(keys[suffix_array]) > 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
        keys = ranks * len(text) + np.roll(ranks, -(2 ** len(rank_history)))
        rank_history.append(ranks.astype(np.int32))

    lcp = np.zeros(len(text) - 1, np.int64)
    for exponent, ranks in reversed(list(enumerate(rank_history))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * 2**exponent
    return suffix_array, np.concatenate([[-1], lcp, [-1]]).astype(np.int32)


def _find_nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next smaller values for every position except the first and last.

    These bound the surrounding run of greater or equal values, so values are resolved and removed in ascending order.
    """
    prev_smaller, next_smaller = np.zeros((2, len(values)), np.int32)
    positions = np.arange(1, len(values) - 1, dtype=np.int32)
    remaining = values[1:-1]
    while len(positions):
        is_min = remaining == remaining.min()
        run_starts = np.flatnonzero(np.diff(positions, prepend=np.int32(-1)) > 1)
        min_idx = np.flatnonzero(is_min)
        next_run = np.searchsorted(run_starts, min_idx, side="right")
        prev_smaller[positions[min_idx]] = positions[run_starts[next_run - 1]] - 1
        next_smaller[positions[min_idx]] = (
            positions[np.append(run_starts, len(positions))[next_run] - 1] + 1
        )
        positions = positions[~is_min]
        remaining = remaining[~is_min]
    return prev_smaller, next_smaller
