"""Whole batches of texts as numpy arrays, for the work that operators do inside their tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trunkline.llm.columns import WHITE_SPACE

SLICE_BYTES = 2**19

# For each byte value, whether it can be part of a word.
NOT_WHITE_SPACE = bytes(chr(value) not in WHITE_SPACE for value in range(256))
LETTERS_AND_DIGITS = bytes(value > 127 or chr(value).isalnum() for value in range(256))

# 2**64 divided by the golden ratio, the usual multiplier for scrambling bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        limbs = (self.stops - self.starts + 7) >> 3
        word, limb = expand_run_indices(limbs)
        at = self.starts[word] + 8 * limb
        beyond_word = (8 * np.maximum(at + 8 - self.stops[word], 0)).view(np.uint64)
        sums = np.cumsum(
            mix_bits(
                mix_bits(pack_uint64_windows(self.data)[at] >> beyond_word)
                + limb.view(np.uint64)
            )
        )
        return np.diff(sums[np.cumsum(limbs) - 1], prepend=np.uint64(0))

    def numbers(self) -> np.ndarray:
        """A number from 0 for each word, the same for two words exactly if they are equal."""
        words_and_gaps = split_at_offsets(
            self.data,
            np.append(np.column_stack([self.starts, self.stops]), len(self.data)),
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Texts:
    """Text ``t`` is the bytes ``data[offsets[t]:offsets[t + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The UTF-8 bytes of a column of strings or bytes, in which null reads as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> WordSpans:
        """The longest runs of word bytes in each text."""
        inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        apart = np.ones(len(inside) + 1, bool)
        apart[1:-1] = inside[1:] != inside[:-1]
        apart[self.offsets] = True
        starts = np.flatnonzero(inside & apart[:-1])
        stops = np.flatnonzero(inside & apart[1:]) + 1
        return WordSpans(
            self.data, starts, stops, np.searchsorted(starts, self.offsets)
        )


def tokenize_lowercase(texts: pa.Array) -> WordSpans:
    """The words that classifiers see: runs of letters and digits, in lower case."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Texts.of(spaced).words(LETTERS_AND_DIGITS)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``column``, which bounds a task's working memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(sizes_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for first, stop in pairwise([*firsts.tolist(), len(batch)]):
            yield batch.slice(first, stop - first)


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between each two neighbouring offsets, as a column that shares the memory of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of several runs that lie end to end, its run and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def intervals_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in any of the half-open intervals."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, stops, 1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def find_marked_runs(
    marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest runs of marked positions within each text: its number, and their starts and stops in it."""
    apart = np.ones(len(marked) + 1, bool)
    apart[1:-1] = marked[1:] != marked[:-1]
    apart[offsets] = True
    starts = np.flatnonzero(marked & apart[:-1])
    stops = np.flatnonzero(marked & apart[1:]) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    return text, starts - offsets[text], stops - offsets[text]


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed
