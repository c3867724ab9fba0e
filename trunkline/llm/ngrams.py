"""Hashed word n-gram and skip-gram features for the text classifiers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from trunkline.llm.buffers import tokenize_lowercase, mix_bits

# A shape lists the offsets of an n-gram's words relative to its first word.
NgramShape = tuple[int, ...]
WORD, PAIR, TRIPLE = (0,), (0, 1), (0, 1, 2)
SKIP_ONE, SKIP_TWO = (0, 2), (0, 3)

HASH_BITS = 28
_FILTER_SIZE = 2**20


def hash_ngrams(
    texts: pa.Array, shapes: Sequence[NgramShape]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id of every n-gram. A feature id packs the shape index and a hash."""
    words = tokenize_lowercase(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    results = []
    for shape_index, shape in enumerate(shapes):
        count = max(0, len(hashes) - shape[-1])
        ngrams = hashes[:count]
        for offset in shape[1:]:
            ngrams = mix_bits(
                mix_bits(ngrams + np.uint64(offset)) + hashes[offset : offset + count]
            )
        same_text = text_indices[:count] == text_indices[shape[-1] :]
        features = (mix_bits(ngrams[same_text]) >> np.uint64(64 - HASH_BITS)).view(
            np.int64
        ) | shape_index << HASH_BITS
        results.append((text_indices[:count][same_text], features))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


class Vocabulary:
    """A model's feature ids, indexed in sorted order."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._may_hold = np.zeros(_FILTER_SIZE, bool)
        self._may_hold[features % _FILTER_SIZE] = True

    def present(
        self, text_indices: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, vocabulary index) pairs for known features. A prefilter avoids most searches."""
        candidates = np.flatnonzero(self._may_hold[features & (_FILTER_SIZE - 1)])
        vocab_indices = np.searchsorted(self.features[:-1], features[candidates])
        in_vocab = self.features[vocab_indices] == features[candidates]
        return distinct_pairs(
            text_indices[candidates[in_vocab]], vocab_indices[in_vocab]
        )


def distinct_pairs(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text index, feature) pairs. Both values must be below 2 ** 31."""
    pairs = np.sort(text_indices << 32 | features)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & (2**32 - 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
