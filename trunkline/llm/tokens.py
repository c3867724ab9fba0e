"""Encode texts as token ids inside a Spark task, using a ``tokenizers`` definition."""

import json
import os
import string
from array import array
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trunkline.llm.buffers import Texts, split_at_offsets

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 40
# Bytes that can start a UTF-8 whitespace character: ASCII control codes, the space, and four multi-byte lead bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
)
# Byte-level BPE maps bytes that are not visible Latin-1 characters to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = [
    256 + _NON_PRINTABLE_BYTES.index(value) if value in _NON_PRINTABLE_BYTES else value
    for value in range(256)
]
_GET_ID = attrgetter("id")


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE always has a token boundary at the space before a word, and between a letter and following
    punctuation. Texts are therefore split at those boundaries and each distinct word is encoded once. Other
    tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._by_word = _splits_at_words(config)
        self._known = _WordEncodingCache(Tokenizer.from_str(tokenizer_json))

        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = ~_table(
            [*_WHITESPACE_LEAD_BYTES, *(content[0] for content in added_tokens)]
        )
        self._is_letter = _table(list(string.ascii_letters.encode()))
        self._may_cut = (
            _table(list(f"{string.punctuation} \n".encode()))
            & ~_table(list(b"".join(added_tokens)))
        ).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        if not self._by_word:
            encoded = Texts.of(
                pa.array(
                    map(self._known.encode_text, texts.to_pylist()), pa.large_binary()
                )
            )
            return encoded.data.view(np.uint32), encoded.offsets // 4

        text_buffer = Texts.of(texts)
        boundaries = self._cuts(text_buffer)
        words = split_at_offsets(text_buffer.data, boundaries).dictionary_encode()
        word_encodings = list(
            map(
                self._known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        encoded = Texts.of(
            pa.array(word_encodings, pa.large_binary()).take(words.indices)
        )
        return (
            encoded.data.view(np.uint32),
            encoded.offsets[np.searchsorted(boundaries, text_buffer.offsets)] // 4,
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        pos = 1 + np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(self._may_cut), bool)
        )
        is_boundary[pos] = (
            self._is_letter[data[pos - 1]]
            | (data[pos] == ord(" ")) & self._starts_word[data[pos + 1]]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)


class _WordEncodingCache(dict[bytes, bytes]):
    """Bounded cache from words to packed 32-bit token ids. Words are encoded on a cache miss."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.removeprefix(" ").strip(_LATIN_LETTERS):
            ids = self.encode_text(text)
        else:
            # Words of only Latin letters skip pre-tokenization, the dominant cost, and go straight to the BPE merges.
            ids = array(
                "I",
                map(
                    _GET_ID,
                    self._merge(word.decode("latin-1").translate(_BYTE_ALPHABET)),
                ),
            ).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def _table(byte_values: list[int]) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not model.get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            " " in token["content"] or token["content"].isalpha()
            for token in added_tokens
        )
    )
