"""Tests for tokenization against the reference tokenizer and for packing against sequential best fit."""

import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, make_duplicate_rows
from tests.support import rows_of, collect_sorted_tuples
from trunkline.llm import packing, queries
from trunkline.llm.packing import best_fit, pack_documents, assemble_sequences
from trunkline.llm.tokens import Encoder

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def validate_and_get_sequences(packed_df, capacity):
    """Return each sequence's piece lengths, asserting that the pieces fit the capacity without gaps or overlaps."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        pieces_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*pieces, strict=True) for pieces in pieces_by_sequence.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return sorted(
        [length for _, length in pieces] for pieces in pieces_by_sequence.values()
    )


def pack_lengths(spark, lengths, capacity):
    pieces = pa.table(
        {"doc_id": range(len(lengths)), "piece": [0] * len(lengths), "length": lengths}
    )
    return validate_and_get_sequences(
        best_fit(spark.createDataFrame(pieces), capacity), capacity
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    fragments = [
        *"    \n\t\xa0\u3000\x1f\x85é請?.,|",
        "the",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    rng = Random(0)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
        for _ in range(2)
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_sample_packing_is_near_optimal(spark, sample, sample_rows, tokenizer_file):
    packed_df = queries.packed_pieces(spark, sample)
    expected = brute_force.tokenize_into_pieces(sample_rows, tokenizer_file, 2048)
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == expected
    assert (
        len(validate_and_get_sequences(packed_df, 2048))
        <= 1.015 * sum(piece[3] for piece in expected) / 2048
    )


def test_edge_case_and_duplicate_rows_round_trip_through_sequences(
    spark, tokenizer_file
):
    rows = make_edge_case_rows() + make_duplicate_rows()
    packed_df = pack_documents(
        create_corpus_df(spark, rows), tokenizer_file, capacity=256
    )
    validate_and_get_sequences(packed_df, 256)
    rows_with_id = [row for row in rows if row["doc_id"] is not None]
    assert collect_sorted_tuples(
        packed_df.filter("doc_id IS NOT NULL"), *PIECE_COLUMNS
    ) == brute_force.tokenize_into_pieces(rows_with_id, tokenizer_file, 256)
    assert not packed_df.filter("doc_id IS NULL").isEmpty()

    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for piece in rows_of(packed_df):
        assert (
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["ids"]
        )


def test_best_fit_assigns_each_piece_to_smallest_sufficient_gap(spark):
    assert pack_lengths(spark, [10, 8, 7, 7, 6, 4, 3, 3, 2], 10) == [
        [6, 4],
        [7, 3],
        [7, 3],
        [8, 2],
        [10],
    ]


def test_small_pieces_with_skewed_lengths_pack_in_few_supersteps(spark, monkeypatch):
    lengths = [7] * 1500 + Random(0).choices(range(1, 30), k=3000)
    original_superstep = packing._superstep
    calls = []
    monkeypatch.setattr(
        packing,
        "_superstep",
        lambda *args: calls.append(1) or original_superstep(*args),
    )
    sequences = pack_lengths(spark, lengths, 2048)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= brute_force.best_fit_decreasing(lengths, 2048) + 1
    assert len(calls) <= 20


def test_empty_input(spark, tokenizer_file):
    assert (
        collect_sorted_tuples(
            pack_documents(create_corpus_df(spark, []), tokenizer_file)
        )
        == []
    )
