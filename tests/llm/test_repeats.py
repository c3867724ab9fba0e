"""Tests for suffix-array and FM-index deduplication against brute force."""

from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    run_sql_as_tuples,
    make_duplicate_rows,
)
from tests.support import collect_sorted_tuples
from trunkline.llm import queries, specs, stretches
from trunkline.llm.buffers import sizes_to_offsets
from trunkline.llm.fm_index import FmIndex, WaveletTree
from trunkline.llm.substring_dedup import remove_repeated_passages
from trunkline.llm.suffix_dedup import remove_repeated_bytes
from trunkline.llm.suffix_sort import rank_suffixes

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
OPERATORS = {
    "bytes": (remove_repeated_bytes, brute_force.without_repeated_bytes, 200),
    "words": (remove_repeated_passages, brute_force.without_earlier_passages, 50),
}


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 40]), min_size=8),
    st.integers(8, 90),
)
def test_suffix_ranks_match_sorted_order(fragments, depth):
    data = b"".join(fragments)
    prefixes = brute_force.sliding_windows(data, depth := min(depth, len(data)))
    sorted_prefixes = sorted(prefixes)
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abcd", min_size=1, max_size=25)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_consider_only_earlier_documents(passages):
    doc_ids, texts = zip(*passages, strict=True)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = sizes_to_offsets([len(text) for text in texts])

    def longest_match_length(suffix, query_doc_id):
        earlier_text = "|".join(
            text for doc_id, text in passages if doc_id < query_doc_id
        )
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    actual = FmIndex(symbols, offsets, np.array(doc_ids)).matching_statistics(
        symbols, offsets, np.array(doc_ids)
    )
    assert actual.tolist() == [
        longest_match_length(text[start:], doc_id)
        for doc_id, text in passages
        for start in range(len(text))
    ]


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert (
        WaveletTree(symbols).bits / len(symbols)
        < entropy + 1
        < np.log2(len(probabilities))
    )


def test_sample_repeated_bytes_match_brute_force(spark, sample, sample_rows):
    expected = brute_force.without_repeated_bytes(sample_rows, 200)
    assert collect_sorted_tuples(queries.repeated_bytes(spark, sample)) == [
        (*counts, brute_force.sha256(deduped_content))
        for *counts, deduped_content in expected
    ]


def test_sample_repeated_passages_match_reference_sql(spark, sample):
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample)
    ) == run_sql_as_tuples(specs.REPEATED_PASSAGES, sample)


@pytest.mark.parametrize("unit", OPERATORS)
def test_edge_case_rows_and_repeats_at_length_threshold(spark, no_broadcast, unit):
    operator, reference_fn, min_length = OPERATORS[unit]
    at_threshold, below_threshold = (
        (
            generate_text(seed, size)
            if unit == "words"
            else generate_text(seed, 99).encode().hex()[:size]
        )
        for seed, size in ((8, min_length), (9, min_length - 1))
    )
    separator = " " * (unit == "words")
    boundary_texts = [
        f"{marker}{separator}{text}{separator}{marker}"
        for text in (at_threshold, below_threshold)
        for marker in "<>"
    ]
    halves = [
        at_threshold[: len(at_threshold) // 2],
        at_threshold[len(at_threshold) // 2 :],
    ]
    rows = make_edge_case_rows() + [
        {"doc_id": 100 + index, "text": text}
        for index, text in enumerate(boundary_texts + halves)
    ]
    assert collect_sorted_tuples(
        operator(create_corpus_df(spark, rows), shard_bytes=50_000)
    ) == reference_fn(rows, min_length)


@pytest.mark.parametrize("unit", OPERATORS)
def test_frequent_passage_is_split_across_shards(spark, monkeypatch, unit):
    operator, reference_fn, min_length = OPERATORS[unit]
    passage = generate_text(0, 70)
    original_match = stretches._match_in_shards
    max_group_sizes = []

    def match_spy(distinct_df, *args):
        max_group_sizes.append(
            max(
                count
                for (count,) in collect_sorted_tuples(
                    distinct_df.groupBy("anchor").count(), "count"
                )
            )
        )
        return original_match(distinct_df, *args)

    monkeypatch.setattr(stretches, "_match_in_shards", match_spy)
    rows = make_document_rows(
        f"{generate_text(10 + n % 25, 40)} {passage} {generate_text(50 + n % 30, 40)}"
        for n in range(40)
    )
    assert collect_sorted_tuples(
        operator(create_corpus_df(spark, rows), stretches_per_anchor=4)
    ) == reference_fn(rows, min_length)
    assert len(max_group_sizes) == 2
    assert max(max_group_sizes) <= 4


def test_duplicate_and_null_ids(spark):
    docs_df = create_corpus_df(spark, make_duplicate_rows())
    num_bytes = len(generate_text(6, 60).encode())
    removed_bytes = collect_sorted_tuples(
        remove_repeated_bytes(docs_df), "doc_id", "n_removed"
    )
    assert removed_bytes == [
        (None, 0),
        (1, 0),
        (1, num_bytes),
        (1, num_bytes),
        (2, num_bytes),
    ]
    removed_words = collect_sorted_tuples(
        remove_repeated_passages(docs_df), "doc_id", "n_removed"
    )
    assert removed_words == [(None, 0), (1, 0), (1, 0), (1, 0), (2, 60)]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_accepts_empty_input_and_rejects_zero_min_length(spark, operator):
    assert collect_sorted_tuples(operator(create_corpus_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least"):
        operator(create_corpus_df(spark, []), 0)
