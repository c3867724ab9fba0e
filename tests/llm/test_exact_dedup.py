"""Test exact deduplication against SQL and brute-force references, including under frequent hash collisions."""

import pytest
from pyspark.sql.functions import col, length, xxhash64

from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    only_in_the_jvm,
    generate_text,
    run_sql_as_tuples,
    make_duplicate_rows,
)
from tests.support import collect_sorted_tuples
from trunkline.llm import queries, specs
from trunkline.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    content_defined_chunks,
    find_exact_copies,
)
from trunkline.sources.workspace import materialize


def test_sample_matches_reference_sql(spark, sample):
    with only_in_the_jvm():
        result_df = materialize(queries.exact_copies(spark, sample))
    assert collect_sorted_tuples(result_df) == run_sql_as_tuples(
        specs.EXACT_COPIES, sample
    )


@pytest.mark.parametrize(
    "chunk_hash", [xxhash64, lambda chunk: length(chunk) % 2], ids=["sound", "clashing"]
)
def test_edge_cases_match_brute_force(spark, no_broadcast, chunk_hash):
    result_df = find_exact_copies(
        create_corpus_df(spark, make_edge_case_rows()), chunk_hash
    )
    assert collect_sorted_tuples(
        result_df.drop("checksum")
    ) == brute_force.find_exact_duplicates(make_edge_case_rows())


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = generate_text(0, 8000)
    docs = create_corpus_df(spark, make_document_rows([text, "Foreword. " + text]))
    (_, original_chunks), (_, shifted_chunks) = collect_sorted_tuples(
        docs.select("doc_id", content_defined_chunks(col("text")).alias("chunks"))
    )
    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES
        for chunk in original_chunks[:-1]
    )
    assert (
        len(set(shifted_chunks) - set(original_chunks)) <= 2 < len(original_chunks) / 10
    )


def test_duplicate_rows_count_as_one_document(spark):
    result_df = find_exact_copies(create_corpus_df(spark, make_duplicate_rows()))
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 1, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(find_exact_copies(create_corpus_df(spark, []))) == []
