"""Tests comparing each pipeline stage with a brute-force reference run on that stage's input."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, make_duplicate_rows
from tests.support import rows_of, collect_sorted_tuples, write_rows
from trunkline.llm.corpus import SCHEMAS, read_corpus_table
from trunkline.sources.workspace import materialize


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def get_word_counts(rows, source):
    return [
        len(brute_force.words(row["text"])) for row in rows if row["source"] == source
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_each_stage_is_consistent_with_brute_force(
    spark, sample, tokenizer_file, corpus
):
    edge_case_df = create_corpus_df(
        spark,
        make_edge_case_rows() + make_edge_case_rows()[-8:] + make_duplicate_rows()[-1:],
    )
    near_duplicates_df = create_corpus_df(
        spark, (row | {"doc_id": -row["doc_id"]} for row in make_edge_case_rows()[-2:])
    )
    sample_df = read_corpus_table(spark, sample, "documents")
    docs_df = (
        sample_df.union(near_duplicates_df.select(sample_df.columns))
        if corpus == "sample"
        else edge_case_df
    )
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample)))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    input_rows, filtered_rows, exact_deduped_rows, near_deduped_rows, mixed_rows = map(
        rows_of, outputs[:-1]
    )

    passing_rows = [
        row
        for row in input_rows
        if not brute_force.compute_quality_signals(row["text"])[-1]
    ]
    assert all(row in passing_rows for row in filtered_rows)
    assert len(filtered_rows) > 0.85 * len(passing_rows)

    docs_by_id = {
        row["doc_id"]: row for row in filtered_rows if row["doc_id"] is not None
    }
    assert ids(exact_deduped_rows) == [
        doc_id
        for doc_id, _, _, is_kept, _ in brute_force.find_exact_duplicates(
            docs_by_id.values()
        )
        if is_kept
    ]

    components = brute_force.find_connected_components(
        {
            row["doc_id"]: brute_force.compute_simhash(row["text"])
            for row in exact_deduped_rows
        }
    )
    assert ids(near_deduped_rows) == sorted(set(components.values()))
    assert len(near_deduped_rows) < len(exact_deduped_rows) < len(docs_by_id)

    assert all(row == docs_by_id[row["doc_id"]] for row in mixed_rows)
    assert not Counter(ids(mixed_rows)) - Counter(2 * ids(near_deduped_rows))
    for source, target in brute_force.compute_source_targets(near_deduped_rows).items():
        assert (
            abs(sum(get_word_counts(mixed_rows, source)) - target)
            <= max(get_word_counts(near_deduped_rows, source)) / 2 + 0.5
        )

    pieces = collect_sorted_tuples(
        outputs[-1], "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert pieces == brute_force.tokenize_into_pieces(mixed_rows, tokenizer_file, 2048)
    for token_bytes, checksum in collect_sorted_tuples(outputs[-1], "ids", "ids_crc32"):
        assert zlib.crc32(np.frombuffer(token_bytes, "<u2").astype("<u4")) == checksum


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for name in ("documents", "labels"):
        write_rows(tmp_path / f"{name}.parquet", SCHEMAS[name], [])
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
