"""Tests that results are unchanged when tasks fail after most of their work and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.support import collect_sorted_tuples
from trunkline.llm.packing import pack_documents
from trunkline.llm.substring_dedup import remove_repeated_passages

ROWS = make_edge_case_rows()[:-2]


@pytest.fixture(autouse=True)
def every_write_fails_once(monkeypatch):
    original_write = DataFrameWriter.parquet

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise ConnectionAbortedError

    def write_with_failure(writer, *args, **kwargs):
        original_write(
            writer._df.mapInArrow(fail_first_attempt, writer._df.schema).write,
            *args,
            **kwargs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_failure)


def test_substring_dedup_tolerates_task_retries(spark):
    assert collect_sorted_tuples(
        remove_repeated_passages(create_corpus_df(spark, ROWS))
    ) == brute_force.without_earlier_passages(ROWS, 50)


def test_packing_tolerates_task_retries(spark, tokenizer_file):
    packed_df = pack_documents(create_corpus_df(spark, ROWS), tokenizer_file)
    pieces = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert pieces == brute_force.tokenize_into_pieces(ROWS, tokenizer_file, 2048)
    assert len(set(collect_sorted_tuples(packed_df, "sequence_id", "offset"))) == len(
        pieces
    )
