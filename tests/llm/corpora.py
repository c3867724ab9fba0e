"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_schema, get_physical_plan
from trunkline.llm.corpus import SCHEMAS

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "anchor body checksum chunk count fingerprint hash kept key kind length offset rank row score shard size spans "
    "stratum taken target odd.name"
).split()


def generate_text(seed: int, word_count: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlüç", k=rng.randint(3, 8)))
        for _ in range(word_count)
    )


def make_document_rows(texts: Iterable[str | None], **columns: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build edge-case document rows.

    Covers nulls, blanks, unusual whitespace, non-Latin scripts, repetitive and very long texts, duplicates and
    extreme IDs.
    """
    shared_text = generate_text(1, 80)
    long_text = generate_text(2, 40_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "two\twords",
        "no\xa0break\u2003em\x1cfile\x85next \x00 ÀÉ İ",
        "請求書の金額が違います。" * 40,
        "😀 " * 150,
        "a" * 201,
        "ab " * 70,
        "x" * 9000,
        "say <|endoftext|> twice \n <|endoftext|>it's  done \xa0 \n",
        shared_text,
        shared_text,
        shared_text.replace(" ", "\n "),
        f"{generate_text(3, 30)} {shared_text} {generate_text(4, 30)}",
        f"{generate_text(5, 60)}\n# {generate_text(5, 60)} <>\n{generate_text(5, 60)}\n\n\n",
        long_text,
        f"{long_text[:-400]} and another ending",
    ]
    ids = [2**63 - 1, -(2**63), *range(len(texts) - 2, 0, -1)]
    sources = [None, "", "web", "Web", "é", "\U0001f600", "Ａ"]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": [None, "en"][i % 2],
            "source": sources[i % len(sources)],
        }
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]


def make_duplicate_rows() -> list[dict]:
    """Build rows covering a duplicate row, one ID with two texts, and duplicate text under a higher and a null ID."""
    first_text = generate_text(6, 60)
    second_text = generate_text(7, 60)
    pairs = [
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (2, first_text),
        (None, first_text),
    ]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame with the table's schema, plus conflicting column names that operators should ignore."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[table]))
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def run_sql_as_tuples(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(sql).fetchall())


@contextmanager
def only_in_the_jvm() -> Iterator[None]:
    """Fail if a Parquet write in this context uses Python execution, an RDD scan or a Cartesian or nested loop join."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        assert not re.search(
            "Python|InArrow|InPandas|ExistingRDD|Cartesian|NestedLoop",
            get_physical_plan(writer._df),
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield
