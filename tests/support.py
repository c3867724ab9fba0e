"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.schemas import SCHEMAS
from trunkline.sources.tables import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def write_rows(path: Path, ddl: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    rows, schema = list(rows), arrow_schema(ddl)
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class DataFolder:
    """A directory containing all input tables, each initially empty."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self.fill(**dict.fromkeys(SCHEMAS, ()))

    def fill(self, **tables: Iterable[Mapping]) -> str:
        for name, rows in tables.items():
            write_rows(Path(self.path, f"{name}.parquet"), SCHEMAS[name], rows)
        return self.path


def make_ledger_rows(**columns: Sequence) -> list[dict]:
    """Build one ledger row per call from the column values, with sequential job names from ``call-000``."""
    return [
        {
            "job_name": f"call-{index:03d}",
            "transcript_json": "{}",
            "ingestion_timestamp": datetime(2024, 10, 1),
        }
        | dict(zip(columns, values, strict=True))
        for index, values in enumerate(zip(*columns.values(), strict=True))
    ]


def read_input_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (
        tuple(row.values())
        for row in rows_of(frame.select(*columns) if columns else frame)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output_table(frame: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Read a table written by the job that returned ``frame``."""
    return Table(frame.sparkSession, f"{output_dir}/{table_name}").read()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert frame.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(rows_of(frame), expected.to_pylist())


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a relative tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def with_read_count(frame: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read. Also supports streaming."""
    rows_read = frame.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(count_rows, frame.schema), rows_read


def _sort_key(row: Mapping) -> list[str]:
    items_floats_last = sorted(
        row.items(), key=lambda item: (isinstance(item[1], float), item[0])
    )
    return [
        f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for _, value in items_floats_last
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
