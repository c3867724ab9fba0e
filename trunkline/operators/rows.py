"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode_outer,
)
from pyspark.sql.types import StructType

TOTAL = "TOTAL"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are pruned from the plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def deduplicate_rows(df: DataFrame, id_col: str, *columns: str | Column) -> DataFrame:
    """Select the ID and the given columns, and drop duplicates.

    Rows that share an ID are exact duplicates, so unused columns can be pruned before the shuffle.
    Map-side partial aggregation also removes duplicates, so heavy duplication does not cause skew.
    """
    return df.select(id_col, *columns).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_with_position(
    df: DataFrame,
    array_col: str | Column,
    output_col: str,
    position_col: str = "position",
) -> DataFrame:
    """Explode an array into one row per element, with the element's 1-based position.

    A plain explode makes Spark push a non-empty filter down to the scan, which would evaluate the array,
    and so parse its source document, three times. ``posexplode_outer`` avoids this.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, output_col)
    )
    return exploded_df.filter(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )


def count_rows(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per named DataFrame with its ``row_count``, which is 0 if it is empty."""
    return union_all(
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias(name_col), "row_count"
        )
        for name, df in tables.items()
    )


def count_rows_and_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return the ``row_count`` and number of distinct ``keys`` per ``table_name`` in a single aggregation."""
    names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), key, lit(True).alias("is_row"))
        for name, df in tables.items()
    )
    return (
        union_all([names_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(count("is_row").alias("row_count"), count_distinct(key).alias("keys"))
    )


def with_total_row(counts_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Add a ``TOTAL`` row to per-table row counts without recounting the tables."""
    totals_df = counts_df.rollup("table_name").agg(
        F.sum("row_count").alias("row_count"), *extra_aggregates
    )
    return totals_df.fillna({"table_name": TOTAL})
