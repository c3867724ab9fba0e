"""Top-N selection and exact percentiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit to
    each input partition before the shuffle, so a skewed group is never sent to one task in full.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key."""
    return first_per_key(df, keys, [desc(name) for name in version_cols])


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the non-null counts that ``nearest_rank`` needs to a histogram with one row per group and value."""
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "_at_or_below": non_null_count.over(window),
            "_observations": non_null_count.over(full_window),
        }
    )


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate to the exact percentile: the smallest value with at least ``percent`` % of the group at or below it."""
    return F.min(
        when(
            col("_at_or_below") * 100 >= col("_observations") * percent, col(value_col)
        )
    )
