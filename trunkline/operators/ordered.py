"""Row numbers and running aggregates over groups of any size, up to a whole table.

A window function sorts each group in a single task. This module instead range-partitions the rows into
blocks of roughly equal size. Boundaries fall between groups where possible, so only large groups are split.
Each block evaluates the window independently, and each segment of a split group is then combined with a
*carry*: the aggregate of the preceding segments.

Boundaries are computed up front, so a row's block depends only on the row itself. The result is exact for
any choice of boundaries, and task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    from_json,
    get,
    least,
    lit,
    rank,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import WindowSpec

from trunkline.functions.measures import zero_if_null

ROWS_PER_BLOCK = 4_000_000
MAX_BLOCKS = 50_000
_SMALL_BLOCK_ROWS = 50_000
_SAMPLES_PER_BLOCK = 200
_MAX_SAMPLES = 1_000_000
_BLOCK = "_block"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Ordering:
    """An ascending ``PARTITION BY group_by ORDER BY order_by`` specification and its block boundaries.

    ``cuts`` holds the boundary sort keys as JSON, and ``split_groups`` the hashes of groups that span one.
    ``has_crowded_key`` indicates skew: the rows of a single sort key may fill a block.
    """

    group_by: tuple[str, ...]
    order_by: tuple[str, ...]
    drop_copies: bool
    key_type: StructType
    cuts: tuple[str, ...]
    split_groups: frozenset[int]
    has_crowded_key: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
        *,
        drop_copies: bool = False,
        rows_per_block: int = ROWS_PER_BLOCK,
    ) -> "Ordering":
        """Compute evenly spaced block boundaries from a bounded sample of the sort columns of ``df``.

        This scans ``df``, so pass the cheapest DataFrame with the same key distribution as the one to be
        ordered, such as the table before any join. With ``drop_copies``, rows are deduplicated on the sort
        columns, which saves the shuffle of a separate deduplication step.
        """
        keys_df = df.select(*group_by, *order_by)
        row_count = keys_df.count()
        num_blocks = _estimate_block_count(
            row_count, rows_per_block, df.sparkSession.sparkContext.defaultParallelism
        )
        sample_size = min(row_count, _MAX_SAMPLES, num_blocks * _SAMPLES_PER_BLOCK)
        sample = _sample_sort_keys(keys_df, group_by, sample_size / max(row_count, 1))

        # Align a boundary with the start of its group if that is less than a quarter of a block earlier.
        step = max(1, math.ceil(len(sample) / num_blocks))
        boundaries = []
        split_groups = set()
        has_skewed_key = False
        for index in range(step, len(sample), step):
            lookback_index = index - math.ceil(step / 4)
            if sample["_group"][lookback_index] == sample["_group"][index]:
                boundaries.append(sample["_key"][index].as_py())
                split_groups.add(sample["_group"][index].as_py())
                has_skewed_key |= (
                    sample["_key"][lookback_index] == sample["_key"][index]
                )
            else:
                boundaries.append(sample["_group_start"][index].as_py())
        return cls(
            tuple(group_by),
            tuple(order_by),
            drop_copies,
            keys_df.schema,
            tuple(boundaries),
            frozenset(split_groups),
            has_skewed_key,
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add each row's block ID, the number of boundaries at or before its key, using binary search."""
        sort_key = struct(*self.group_by, *self.order_by)
        block_id = col(_BLOCK)
        df = df.withColumn(_BLOCK, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = get(
                from_json(lit(f"[{midpoints}]"), ArrayType(self.key_type)), block_id
            )
            df = df.withColumn(
                _BLOCK, 2 * block_id + when(midpoint <= sort_key, 1).otherwise(0)
            )
        return df


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, as a bigint."""
    return with_running_sum(df, ordering, lit(1), output_col)


def with_running_sum(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row. Nulls count as 0."""
    return _with_running_aggregate(
        df,
        ordering,
        asc,
        F.sum,
        zero_if_null(value),
        output_col,
        lambda a, b: a + zero_if_null(b),
    )


def with_following_min(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum non-null ``value`` over the current and following rows of each group."""
    return _with_running_aggregate(df, ordering, desc, F.min, value, output_col, least)


def _with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    direction: Callable[[str], Column],
    aggregate: Callable[[Column], Column],
    value: Column,
    output_col: str,
    merge_carry: Callable[[Column, Column], Column],
) -> DataFrame:
    segment_keys = [*ordering.group_by, _BLOCK]
    segment_window = Window.partitionBy(*segment_keys).orderBy(
        *map(direction, ordering.order_by)
    )

    # Duplicates always land in the same block, so deduplicate before repartitioning if a key is skewed.
    deduplicate_first = ordering.drop_copies and ordering.has_crowded_key
    carry_input_df = ordering.with_block(df.distinct() if deduplicate_first else df)
    partitioned_df = carry_input_df.repartitionById(len(ordering.cuts) + 1, _BLOCK)
    if ordering.drop_copies and not deduplicate_first:
        carry_input_df = partitioned_df = _deduplicate_ordered(
            partitioned_df, segment_window
        )

    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = partitioned_df.withColumn(
        output_col, aggregate(value).over(running_window)
    )
    if not ordering.split_groups:
        return partial_df.drop(_BLOCK)

    group_window = Window.partitionBy(*ordering.group_by).orderBy(direction(_BLOCK))
    carry = aggregate(col("_total")).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Every segment of a split group is adjacent to a boundary, so at most 2 * MAX_BLOCKS rows are broadcast.
    carry_df = (
        carry_input_df.filter(
            _group_hash(ordering.group_by).isin(sorted(ordering.split_groups))
        )
        .groupBy(*segment_keys)
        .agg(aggregate(value).alias("_total"))
        .select(struct(*segment_keys).alias("_piece"), carry.alias("_carry"))
    )
    joined_df = partial_df.join(
        broadcast(carry_df), struct(*segment_keys) == col("_piece"), "left"
    )
    return joined_df.select(
        *df.columns, merge_carry(col(output_col), col("_carry")).alias(output_col)
    )


def _deduplicate_ordered(df: DataFrame, window: WindowSpec) -> DataFrame:
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _estimate_block_count(row_count: int, rows_per_block: int, num_cores: int) -> int:
    """Estimate the block count. Given enough rows, use up to four per core so one split group can use all cores."""
    blocks_for_balance = min(4 * num_cores, row_count // _SMALL_BLOCK_ROWS)
    return min(
        MAX_BLOCKS,
        max(num_cores, blocks_for_balance, math.ceil(row_count / rows_per_block)),
    )


def _sample_sort_keys(
    keys_df: DataFrame, group_by: Sequence[str], fraction: float
) -> pa.Table:
    """Return a sorted sample of keys, each with its group's hash and start key (null order columns)."""
    sample_df = keys_df.sample(fraction, seed=0).withColumns(
        {
            "_key": to_json(struct(*keys_df.columns), _LOSSLESS_JSON_OPTIONS),
            "_group_start": to_json(struct(*group_by), _LOSSLESS_JSON_OPTIONS),
            "_group": _group_hash(group_by),
        }
    )
    return sample_df.toArrow().sort_by(
        [(name, "ascending") for name in keys_df.columns], null_placement="at_start"
    )


def _group_hash(group_by: Sequence[str]) -> Column:
    return xxhash64(lit(0), *group_by)
