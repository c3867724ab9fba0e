"""Broadcast and repartitioning decisions based on optimizer size estimates, without running a Spark job."""

from pyspark.sql import DataFrame

# Spark's default minimum file split size for a scan task.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from the size of its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row processing.

    Documents compress so well that a file of a few megabytes, which Spark reads in one task, can take
    seconds to parse. An input large enough to use half of the cores is returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES // 2
        else df
    )
