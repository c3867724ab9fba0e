"""File-based streaming sources, and helpers to replay a stored table as a stream, for example in a backfill."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trunkline.operators.sizing import estimate_size_bytes
from trunkline.sources.folders import Folder
from trunkline.sources.inputs import read_table, get_table_paths
from trunkline.sources.tables import SUCCESS_MARKER_OPTION, Load, Table
from trunkline.streaming.runner import StreamJob

# Number of micro-batches used to stream a small table. Large tables need more.
NUM_BATCHES = 3
_FILES_PER_CORE = 4
_MIN_BYTES_PER_CORE = 1024**2
_BYTES_PER_TASK = 256 * 1024**2

# By default Spark ignores a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a folder of incoming Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: str | StructType
    files_per_batch: int | None = None
    in_subfolders: bool = False

    def stream(self) -> DataFrame:
        """Read the folder as a streaming DataFrame, oldest file first."""
        return self.spark.readStream.schema(self.schema).load(
            self.path,
            "parquet",
            maxFileAge=_UNLIMITED_FILE_AGE,
            recursiveFileLookup=self.in_subfolders,
            **(
                {"maxFilesPerTrigger": self.files_per_batch}
                if self.files_per_batch
                else {}
            ),
        )

    def arrived(self) -> DataFrame:
        """Read the files currently in the folder as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=self.in_subfolders
        )


def create_table_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    without: Sequence[str] = (),
) -> FileStreamSource:
    """Create a streaming source for a table, excluding the ``without`` columns. Its path is stable across runs.

    A folder of files is read in place. A single file or a stored table cannot be, so the file, or each load,
    is staged once as smaller files under ``folder``. Later runs copy only new data.
    """
    schema = read_table(spark, data_dir, name).drop(*without).schema
    paths = get_table_paths(spark, data_dir, name)
    staging_path = f"{folder}/{name}_feed"
    input_path = f"{data_dir}/{name}.parquet"
    is_plain_folder = paths == [input_path] and not Folder(spark, input_path).is_file()
    if is_plain_folder and not Folder(spark, staging_path).names():
        source = FileStreamSource(spark, input_path, schema)
    else:
        # A table that was a single file when its stream started keeps using its staging folder.
        source_paths = (
            [f"{input_path}/{entry}" for entry in Folder(spark, input_path).names()]
            if is_plain_folder
            else paths
        )
        _StagingArea(spark, staging_path).take_in(source_paths, schema)
        source = FileStreamSource(spark, staging_path, schema, in_subfolders=True)

    max_files = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
    return replace(
        source,
        files_per_batch=min(
            math.ceil(len(source.arrived().inputFiles()) / NUM_BATCHES), max_files
        ),
    )


def backfill(job: StreamJob, *sources: FileStreamSource) -> DataFrame:
    """Run a job over all available source data, with state sized to the largest source, and return its table."""
    job.catch_up(max(_estimate_task_count(source.arrived()) for source in sources))
    return job.table.read()


class _StagingArea(Table):
    """Staged copies of files or loads, each split into enough files for several micro-batches."""

    def take_in(self, source_paths: Sequence[str], schema: StructType) -> None:
        with self.listed_once():
            for path in source_paths:
                label = hashlib.sha256(
                    Folder(self.spark, path).version().encode()
                ).hexdigest()
                if not self.has_load(label):
                    self.append(self.spark.read.schema(schema).parquet(path), label)

    def _write(self, df: DataFrame, load: Load) -> None:
        num_cores = min(
            self.spark.sparkContext.defaultParallelism,
            1 + estimate_size_bytes(df) // _MIN_BYTES_PER_CORE,
        )
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (NUM_BATCHES * num_cores))
        )
        writer.option(SUCCESS_MARKER_OPTION, True).parquet(self.path_of(load))


def _estimate_task_count(df: DataFrame) -> int:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(estimate_size_bytes(df) / _BYTES_PER_TASK))
