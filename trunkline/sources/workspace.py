"""Storage locations for results and intermediate tables, accessible to all executors."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from trunkline.session import cached, session_settings
from trunkline.sources.folders import Folder, OwnedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this setting, shuffle files remain on executor disks until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCRATCH_FOLDERS: ContextVar[OwnedFolders | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster a
    machine-local folder would lose data with its executor, so the missing setting is an error.
    """
    if configured_path := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_path.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trunkline-"))
    return context.getCheckpointDir()


def generate_folder_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new path in the shared folder."""
    return output or generate_folder_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared folder and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also gives the optimizer accurate size
    statistics and frees the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    path = generate_folder_path(spark)
    if scratch_folders := _SCRATCH_FOLDERS.get():
        scratch_folders.claim(Folder(spark, path))
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def leaves_only_its_result[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step to materialize its result and then delete the intermediate tables it materialized."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        scratch_folders = OwnedFolders()
        token = _SCRATCH_FOLDERS.set(scratch_folders)
        try:
            df = step(*args, **kwargs)
        finally:
            _SCRATCH_FOLDERS.reset(token)
        result_df = materialize(df)
        scratch_folders.delete_all()
        return result_df

    return wrapper


def split_into_batches(df: DataFrame, key: str, batch_size: int) -> Iterator[DataFrame]:
    """Hash-partition ``df`` by ``key`` and yield one or more batches of about ``batch_size`` rows.

    Each batch reads only its own partition's files.
    """
    spark = df.sparkSession
    path = generate_folder_path(spark)
    with cached(df):
        batch_id = pmod(xxhash64(key), lit(max(1, math.ceil(df.count() / batch_size))))
        df.withColumn("wave", batch_id).repartition("wave").write.partitionBy(
            "wave"
        ).parquet(path)
    for partition_name in Folder(spark, path).names() or [""]:
        yield spark.read.schema(df.schema).parquet(f"{path}/{partition_name}")
