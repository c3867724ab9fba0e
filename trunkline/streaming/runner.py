"""Run streaming queries that write to tables with exactly-once semantics.

Spark replays an unfinished batch from its checkpoint with the same batch ID, and a table skips a load whose
label it has already written. Together these let a job stop at any point without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.session import session_settings
from trunkline.sources.folders import Folder
from trunkline.sources.tables import Load, Table, make_unique_label

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Unless the session configures a state store, use RocksDB so state stays off-heap and can exceed memory.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_SETTING: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted file system, the default checkpoint file manager runs several shell commands per file written.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session settings on startup, so only one query at a time may override them.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its target table, checkpointed in ``folder``.

    ``write_batch`` receives each batch and a label under which to write to ``table`` and any ``side_tables``.
    It must evaluate every partition, because Spark commits a batch's state as its partitions are computed.

    A running job must be the only writer to its tables. It lists their folders in the first batch and caches
    the listings, so stop it before anything else writes to them.
    """

    rows: DataFrame
    folder: str
    table: Table
    write_batch: Callable[[DataFrame, str], object]
    side_tables: Sequence[Table] = ()
    output_mode: str = "append"

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        The state partition count defaults to the shuffle partition count and is fixed on the first run.
        """
        spark = self.rows.sparkSession
        checkpoint_uri = self._checkpoint()
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            partial(self._store, {})
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _QUERY_START_LOCK, session_settings(
            spark, _get_default_settings(spark, checkpoint_uri) | partition_settings
        ):
            return writer.start(checkpointLocation=checkpoint_uri)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop. Intended for scheduled runs."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _checkpoint(self) -> str:
        """Return the URI of the checkpoint with recorded offsets, or a new URI if there is none.

        A query interrupted during its first checkpoint write leaves a checkpoint that Spark can never resume.
        """
        spark = self.rows.sparkSession
        checkpoint_root = Folder(spark, f"{self.folder}/checkpoint")
        for name in checkpoint_root.names():
            if Folder(spark, f"{checkpoint_root.uri}/{name}/offsets").names():
                return f"{checkpoint_root.uri}/{name}"
        # A new checkpoint restarts batch IDs at 0, so tables with existing loads would skip them as replays.
        if self._has_written(0):
            raise FileNotFoundError(
                f"{checkpoint_root.uri} is gone; restore it or start over in a new folder"
            )
        return f"{checkpoint_root.uri}/{make_unique_label('start')}"

    def _has_written(self, batch_id: int) -> bool:
        return any(
            table.has_load(_label(batch_id))
            for table in (self.table, *self.side_tables)
        )

    def _store(
        self, listing_cache: dict[Table, list[Load]], batch_df: DataFrame, batch_id: int
    ) -> None:
        with ExitStack() as stack:
            for table in (self.table, *self.side_tables):
                listing_cache[table] = stack.enter_context(
                    table.listed_once(listing_cache.get(table))
                )
            if self._has_written(batch_id):
                # A replayed batch skips completed writes, so force evaluation to commit its state.
                batch_df.count()
            self.write_batch(batch_df, _label(batch_id))


def _label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _get_default_settings(spark: SparkSession, checkpoint_uri: str) -> dict[str, str]:
    """Return the recommended streaming settings that are not already set on the session."""
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None) is None:
        settings |= _ROCKSDB_SETTINGS
    if checkpoint_uri.startswith("file:"):
        settings |= _MOUNTED_FOLDER_SETTINGS
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
