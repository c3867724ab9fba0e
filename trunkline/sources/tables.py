"""Parquet tables that stay readable when a job is interrupted mid-write.

Each write, a *load*, goes to a new numbered subfolder and is committed only once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten or renamed, so this is also safe on object stores, and
nothing is deleted unless a run expires its own loads. A table supports one writer at a time.

Plain Parquet has no atomic replace, append or upsert, so this module adds the minimum that restartable
jobs need. A transactional table format, where available, would replace ``Table`` and ``KeyedTable``.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trunkline.operators.ranking import latest_per_key
from trunkline.operators.rows import empty_dataframe
from trunkline.session import run_concurrently
from trunkline.sources.entries import CatalogEntry
from trunkline.sources.folders import Folder, OwnedFolders
from trunkline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LOAD_NAME = re.compile(r"(\d{10})-(full|part)-([\w.-]+)")
_UP_TO_PREFIX = "up-to-"
_PUBLISHED_AS_PREFIX = "as-"


@dataclass(frozen=True)
class Load:
    """A single write. A full load supersedes all earlier loads; an incremental load adds to them."""

    number: int
    full: bool
    label: str

    @property
    def name(self) -> str:
        """The name of the load's folder."""
        return f"{self.number:010d}-{'full' if self.full else 'part'}-{self.label}"

    @classmethod
    def named(cls, name: str) -> "Load":
        """Parse a load from its folder name."""
        if not (match := _LOAD_NAME.fullmatch(name)):
            raise ValueError(f"{name!r} does not name a load of a table")
        return cls(int(match[1]), match[2] == "full", match[3])


class Table:
    """A table that supports atomic replace and append.

    With a ``schema``, the table reads as empty until its first load. Without one, the schemas of its
    loads are merged on read, so an append may add new columns or omit existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        owned: OwnedFolders | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own = owned
        self._listing: list[Load] | None = None
        self._known_finished: set[Load] = set()

    @contextmanager
    def listed_once(
        self, cached_listing: list[Load] | None = None
    ) -> Iterator[list[Load]]:
        """Cache the folder listing for the duration of a ``with`` block, assuming there is no other writer.

        The yielded list is updated with the loads written in the block. If nobody else has written since, the
        caller may pass it to its next block as ``cached_listing`` to skip listing the folder.
        """
        self._listing = self._started() if cached_listing is None else cached_listing
        try:
            yield self._listing
        finally:
            self._listing = None

    def loads(self) -> list[Load]:
        """Return the committed loads in the current snapshot, oldest first."""
        active_loads: list[Load] = []
        for load in filter(self._finished, reversed(self._started())):
            active_loads.append(load)
            if load.full:
                break
        return active_loads[::-1]

    def path_of(self, load: Load) -> str:
        """Return the path of a load's folder."""
        return f"{self._folder.uri}/{load.name}"

    def paths(self) -> list[str]:
        """Return the load paths of the current snapshot, or an empty list if the table has never been written."""
        return [self.path_of(load) for load in self.loads()]

    def read(self, without: str | None = None) -> DataFrame:
        """Read a snapshot of the table; later loads don't affect the returned DataFrame.

        A retryable step passes its own label as ``without``, so a retry sees the same input as the first attempt.
        """
        return self._rows([load for load in self.loads() if load.label != without])

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows written by the given loads."""
        paths = [self.path_of(load) for load in loads]
        if self._schema is None:
            if not paths:
                raise FileNotFoundError(f"no table at {self._folder.uri}")
            return self.spark.read.option("mergeSchema", True).parquet(*paths)
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._load(df, True, label)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` unless it already has a committed load."""
        if not self.loads():
            self.replace(df, "initial")

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` idempotently and return the rows stored under ``label``.

        Nothing is written if the label is already committed, so an interrupted job is safe to rerun.
        """
        existing_loads = self._labelled(label)
        return (
            self.read_loads(existing_loads[-1:])
            if existing_loads
            else self._load(df, False, label)
        )

    def compact(self) -> DataFrame:
        """Rewrite the current rows as one full load, so that a read is a plain scan of one folder again."""
        return self.replace(self.read(), "compacted")

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed, even if it was later superseded."""
        return bool(self._labelled(label))

    def follow(
        self,
        source: "Table",
        transform: Callable[[DataFrame], DataFrame],
        rebuild: bool = False,
    ) -> None:
        """Incrementally refresh this table from ``source`` using a row-wise ``transform``.

        Only new source loads are read, unless the source was replaced or ``rebuild`` is set. Each load's
        label records the last source load processed, so an interrupted run resumes from there.
        """
        source_loads, loads = source.loads(), self.loads()
        offset = (
            int(loads[-1].label.removeprefix(_UP_TO_PREFIX))
            if loads and loads[-1].label.startswith(_UP_TO_PREFIX)
            else 0
        )
        pending_loads = [
            load for load in source_loads if rebuild or load.number > offset
        ]
        if pending_loads:
            write = self.replace if pending_loads == source_loads else self.append
            write(
                transform(source.read_loads(pending_loads)),
                f"{_UP_TO_PREFIX}{pending_loads[-1].number}",
            )

    def publish(
        self, entry: CatalogEntry, schema: StructType, numbered: bool = False
    ) -> None:
        """Register the table in the catalog. Every later load updates the entry, whichever job writes it.

        If ``numbered`` is set or there are multiple loads, the entry has an additional ``load_no`` column.
        """
        Folder(
            self.spark,
            f"{self._folder.uri}/_published/{_PUBLISHED_AS_PREFIX}{quote(entry.name, safe='')}",
        ).create()
        paths = {load.number: self.path_of(load) for load in self.loads()}
        entry.show_loads(self._folder.uri, paths, schema, numbered or len(paths) > 1)

    def stored_paths(self) -> list[str]:
        """Return the paths of all loads still in storage, including superseded and uncommitted ones."""
        return [self.path_of(load) for load in self._started()]

    def expire(self, current_too: bool = False) -> list[str]:
        """Delete superseded and uncommitted loads owned by this run, and return the paths of those it doesn't own.

        Loads are deleted oldest first, so an interruption never restores an old version. Expiring a load also drops
        its label, so don't use this on tables whose appends may still be retried, such as those of a running stream.
        """
        retained_paths = [] if current_too else self.paths()
        self._known_finished.clear()
        expired_paths = [
            path for path in self.stored_paths() if path not in retained_paths
        ]
        skipped_paths = [
            path for path in expired_paths if not (self._own and self._own.delete(path))
        ]
        if skipped_paths:
            log.warning(
                "%d unneeded loads of %s were written by other runs and stay",
                len(skipped_paths),
                self._folder.uri,
            )
        return skipped_paths

    def _rows(self, loads: Sequence[Load]) -> DataFrame:
        return self.read_loads(loads)

    def _started(self) -> list[Load]:
        return (
            [Load.named(name) for name in self._folder.names()]
            if self._listing is None
            else self._listing
        )

    def _labelled(self, label: str) -> list[Load]:
        return [
            load
            for load in self._started()
            if load.label == label and self._finished(load)
        ]

    def _finished(self, load: Load) -> bool:
        if load not in self._known_finished and self._folder.holds(
            f"{load.name}/_SUCCESS"
        ):
            self._known_finished.add(load)
        return load in self._known_finished

    def _load(self, df: DataFrame, is_full: bool, label: str) -> DataFrame:
        load = Load(
            1 + max((load.number for load in self._started()), default=0),
            is_full,
            label,
        )
        if not _LOAD_NAME.fullmatch(load.name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if self._listing is not None:
            self._listing.append(load)
        if self._own:
            self._own.claim(Folder(self.spark, self.path_of(load)))
        self._write(df, load)
        if not self._finished(load):
            raise OSError(
                f"the output committer left no _SUCCESS marker in {self.path_of(load)}"
            )
        stored_df = self.spark.read.schema(df.schema).parquet(self.path_of(load))
        self._update_entries(stored_df.schema, is_full)
        return stored_df

    def _update_entries(self, schema: StructType, is_full: bool) -> None:
        for name in Folder(self.spark, f"{self._folder.uri}/_published").names():
            entry = CatalogEntry(
                self.spark, unquote(name.removeprefix(_PUBLISHED_AS_PREFIX))
            )
            if entry.source() == self._folder.uri:
                catalog_schema = entry.columns()
                existing_fields = (
                    []
                    if is_full
                    else [field for field in catalog_schema if field.name != "load_no"]
                )
                merged = {field.name: field for field in (*existing_fields, *schema)}
                self.publish(
                    entry,
                    StructType(list(merged.values())),
                    numbered="load_no" in catalog_schema.names,
                )

    def _write(self, df: DataFrame, load: Load) -> None:
        df.write.option(SUCCESS_MARKER_OPTION, True).parquet(self.path_of(load))


class KeyedTable(Table):
    """A table with one row per key, where an upsert writes only the changed rows.

    Changes are merged on read: the row with the highest ``newest_by`` values is kept, with ties broken
    by the latest load. The table is compacted automatically once it has ``MAX_OPEN_LOADS`` active loads.
    """

    DELETED = "is_deleted"
    MAX_OPEN_LOADS = 100
    _LOAD_NO = "load_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, f"{schema}, {self.DELETED} boolean, {self._LOAD_NO} bigint"
        )
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._newest_by = list(newest_by)

    def upsert(self, changes_df: DataFrame, label: str) -> DataFrame:
        """Insert or replace rows by key. Idempotent per label.

        ``changes_df`` must have one row per key. A row whose optional ``is_deleted`` is true deletes its key.
        """
        if len(self.loads()) >= self.MAX_OPEN_LOADS:
            self.compact()
        return self.append(changes_df, label)

    def _rows(self, loads: Sequence[Load]) -> DataFrame:
        """Return the current row for each key. Only upserted keys go through ranking."""
        df = self.read_loads([load for load in loads if load.full])
        if upsert_loads := [load for load in loads if not load.full]:
            changes_df = self.read_loads(upsert_loads)
            changed_keys_df = changes_df.select(
                *(col(key).alias(f"changed_{key}") for key in self._keys)
            )
            join_condition = [
                col(key).eqNullSafe(col(f"changed_{key}")) for key in self._keys
            ]
            if self._newest_by:
                changes_df = changes_df.unionByName(
                    df.join(changed_keys_df, join_condition, "left_semi")
                )
            latest_df = latest_per_key(
                changes_df, self._keys, [*self._newest_by, self._LOAD_NO]
            )
            active_df = latest_df.filter(~col(self.DELETED).eqNullSafe(True))
            df = df.join(changed_keys_df, join_condition, "left_anti").unionByName(
                active_df
            )
        return df.select(*self._columns)

    def _write(self, df: DataFrame, load: Load) -> None:
        super()._write(
            df.withColumn(self._LOAD_NO, lit(load.number).cast("bigint")), load
        )


def make_unique_label(prefix: str) -> str:
    """Return a unique label, so that the load is never skipped as a retry of an earlier one."""
    return f"{prefix}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Create or replace the table ``name`` in the output folder and return its stored rows."""
    spark = df.sparkSession
    path = f"{resolve_output_folder(spark, output)}/{name}"
    log.info("writing %s", path)
    return Table(spark, path).replace(df)


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str | None = None
) -> dict[str, DataFrame]:
    """Save several tables concurrently to one output folder using ``save_table``."""
    folder = resolve_output_folder(spark, output)
    return run_concurrently(
        spark, lambda name, df: save_table(df, name, folder), tables
    )
