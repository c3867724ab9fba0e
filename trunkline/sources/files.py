"""File sources: list recordings, and read result documents from a directory tree or by URI."""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException
from itertools import batched, count
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    try_validate_utf8,
)

from trunkline.operators.remote import RateLimits, Throttle
from trunkline.session import register_pickle_by_value
from trunkline.sources.tables import Table
from trunkline.sources.workspace import generate_folder_path

register_pickle_by_value(__name__)

_FILE_ENTRY_SCHEMA = (
    "file_key string, is_folder boolean, size_bytes bigint, last_modified timestamp_ntz"
)
_ENTRIES_PER_BATCH = 10_000
_DOCUMENTS_PER_BATCH = 64
_TIMEOUT_SECONDS = 60
_OPEN_COST_BYTES = 64 * 1024
_BYTES_PER_TASK = 256 * 1024**2
# HTTP status codes for timeouts, throttling and transient server errors.
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)

DOWNLOAD_RATE_LIMITS = RateLimits(requests_per_second=math.inf)


def list_files_recursive(
    spark: SparkSession, root: str, bucket: str, prefix: str = ""
) -> DataFrame:
    """List the files under ``root`` whose relative path starts with ``prefix``, like an object store.

    Executors list one directory level at a time and never open a file. Spark's file sources are
    unsuitable because they hold the whole listing on the driver and skip empty files and names that start
    with a dot or an underscore. ``root`` is an absolute path or any unescaped URI that pyarrow can open.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for folder in (
            key for batch in batches for key in batch["file_key"].to_pylist()
        ):
            for entries in _iter_listing_pages(
                filesystem, f"{base_path.rstrip('/')}/{folder}"
            ):
                yield pa.record_batch(
                    {
                        "file_key": [folder + entry.base_name for entry in entries],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "last_modified": pa.array(
                            [entry.mtime for entry in entries], pa.timestamp("us")
                        ),
                    }
                )

    key = col("file_key")
    listing = Table(spark, generate_folder_path(spark), _FILE_ENTRY_SCHEMA)
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_key"))
    for depth in count():
        level_entries = listing.append(
            folders.mapInArrow(list_folders, _FILE_ENTRY_SCHEMA), f"depth-{depth}"
        )
        subfolders = level_entries.filter("is_folder").select(
            concat(key, lit("/")).alias("file_key")
        )
        subfolders = subfolders.filter(
            key.startswith(prefix) | lit(prefix).startswith(key)
        )
        if subfolders.isEmpty():
            break
        folders = subfolders.repartition(spark.sparkContext.defaultParallelism, key)
    return (
        listing.read()
        .filter(~col("is_folder") & key.startswith(prefix))
        .select(key, lit(bucket).alias("bucket"), "size_bytes", "last_modified")
    )


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` into one row of ``path``, ``landed_date``, ``content_bytes`` and ``content``.

    The date is parsed from the parent folder name, ``2024-10-31`` or ``anything=2024-10-31``. Empty and hidden
    files are included, and the content is null if it is not valid UTF-8. The tree is listed on the executors
    and the paths are repartitioned across them, so no single process holds the full listing.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for keys in batched(
            (key for batch in batches for key in batch["file_key"].to_pylist()),
            _DOCUMENTS_PER_BATCH,
        ):
            contents = [
                _read_bytes(filesystem, f"{base_path.rstrip('/')}/{key}")
                for key in keys
            ]
            yield pa.record_batch({"file_key": list(keys), "content": contents})

    listing = list_files_recursive(spark, root, bucket="")
    total_cost_bytes = (
        listing.agg(F.sum(col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost_bytes // _BYTES_PER_TASK
    )
    keys = listing.select("file_key").repartition(num_partitions, "file_key")
    path = concat(lit(f"{root.rstrip('/')}/"), "file_key")
    return keys.mapInArrow(read_files, "file_key string, content binary").select(
        path.alias("path"),
        regexp_extract(path, r"[/=](\d{4}-\d\d-\d\d)/[^/]*$", 1)
        .try_cast("date")
        .alias("landed_date"),
        length("content").cast("bigint").alias("content_bytes"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )


def read_uri(uri: str) -> str:
    """Read UTF-8 text from an HTTP(S) URL or any unescaped URI that pyarrow can open.

    Raises ``ConnectionError`` or ``TimeoutError`` for retryable failures.
    """
    if not uri.startswith(("https://", "http://")):
        return _read_bytes(*_resolve_filesystem(uri)).decode()
    try:
        with urlopen(uri, timeout=_TIMEOUT_SECONDS) as response:
            return response.read().decode()
    except (URLError, HTTPException) as error:
        if isinstance(error, HTTPError) and error.code not in _RETRYABLE_STATUS_CODES:
            raise
        raise ConnectionError(str(error)) from error


def download_transcripts(
    jobs: DataFrame,
    read_document: Callable[[str], str] = read_uri,
    pacing: RateLimits = DOWNLOAD_RATE_LIMITS,
) -> DataFrame:
    """Download the ``body`` of each distinct ``transcript_uri`` on the executors, recording failures in ``error``.

    Transient errors are retried using the retry limit and backoff configured in ``pacing``.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        throttle = Throttle(pacing.clock(), pacing, pacing.requests_per_second)
        partition_uris = (
            uri for batch in batches for uri in batch["transcript_uri"].to_pylist()
        )
        for uris in batched(partition_uris, _DOCUMENTS_PER_BATCH):
            outcomes = [list(throttle.attempts(read_document, uri))[-1] for uri in uris]
            yield pa.record_batch(
                {
                    "transcript_uri": list(uris),
                    "body": pa.array(
                        [outcome.result for outcome in outcomes], pa.string()
                    ),
                    "error": pa.array(
                        [outcome.error for outcome in outcomes], pa.string()
                    ),
                }
            )

    # Repartition explicitly: URI rows are so small that Spark would coalesce the I/O-bound work into a few tasks.
    num_partitions = jobs.sparkSession.sparkContext.defaultParallelism
    distinct_uris = (
        jobs.filter(col("transcript_uri") != "").select("transcript_uri").distinct()
    )
    repartitioned = distinct_uris.repartition(num_partitions, "transcript_uri")
    return repartitioned.mapInArrow(
        download_partition, "transcript_uri string, body string, error string"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as file:
        return file.read()


def _iter_listing_pages(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[Sequence[fs.FileInfo]]:
    """Yield a folder's entries in pages. Local listings are streamed; pyarrow fetches other listings in full."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for page in batched(entries, _ENTRIES_PER_BATCH):
                yield filesystem.get_file_info([entry.path for entry in page])
    else:
        yield from batched(
            filesystem.get_file_info(fs.FileSelector(folder)), _ENTRIES_PER_BATCH
        )
