"""Spark session creation and helpers for configuration, caching and concurrency."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    # Only applies when Python launches the JVM. Spark's 1 GB default is too small for writes in local mode.
    "spark.driver.memory": "4g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Without this, a small cached DataFrame keeps all its shuffle partitions, each producing a task and a file.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CACHE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("trunkline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block.

    Materializing the cache gives the optimizer accurate size statistics. Partitions on a lost executor are recomputed.
    With ``eager=False``, the first action materializes it. This saves a pass, but that action lacks the statistics.
    """
    with _CACHE_LOCK, session_settings(rows.sparkSession, _CACHE_COALESCE_SETTINGS):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[str, Item], Result],
    items: Mapping[str, Item],
) -> dict[str, Result]:
    """Run ``action(name, item)`` for all items concurrently, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name, item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
