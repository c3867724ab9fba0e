"""Registry of the jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from trunkline.plans import (
    churn,
    conversations,
    dataset,
    endpoints,
    ingest,
    models,
    operations,
    recordings,
    recovery,
    retention,
    services,
    transcripts,
)
from trunkline.streaming import call_log, call_stats, intake, usage

_CUSTOMER_MODULES = (dataset, churn, operations, models)
_CALL_MODULES = (recordings, ingest, recovery, transcripts, retention, conversations)
_STREAMING_MODULES = (intake, call_stats, call_log, usage)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return discover_jobs(
        *_CUSTOMER_MODULES, *_CALL_MODULES, endpoints, services, *_STREAMING_MODULES
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job, module)
    }


def _is_job(member: object, module: ModuleType) -> bool:
    """Check for a public function defined in ``module`` with positional parameters ``spark`` and ``data_dir``."""
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    )
