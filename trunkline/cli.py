"""Command-line interface: ``python -m trunkline JOB DATA_DIR [options]``.

A job's keyword-only parameters become CLI options. A settings dataclass expands to one option per supported field.
"""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from inspect import Parameter
from typing import Any, get_origin

from pyspark.sql import DataFrame

from trunkline.jobs import get_all_jobs
from trunkline.session import build_session

Job = Callable[..., DataFrame]

# Keyword arguments passed to add_argument for each supported type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    timedelta: {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "metavar": "SECONDS",
    },
    tuple: {"nargs": "*", "metavar": "TEXT"},
    Callable: {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and show or save its result. ``jobs`` defaults to all jobs in the library."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trunkline").setLevel(logging.INFO)

    job = jobs[args.job]
    result_df = job(
        build_session(args.master), args.data_dir, **_build_job_kwargs(job, vars(args))
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trunkline", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", nargs="?", default=".", help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or show this many rows",
        )
        for option in _iter_job_options(job):
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: Parameter) -> None:
    if option.default is Parameter.empty:
        kwargs = {"required": True}
    elif option.name == "run_time":
        # Jobs never read their run time from the system clock, so the CLI supplies it.
        kwargs = {"default": datetime.now(UTC), "help": "default: now"}
    else:
        kwargs = {"default": option.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{option.name.replace('_', '-')}",
        **kwargs,
        **_get_argparse_kwargs(option.annotation),
    )


def _get_argparse_kwargs(kind: Any) -> dict[str, Any] | None:
    return _ARGPARSE_KWARGS_BY_TYPE.get(kind) or _ARGPARSE_KWARGS_BY_TYPE.get(
        get_origin(kind)
    )


def _get_cli_fields(settings: Any) -> list[dataclasses.Field]:
    """Return the dataclass fields whose types the CLI supports. Other fields keep their defaults."""
    return [
        field
        for field in dataclasses.fields(settings)
        if _get_argparse_kwargs(field.type)
    ]


def _parameters(job: Job) -> list[Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is Parameter.KEYWORD_ONLY
    ]


def _iter_job_options(job: Job) -> Iterator[Parameter]:
    for parameter in _parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in _get_cli_fields(parameter.default):
                default = getattr(parameter.default, field.name)
                yield parameter.replace(
                    name=field.name, annotation=field.type, default=default
                )
        else:
            yield parameter


def _build_job_kwargs(job: Job, parsed_args: Mapping[str, Any]) -> dict[str, Any]:
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parsed_args.items()
    }
    kwargs = {}
    for parameter in _parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: values[field.name]
                for field in _get_cli_fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = values[parameter.name]
    return kwargs
