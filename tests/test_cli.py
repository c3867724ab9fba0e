"""Tests for the command-line interface."""

import time

import pytest

from tests.support import collect_sorted_tuples
from trunkline import cli
from trunkline.jobs import get_all_jobs


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(args)


def test_help_is_available_for_every_job(capsys):
    for args in ([], *([name] for name in get_all_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--approved-names" in capsys.readouterr().out


def test_prints_result(run, awkward, capsys):
    run("churn_rate_by_plan", awkward)
    assert "Basic" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, run, awkward, output):
    run(
        "endpoint_policy_decisions",
        awkward,
        "--prefix",
        "ow",
        "--approved-names",
        "own",
        "--save",
        output,
    )
    foundation_df = spark.read.parquet(output).filter("is_foundation")
    assert set(collect_sorted_tuples(foundation_df, "name", "action")) == {
        ("own", "KEEP")
    }


def test_run_time_defaults_to_now_and_can_be_overridden(spark, run, awkward, tmp_path):
    def run_and_get_timestamp(output_name, *options):
        run(
            "transcription_job_requests",
            awkward,
            "--save",
            str(tmp_path / output_name),
            *options
        )
        return int(
            spark.read.parquet(str(tmp_path / output_name))
            .first()
            .job_name.rsplit("_", 1)[1]
        )

    assert run_and_get_timestamp("now") == pytest.approx(time.time(), abs=120)
    assert (
        run_and_get_timestamp("given", "--run-time", "1970-01-01T02:00+01:00") == 3600
    )


def test_loads_client_from_module_and_attribute_path(spark, run, awkward, output):
    with pytest.raises(SystemExit):
        run("delete_ingested_jobs", awkward)
    service = "tests.test_services:ScriptedService"
    clock = "tests.test_services:SkippingClock"
    run(
        "delete_ingested_jobs",
        awkward,
        "--service",
        service,
        "--clock",
        clock,
        "--save",
        output,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output).select("status").distinct()
    ) == [("DELETED",)]
