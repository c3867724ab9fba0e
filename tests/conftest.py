"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST, DataFolder
from trunkline.session import build_session, session_settings

# The tests run hundreds of tiny queries, too short to benefit from the optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create the shared Spark session. Failed tasks are retried once, and results must not depend on its time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge cases: nulls, ties, duplicates, hot keys and malformed documents."""
    return DataFolder(tmp_path_factory.mktemp("awkward")).fill(
        **generate_edge_case_tables()
    )


@pytest.fixture
def data(spark: SparkSession, tmp_path: Path) -> DataFolder:
    """Return a data directory whose tables are empty until the test populates them."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast for the duration of the test."""
    with session_settings(spark, NO_BROADCAST):
        yield
