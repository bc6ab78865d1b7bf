from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from gearwatch.sources.datasets import OutputFolder
from tests.sessions import session_with_low_limits


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR instead of the built fleet",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    # Allow failed tasks one retry to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    return session_with_low_limits(spark)


@pytest.fixture(scope="session")
def smallest_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))
