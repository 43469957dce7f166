"""Shared fixtures: a Spark session and sample, edge-case and empty versions of the input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import write_tables
from tillsight.plans.joins import BROADCAST_LIMIT_SETTING
from tillsight.session import build_session, override_session_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="folder of TEST_DATA_DIR to run jobs on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Fail any join that the optimizer reduces to a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillsight tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    return _sample_data_dir(request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_ROWS, ())
    )


@pytest.fixture
def nothing_fits_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small tables exercise the large-table code paths."""
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_session_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        request.getfixturevalue("nothing_fits_broadcast")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which can hide bugs by running a shuffle as one task."""
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
