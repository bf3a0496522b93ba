"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import setting
from waypost.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with an unusual UTC offset to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("waypost-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_ranges(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))
