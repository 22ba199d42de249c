"""Shared fixtures: one Spark session for all tests and a fresh lake per test."""

from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from forecourt import Lake, build_session
from forecourt.session import scoped_settings
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large UTC offset to catch code that depends on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temp directory so Python workers cannot import the library, as on a cluster without it installed.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.sandbox(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
