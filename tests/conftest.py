"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_input_tables
from tests.odd_tables import STATIC_TABLES, EDGE_CASE_TABLES
from tripflow.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Use all cores and allow one retry per task to mimic a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample data, which comes in several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data folder of edge cases: nulls, NaN, duplicates, ties and boundary values."""
    return write_input_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Create a data folder with zones and models but no trips, requests or runs."""
    return write_input_tables(tmp_path_factory.mktemp("idle"), **STATIC_TABLES)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
