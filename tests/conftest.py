"""Shared fixtures for the Spark session and test datasets."""

from functools import cache

import pytest
from pyspark.sql import SparkSession

from logwarden.cli import QUERIES
from logwarden.operators.skew import HOT_KEY_ROWS_SETTING
from logwarden.sources.warehouse import Warehouse
from tests import odd_rows, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable auto-broadcast and treat 20 rows as a hot key."""
    overrides = {HOT_KEY_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    with support.settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample():
    return support.get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return support.write_folder(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return support.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result(spark):
    """Return a function that runs a named query on a folder and caches the result across tests."""
    return cache(lambda name, folder: QUERIES[name](spark, folder).toArrow())
