"""Shared fixtures for Spark sessions and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickstrata.sources.tables import load
from tests.odd_tables import write_tables

TEST_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "2",
    # Use UTC+05:45 to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # The tests run many small queries, so favour fast JIT compilation over peak performance.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
    ),
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="module")
def spark_options() -> dict[str, str]:
    """Extra Spark configuration; test modules may override this fixture."""
    return {}


@pytest.fixture(scope="module")
def spark(spark_options, tmp_path_factory) -> Iterator[SparkSession]:
    """A local Spark session with its own checkpoint and warehouse directories."""
    dir_options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    builder = SparkSession.builder.master("local[8]")
    session = builder.config(
        map=TEST_OPTIONS | dir_options | spark_options
    ).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample dataset with enough users to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
