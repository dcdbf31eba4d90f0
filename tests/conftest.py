"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.tables import TINY_LIMITS, generate_edge_case_tables, write_inputs

# The UTC+05:45 offset exposes date arithmetic that depends on the session time zone.
TIME_ZONE = "Asia/Kathmandu"

# Thousands of short jobs run fastest with quick JIT compilation and a small heap that is reused.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = spark.conf.getAll

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in spark.conf.getAll.items():
        if name not in original_conf:
            spark.conf.unset(name)
        elif value != original_conf[name]:
            spark.conf.set(name, original_conf[name])


@pytest.fixture
def tiny_limits(configure: Callable[[dict], None]) -> None:
    configure(TINY_LIMITS)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to 18 months of sample data for a small retail chain."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the 10x sample, which is large enough to make sketches approximate."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
