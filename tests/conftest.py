"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hailgrid.runtime.session import CHECKPOINT_DIR_KEY, session_builder
from hailgrid.runtime.skew import BROADCAST_BYTES_KEY, HOT_KEY_ROWS_KEY
from tests import odd_tables
from tests.builders import session_settings, write_tables

pytest.register_assert_rewrite("tests.compare")

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries a failed task once. Results must not depend on its time zone."""
    session = (
        session_builder("hailgrid-tests")
        .master("local[4, 2]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.ui.showConsoleProgress", False)
        # Much of the code runs only once in tests, so the optimizing JIT costs more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a sample dataset with enough trips for forecasting."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and salt every hot key."""
    thresholds = {
        BROADCAST_BYTES_KEY: -1,
        HOT_KEY_ROWS_KEY: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, thresholds):
        yield
