"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from lendwatch.sources.datamart import Datamart
from lendwatch.sources.scratch import CHECKPOINT_DIR_SETTING

# Each Hypothesis example runs a Spark job over many values, so a few examples are enough.
settings.register_profile(
    "spark", deadline=None, max_examples=8, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Sample tables small enough that many months are empty or missing a class or column."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Sample tables with about 1,500 applicants."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Sample tables large enough to test models against their accuracy targets."""
    return sample_folder("sf0.1")


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    return Datamart(spark, str(tmp_path / "mart"))
