"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spintally.session import SETTINGS
from tests import odd_rows
from tests.huge import treated_as_huge

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with DST and a half-hour offset exposes time-zone-dependent results.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.driver.memory": "8g",
    # Jobs on small inputs finish before the optimising JIT compiler would pay off.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | _TEST_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample folders")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a dataset of 50,000 listens, large enough for model training."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """Return the path to a dataset of 500,000 listens, large enough to exceed sketch capacity."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write the edge-case tables from `odd_rows` and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.generate_tables().items():
        odd_rows.write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with treated_as_huge(spark):
        yield
