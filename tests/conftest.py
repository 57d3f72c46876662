"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests.support.awkward import LARGE_SCALE_CONF, make_edge_case_tables
from tests.support.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset with about 20,000 postings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset with nulls, ties, dangling references and one hot key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets otherwise unset session options for the duration of one test."""
    keys = []

    def set_option(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def split_hot_groups(configure: Callable[[str, str], None]) -> None:
    """Force the query plans used for very large tables."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(params=["sample", "awkward"])
def data(request: pytest.FixtureRequest) -> str:
    """Provide the sample dataset with default plans, then the edge-case dataset with skew-handling plans."""
    if request.param == "awkward":
        request.getfixturevalue("split_hot_groups")
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def folder_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes tables, given as lists of rows, to a new folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
