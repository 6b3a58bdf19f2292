"""Shared fixtures: one local Spark session for all tests, and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payledger.session import build_session, configured
from payledger.sources.store import Store
from tests.sessions import TEST_SESSION_CONFIG, WIDE_CLUSTER_CONFIG


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(TEST_SESSION_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def wide_cluster(spark) -> Iterator[None]:
    """Configure Spark so that small inputs exercise the code paths used for large tables."""
    with configured(spark, WIDE_CLUSTER_CONFIG):
        yield
