"""Shared fixtures: one local Spark session for all tests, and the input datasets."""

import os
from pathlib import Path

import pytest

from gangway.session import SLICE_ROWS_SETTING, get_session, overriding
from gangway.sources.folders import Folder
from tests.builders import write_site_tables
from tests.odd_site import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_site():
    """Sample tables at a scale factor that covers every kind of row."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_site():
    """Sample tables at a scale factor large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    """Small tables of mostly edge cases: ties, boundary values, nulls and duplicates."""
    return write_site_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return write_site_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_slices(spark):
    """Treat a key with a few dozen rows as a hot key, so that small tables exercise skew handling."""
    with overriding(spark, {SLICE_ROWS_SETTING: "12"}):
        yield
