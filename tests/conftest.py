"""Shared pytest fixtures: the Spark session and the input data directories."""

import os
import shutil
from pathlib import Path

import pytest

from dwellflow.session import open_session
from tests.awkward_tables import awkward_tables
from tests.support import large_data_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Generated code is too short-lived in tests to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, ties, non-finite numbers, malformed JSON and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture
def awkward_copy(awkward_dir, tmp_path) -> str:
    """Writable per-test copy of the edge-case tables."""
    return str(shutil.copytree(awkward_dir, tmp_path / "tables"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
