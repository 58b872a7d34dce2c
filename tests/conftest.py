"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from hazecast.session import build_session
from tests.brute_force import BruteForce
from tests.odd_rows import build_edge_case_tables
from tests.support import load_table, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # Limit the JIT to C1: C2 compilation costs more than it saves on hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hazecast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with enough rows for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory) -> str:
    """Directory of the smallest sample tables with edge-case rows appended."""
    base_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    tables = {
        name: load_table(base_dir, name) + edge_rows
        for name, edge_rows in build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def brute_force(mixed_dir) -> BruteForce:
    return BruteForce(mixed_dir)
