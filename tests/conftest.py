"""Shared fixtures for the Spark session and data directories."""

import os

import pyarrow.parquet as pq
import pytest

from marketbars.session import session_builder
from tests.odd_tables import write_edge_case_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC, to catch results that depend on the session time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite runs many small jobs, so use small memory pages and a larger JIT code cache.
        .config("spark.buffer.pageSize", "1m")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of realistic input tables, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small edge-case tables containing ties, duplicates and invalid values."""
    input_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(input_dir)
    return input_dir


@pytest.fixture
def out_dir(tmp_path):
    """Return a fresh output path containing characters that require URI escaping."""
    return str(tmp_path / "out 100%")


@pytest.fixture
def run(spark, tmp_path, out_dir):
    """Return a helper that writes input tables and returns a job's result. Tables persist across calls in a test."""

    def run_job(job, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        options = (
            {"out_dir": out_dir} if "out_dir" in (job.__kwdefaults__ or {}) else {}
        )
        return job(spark, str(tmp_path), **options)

    return run_job
