"""Shared fixtures for the Spark session and landed tables."""

import os
from pathlib import Path

import pytest

from feedgate.session import build_session
from feedgate.sources.landed import SCHEMAS, load
from feedgate.storage import objects
from tests.awkward import write_edge_case_tables, write_table
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a large UTC offset to catch jobs that rely on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample():
    """Return sample tables with data quality issues typical of real feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return tables that consist mostly of edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Return empty tables with the declared schemas."""
    tables = Tables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_table(tables.path(name), name, [])
    return tables


@pytest.fixture
def table(spark, awkward):
    """Return a function that loads an edge-case table as a DataFrame."""
    return lambda name: load(spark, awkward.folder, name)


@pytest.fixture
def small_blocks(monkeypatch):
    """Split files at nearly every line to exercise the block boundaries of very large files."""
    monkeypatch.setattr(objects, "BLOCK_BYTES", 2)


@pytest.fixture
def out(tmp_path):
    """Return an output path that doesn't exist yet. It contains a space, as real paths may."""
    return str(tmp_path / "job output")
