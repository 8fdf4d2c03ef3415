"""Shared fixtures for the SparkSession, test data directories and temporary storage."""

import os

import pytest

from citylake.frames import create_local_df
from citylake.session import build_session
from citylake.storage.files import HadoopPath
from citylake.storage.series_store import GAUGE_TAGS, SeriesStore
from citylake.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "citylake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def folder(spark, tmp_path):
    return HadoopPath(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(folder):
    return SeriesStore(folder / "series", GAUGE_TAGS)
