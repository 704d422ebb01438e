"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from reelrank.session import build_session, overriding
from reelrank.sources.csv_files import write_csv
from reelrank.sources.layouts import TABLE_LAYOUTS
from reelrank.sources.tables import read_table
from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose any reliance on the session time zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "reelrank-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession):
    """Disable automatic broadcast joins to simulate production-scale tables."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small, skewed tables with nulls, duplicates and edge-case strings."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def csv_dir(spark, messy_dir, tmp_path_factory) -> str:
    """Return a directory with the messy ratings, catalogue and tags as well-formed CSV files."""
    folder = str(tmp_path_factory.mktemp("csv"))
    for name, layout in TABLE_LAYOUTS.items():
        write_csv(read_table(spark, messy_dir, name), folder, layout)
    return folder
