"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.runtime import build_session
from tests.support import write_dirty_tables

# Use the parallel GC for throughput, and vfork to speed up the chmod that Hadoop runs on every local file it writes.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallyhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Write a dirty copy of the sample tables: shuffled across files, with extra nulls, duplicates and non-finite values."""
    return write_dirty_tables(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(
    scope="session", params=["data_dir", "rough_dir"], ids=["sample", "rough"]
)
def tables(request) -> str:
    """Parametrise a test over the sample and dirty data directories."""
    return request.getfixturevalue(request.param)
