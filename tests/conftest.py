"""Shared fixtures: one local Spark session, the test-data folder and a
small hand-built set of extract tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.golden import write_golden_extracts


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopstar-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstar-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="shopstar-test-")


@pytest.fixture(scope="session")
def golden(spark: SparkSession) -> str:
    folder = tempfile.mkdtemp(prefix="shopstar-golden-")
    write_golden_extracts(spark, folder)
    return folder
