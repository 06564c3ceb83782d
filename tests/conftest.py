"""Shared fixtures: one local Spark session for the test run and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablesmith-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablesmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("tablesmith.output.dir", f"{scratch}/output")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small() -> str:
    """The smallest scale: quick end-to-end runs of whole jobs."""
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{_data_root()}/odd"


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tablesmith-case-")
