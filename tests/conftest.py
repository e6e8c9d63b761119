"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from crawlgraph.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crawlgraph-tests-")
    session = build_session(master="local[4]", app_name="crawlgraph-tests", shuffle_partitions=4,
                            extra={"spark.sql.shuffle.partitions": "4",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("spark.crawlgraph.workDir", scratch + "/work")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root() + "/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="crawlgraph-test-")
