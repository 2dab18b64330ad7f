"""Shared fixtures: one local Spark session and the folders of generated test tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1 table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from seriesmart.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seriesmart-tests-")
    session = build_session(
        master="local[*]",
        app_name="seriesmart-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The folder of small tables with nulls, repeated rows and repeated keys, if present."""
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no table set with odd rows")
    return path
