"""Shared Spark session and data locations for the tests.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 data sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tutorlake.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tutorlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.ui.enabled": "false",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.01"
