"""Shared fixtures: a local Spark session and the folder of sample tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1, and `odd`, a small
copy of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from skycatalog.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", "skycatalog-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark) -> str:
    """The smallest sample folder."""
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd(spark) -> str:
    return os.path.join(data_dir(), "odd")
