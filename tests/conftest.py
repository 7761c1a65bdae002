"""Shared fixtures: one local Spark session and the stored tables."""

from __future__ import annotations

import os
import sys

import pytest

from reelhouse.session import build_session, work_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from the same places as this process.
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, sys.path))
    # The shared folder comes from spark.checkpoint.dir when the environment sets it;
    # otherwise work_dir creates and registers a local one.
    session = build_session("local[8]", "reelhouse-tests", 8)
    work_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
