"""Shared fixtures: one local Spark session, the table folder and a DuckDB
connection with every table registered as a view under its own name."""

from __future__ import annotations

import os

import pytest

from newsflow.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no table folder")
    return root


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", app_name="newsflow-tests", shuffle_partitions=4)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
