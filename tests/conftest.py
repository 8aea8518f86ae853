"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from marquee.schemas import TABLES
from marquee.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="marquee-tests")
    yield session
    session.stop()


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
