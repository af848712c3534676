"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clientele.session import checkpoint_root, local_session

TABLES = ("customers", "conformities", "companies", "crawl", "images", "channels", "brands",
          "integrations", "job_results", "deals", "tickets", "tasks")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="clientele-tests")
    checkpoint_root(session)
    yield session


def norm(value):
    """Make Spark and DuckDB values comparable: maps, lists and numbers."""
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value.get("key"), list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return int(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
