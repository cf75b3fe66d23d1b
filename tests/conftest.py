"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from listenlake.session import build_session

TABLES = ("listen_events", "topic_messages", "lake_files", "stored_recommendations")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="listenlake-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listenlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="listenlake-case-")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 4)
    if hasattr(value, "as_tuple"):  # Decimal
        return round(float(value), 4)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False, float_slack: dict[int, float] | None = None):
    """Compare row lists as multisets (or in order); ``float_slack`` maps a column to an allowed difference."""
    a = normalize(actual)
    e = normalize(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    slack = float_slack or {}
    for ra, re_ in zip(a, e):
        if slack:
            ra = tuple(v for i, v in enumerate(ra) if i not in slack)
            re_ = tuple(v for i, v in enumerate(re_) if i not in slack)
        assert ra == re_, f"rows differ:\n  spark:  {ra}\n  duckdb: {re_}"
    if slack:
        for ra, re_ in zip(a, e):
            for i, tol in slack.items():
                assert abs((ra[i] or 0) - (re_[i] or 0)) <= tol, f"column {i}: {ra[i]} vs {re_[i]}"
