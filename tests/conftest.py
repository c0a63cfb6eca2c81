"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from quarry.session import build_session

TABLES = [
    "hotel_records", "song_plays", "song_listens", "sales_dates", "sales_orders", "sales_order_lines",
    "student_info", "text_lines", "weblog_visits",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "quarry-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _key(row):
    return tuple((k, repr(x)) for k, x in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare row collections as multisets (or in order), floats to 1e-9 relative."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}\n{a[:5]}\n{e[:5]}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for (ka, va), (ke, ve) in zip(ra, re_):
            if ka == "f" or ke == "f":
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=1e-9, abs_tol=1e-12), (ra, re_)
            else:
                assert va == ve, (ra, re_)
