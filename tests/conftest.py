"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from bizlens.session import build_session

RAW_TABLES = [
    "page_events", "visitors", "page_catalog", "pizza_lines", "courier_trips", "pizza_recipes",
    "plan_changes", "weekly_raw", "basket_lines", "product_catalog", "interest_raw",
    "interest_map", "campaigns", "bank_transactions", "bank_allocations", "bank_regions",
    "orders", "lineitem", "part", "customer", "nation", "region",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="bizlens-test-")
    session = build_session("local[*]", 8, "bizlens-tests",
                            extra={"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None
                  else 0) if not isinstance(x, (tuple, list)) else (False, "t", str(x))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got_cols = list(rel.columns)
    assert got_cols == columns, f"oracle columns {got_cols} != {columns}"
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(actual, expected, columns):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {x} != {y} ({columns})"


def check_against_sql(df, con, sql):
    columns = df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, columns), columns)
