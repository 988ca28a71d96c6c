"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparer.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys

import duckdb
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ["recent_changes", "feed_records", "event_lines", "sse_frames"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from changeflow.session import local_session

    s = local_session(cores="4", shuffle_partitions=8, app="changeflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sql_tables_dir(request):
    """Table sets for comparisons with SQL: a regular one and one with extra NULLs and repeats."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_tables_dir():
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums of floats depend on the order of addition; compare 9 significant digits.
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(t):
    return repr(t)


def spark_rows(df):
    """Collect a Spark result with timestamps as epoch microseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(sql: str, tables_dir: str, columns: list[str], timestamp_columns: set[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    sel = ", ".join(f'epoch_us("{c}") AS "{c}"' if c in timestamp_columns else f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {sel} FROM ({sql}) AS q").fetchall()
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same(df, sql: str, tables_dir: str, ordered_by: list[str] | None = None):
    """Compare a Spark result with the SQL that states it, as multisets, and optionally its order."""
    from pyspark.sql.types import TimestampType

    columns = df.columns
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    got = spark_rows(df)
    want = duck_rows(sql, tables_dir, columns, ts_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff_got = sorted(got, key=_key)
    diff_want = sorted(want, key=_key)
    for a, b in zip(diff_got, diff_want):
        assert a == b, f"first difference: {a} != {b}"
    if ordered_by:
        idx = [columns.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]


@pytest.fixture
def same():
    return assert_same
