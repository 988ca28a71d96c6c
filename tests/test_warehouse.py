"""The feed warehouse: its tables against SQL, repeated and partial loads, and broken links."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changeflow.plans import warehouse as WH
from changeflow.plans.feed import feed_records
from changeflow.schema import KAFKA_RECORD_SCHEMA

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def contents(spark, root):
    """All rows of all tables, as text."""
    names = ["quarantine", "events", *WH.MEMBERS]
    return {name: sorted(map(repr, WH.table(spark, root, name).collect())) for name in names}


def test_matches_sql(spark, sql_tables_dir, same):
    same(WH.feed_warehouse_job(spark, sql_tables_dir), WH.FEED_WAREHOUSE_SQL, sql_tables_dir)


def test_loads_in_parts_and_again(spark, small_tables_dir, tmp_path, same):
    records, root = feed_records(spark, small_tables_dir), str(tmp_path / "warehouse")
    middle = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    WH.load_warehouse(records.where(F.col("timestamp") <= middle), root)
    first = contents(spark, root)
    WH.load_warehouse(records, root)
    both = contents(spark, root)
    assert all(set(first[name]) < set(both[name]) for name in ("events", "users", "pages"))  # keys stay
    same(WH.warehouse_summary(spark, root), WH.FEED_WAREHOUSE_SQL, small_tables_dir)
    WH.load_warehouse(records, root)
    assert contents(spark, root) == both


def test_odd_records(spark, tmp_path):
    # Events made up for the test.
    events = [
        {"meta": {"id": "a"}, "user": "", "server_name": "s", "title": "T", "comment": "second"},
        {"meta": {"id": "a"}, "user": "x", "server_name": "s", "title": "T", "comment": "first"},
        {"meta": {"id": "b"}, "user": None, "server_name": None, "title": "T"},
        {"meta": {"id": "c"}, "user": "X", "server_name": "s", "title": "t"},
        {"user": "nobody"},
    ]
    values = [json.dumps({"data": json.dumps(e)}).encode() for e in events] + [None, b"{"]
    seconds = [1, 0, 0, 0, 0, 0, 0]
    rows = [(None, v, "sse-topic", 0, i, NOON + dt.timedelta(seconds=s), 0) for i, (v, s) in enumerate(zip(values, seconds))]
    root = str(tmp_path / "warehouse")
    WH.load_warehouse(spark.createDataFrame([], KAFKA_RECORD_SCHEMA), root)
    assert {tuple(r) for r in WH.warehouse_summary(spark, root).collect()} == {
        ("quarantine", 0, None), ("events", 0, None), ("users", 0, 0), ("servers", 0, 0), ("pages", 0, 0)
    }
    WH.load_warehouse(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA), root)
    assert {tuple(r) for r in WH.warehouse_summary(spark, root).collect()} == {
        ("quarantine", 3, None), ("events", 3, None), ("users", 2, 2), ("servers", 1, 2), ("pages", 2, 2)
    }
    stored = {r.meta.id: r for r in WH.table(spark, root, "events").collect()}
    assert stored["a"].comment == "first" and stored["a"].user == "x"
    assert (stored["b"].user_key, stored["b"].server_key, stored["b"].page_key) == (None, None, None)
    reasons = {r.offset: (r.reason, r.raw) for r in WH.table(spark, root, "quarantine").collect()}
    assert reasons == {4: ("no_event_id", values[4]), 5: ("null_value", None), 6: ("bad_envelope", b"{")}

    # A second row for a key breaks the links to it.
    WH.table(spark, root, "servers").write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(f"{root}/servers")
    with pytest.raises(Exception, match="keys of events do not have one row in servers"):
        WH.warehouse_summary(spark, root).collect()
