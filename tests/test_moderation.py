"""Blocked accounts, revert risk, outages and stored sketches, on the test tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators.neighbours import with_next
from changeflow.plans import moderation as M
from changeflow.plans import outages as O
from changeflow.plans import sketches as S
from changeflow.schema import EVENT_SCHEMA, KAFKA_RECORD_SCHEMA

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T0 = int(START.timestamp())


def feed(spark, rows):
    """Records from (record second, event) pairs."""
    return spark.createDataFrame(
        [
            (None, json.dumps({"data": json.dumps(event)}).encode(), "sse-topic", 0, i, START + dt.timedelta(seconds=second), 0)
            for i, (second, event) in enumerate(rows)
        ],
        KAFKA_RECORD_SCHEMA,
    )


def test_blocked_user_changes_match_sql(spark, sql_tables_dir, same):
    same(M.blocked_user_changes_job(spark, sql_tables_dir), M.BLOCKED_USER_CHANGES_SQL, sql_tables_dir)


def test_blocks_meet_changes_of_the_hour_around_them(spark):
    def change(user, second):
        return {"type": "edit", "user": user, "title": "x", "timestamp": T0 + second}

    def block(title, second, action="block"):
        return {"type": "log", "log_type": "block", "log_action": action, "title": title, "user": "admin", "timestamp": T0 + second}

    events = [
        block("User:2001:DB8:1::2", 5000), change("2001:DB8:1::2", 1400), change("2001:DB8:1::2", 1399), change("2001:DB8:1::2", 8600),
        change("2001:DB8:1::2", 8601), change("2001:db8:1::2", 5000), block("no account", 5000), change("no account", 5000),
        block("User:ann", 5000, "unblock"), change("ann", 5000), block("User:admin", 5000), change(None, 5000), block(None, 5000),
    ]
    records = feed(spark, [(9000, e) for e in events])
    found = sorted((r.block_offset, r.offset, r.seconds_after) for r in M.blocked_user_changes(records, records).collect())
    assert found == [(0, 1, -3600), (0, 3, 3600), (10, 0, 0), (10, 6, 0), (10, 8, 0), (10, 10, 0), (10, 12, 0)]


def test_blocks_meet_changes_across_micro_batches_and_old_ones_are_forgotten(spark, tmp_path):
    from changeflow.sources.feed import FileFeed
    from changeflow.streaming import runner

    spark = M.one_feed_session(spark)

    def run(rows):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        source = FileFeed(str(tmp_path / "feed"))
        listed = M.blocked_user_changes(source.read_stream(spark), source.read_stream(spark), delay="1 minute")
        query = runner.start_files(listed, str(tmp_path / "list"), str(tmp_path / "checkpoint"), "parquet", runner.AVAILABLE_NOW)
        runner.run_to_end(query)
        kept = sum(state["numRowsTotal"] for progress in query.recentProgress[-1:] for state in progress["stateOperators"])
        return spark.read.schema(M.BLOCKED_CHANGES_SCHEMA).parquet(str(tmp_path / "list")).count(), kept

    def change(second):
        return second, {"type": "edit", "user": "ann", "timestamp": T0 + second}

    assert run([change(s) for s in range(50)])[0] == 0
    block = {"type": "log", "log_type": "block", "log_action": "block", "title": "User:ann", "timestamp": T0 + 60}
    assert run([(60, block), change(61)])[0] == 51
    found, kept = run([change(50_000), change(50_001)])
    assert found == 51 and kept <= 2


def test_feed_outages_match_sql(spark, sql_tables_dir, same):
    same(O.feed_outages_job(spark, sql_tables_dir), O.FEED_OUTAGES_SQL, sql_tables_dir)


def test_outages_with_changes_made_meanwhile(spark):
    rows = [(0, {}), (60, {}), (60, {}), (120.5, {"timestamp": T0 + 60}), (500, {"timestamp": T0 + 200}), (501, {"timestamp": T0 + 500})]
    found = [(r.silent_seconds, r.recovered_events) for r in O.feed_outages(feed(spark, rows)).orderBy("silence_start").collect()]
    assert found == [(60.5, 0), (379.5, 1)]
    assert O.feed_outages(feed(spark, rows[:1])).collect() == []


@pytest.mark.parametrize("values", [[], [5], [3, 1, None, 2, 2], random.Random(1).sample(range(10**6), 1000)])
def test_next_values_across_ranges(spark, values):
    found = with_next(spark.createDataFrame([(v,) for v in values], "v long").repartition(7), "v").collect()
    ordered = sorted(v for v in values if v is not None)
    assert sorted(((r.v, r.next) for r in found), key=lambda x: (x[0], x[1] or 10**9)) == list(zip(ordered, [*ordered[1:], None]))


def test_hourly_editors_from_stored_sketches(spark, sql_tables_dir, same):
    rolled = S.hourly_rollup_from_sketches_job(spark, sql_tables_dir)
    same(rolled.select("hour_start", "minutes", "exact_users"), S.HOURLY_EDITORS_SQL, sql_tables_dir)
    off = F.abs(F.col("est_users") - F.col("exact_users"))
    assert rolled.where(off > F.when(F.col("exact_users") < 10, 1).otherwise(F.col("exact_users") * 0.1)).count() == 0


def test_users_of_several_minutes_count_once(spark, tmp_path):
    rows = [{"timestamp": T0 + s, "user": u} for s, u in [(0, "ann"), (70, "ann"), (70, ""), (130, None), (3600, None)]]
    found = S.checked_rollup(spark.createDataFrame(rows, EVENT_SCHEMA), str(tmp_path / "minutes")).orderBy("hour_start").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 2, 2, 0.0), (1, 0, 0, None)]


def ranking_quality(rows):
    """The chance that a reverted edit has a higher score than another one."""
    good, bad = [r.score for r in rows if not r.reverted], [r.score for r in rows if r.reverted]
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))


def test_revert_risk_ranks_reverted_edits_first(spark, tables_dir):
    rows = M.revert_risk_job(spark, tables_dir).collect()
    assert sum(r.reverted for r in rows) >= 20 and all(0 <= r.score <= 1 for r in rows)
    assert ranking_quality(rows) >= 0.75


def test_revert_risk_sees_no_later_rows(spark, tables_dir):
    from changeflow.plans.common import events_table

    events = events_table(spark, tables_dir)
    whole = M.edits_with_history(events)
    middle = events.where(M.timestamp_issue().isNull()).selectExpr("cast(percentile(timestamp, 0.5) as long)").first()[0]
    early = M.edits_with_history(events.where(F.col("timestamp") <= middle))
    columns = ["meta_id", "timestamp", *M.RISK_FEATURES]
    assert whole.where(F.col("timestamp") <= middle).select(columns).exceptAll(early.select(columns)).count() == 0


def test_reverts_by_somebody_else_within_half_an_hour(spark):
    undo = "Undid revision 7"
    rows = [(0, "ann", "", "a"), (10, "ann", undo, "a"), (20, "bob", undo, "a"), (1821, "cy", undo, "a"), (0, "ann", "", "b"), (1801, "bob", undo, "b"), (5, None, "", "a")]
    events = [
        {"type": "edit", "server_name": "s", "title": page, "user": user, "comment": comment, "timestamp": T0 + second}
        | {"meta": {"id": f"{page}{second}", "dt": (START + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000Z")}}
        for second, user, comment, page in rows
    ]
    found = {r.meta_id: r.reverted for r in M.edits_with_history(spark.createDataFrame(events, EVENT_SCHEMA)).collect()}
    assert found == {"a0": True, "a10": True, "a20": False, "a1821": False, "b0": False, "b1801": False}
    assert M.revert_risk(spark.createDataFrame([], EVENT_SCHEMA)).collect() == []
