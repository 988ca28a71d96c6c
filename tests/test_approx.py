"""Approximate analyses meet their stated error bounds against exact brute-force answers."""

from __future__ import annotations

import duckdb

from changeflow.plans import streams as ST
from changeflow.plans import users as U


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW recent_changes AS SELECT * FROM read_parquet('{tables_dir}/recent_changes.parquet')")
    return con.execute(sql).fetchall()


def _within(est, exact):
    return abs(est - exact) <= 1 if exact < 10 else abs(est - exact) <= 0.1 * exact


def test_approx_distinct_editors_bound(spark, tables_dir):
    exact = {
        (s, h): n
        for s, h, n in _duck(
            tables_dir,
            """SELECT server_name, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600), count(DISTINCT "user")
               FROM recent_changes WHERE server_name IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL""",
        )
    }
    rows = U.approx_distinct_editors_job(spark, tables_dir).selectExpr(
        "server_name", "unix_seconds(hour_start) AS h", "est_users"
    ).collect()
    assert len(rows) == len(exact)
    assert all(_within(r.est_users, exact[(r.server_name, r.h)]) for r in rows)


def test_approx_users_per_minute_stream_bound(spark, tables_dir):
    exact = {
        m: n
        for m, n in _duck(
            tables_dir,
            """SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60), count(DISTINCT "user")
               FROM recent_changes WHERE "timestamp" IS NOT NULL GROUP BY ALL""",
        )
    }
    rows = ST.approx_users_per_minute_stream_job(spark, tables_dir).selectExpr(
        "unix_seconds(minute_start) AS m", "est_users"
    ).collect()
    assert len(rows) == len(exact)
    assert all(_within(r.est_users, exact[r.m]) for r in rows)


def test_size_change_quantiles_rank_bound(spark, tables_dir):
    deltas = {}
    for server, d in _duck(
        tables_dir,
        """SELECT server_name, CAST(length.new AS BIGINT) - CAST(length.old AS BIGINT) FROM recent_changes
           WHERE type = 'edit' AND length.old IS NOT NULL AND length.new IS NOT NULL""",
    ):
        deltas.setdefault(server, []).append(d)
    rows = U.size_change_quantiles_job(spark, tables_dir).collect()
    assert len(rows) == len(deltas)
    for r in rows:
        ds = deltas[r.server_name]
        n = len(ds)
        assert r.edits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(d < v for d in ds)
            at_or_below = sum(d <= v for d in ds)
            assert v in ds
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters_membership(spark, tables_dir):
    counts = dict(_duck(tables_dir, 'SELECT "user", count(*) FROM recent_changes WHERE "user" IS NOT NULL GROUP BY ALL'))
    total = sum(counts.values())
    got = {r.user: r.est_changes for r in U.heavy_hitter_users_job(spark, tables_dir).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(c - counts[u]) <= 0.001 * total for u, c in got.items())
