"""JSON-lines and Server-Sent Events analyses."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changeflow.plans import lines as L
from changeflow.plans import sse as SS
from changeflow.sources.lines import read_json_inferred, read_lines_table


def test_json_lines_scan(spark, tables_dir, same):
    same(L.json_lines_scan_job(spark, tables_dir), L.JSON_LINES_SCAN_SQL, tables_dir)


def test_malformed_lines_partition_non_blank_lines(spark, tables_dir):
    lines = read_lines_table(spark, tables_dir)
    scanned = L.json_lines_scan(lines)
    bad = {r.line_id for r in L.malformed_lines_job(spark, tables_dir).collect()}
    assert bad, "the test file holds malformed lines"
    decoded = {r.line_id for r in scanned.where(F.col("id").isNotNull() | F.col("type").isNotNull()).collect()}
    assert not (bad & decoded)
    assert scanned.count() == lines.where(~F.col("line").rlike("^\\s*$")).count()


def test_lines_changes_by_server_counts_every_non_blank_line(spark, tables_dir):
    df = L.lines_changes_by_server_job(spark, tables_dir)
    non_blank = read_lines_table(spark, tables_dir).where(~F.col("line").rlike("^\\s*$")).count()
    rows = df.collect()
    assert sum(r["count"] for r in rows) == non_blank
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_lines_window_analyses_and_schema_report(spark, tables_dir):
    wa = L.lines_window_analyses_job(spark, tables_dir)
    kinds = {r.analysis for r in wa.select("analysis").distinct().collect()}
    assert kinds == {"changes_per_minute", "changes_by_type", "user_activity", "avg_size_change"}
    report = {r.path: r for r in L.lines_schema_inference_job(spark, tables_dir).collect()}
    assert "server_name" in report and report["server_name"].data_type == "string"
    assert "_corrupt_record" in report


@pytest.mark.parametrize(
    "job,sql",
    [
        (SS.sse_connection_summary_job, SS.SSE_CONNECTION_SUMMARY_SQL),
        (SS.sse_replays_job, SS.SSE_REPLAYS_SQL),
    ],
)
def test_sse_matches_sql(spark, tables_dir, same, job, sql):
    same(job(spark, tables_dir), sql, tables_dir)


def test_sse_ingest(spark, tables_dir, same):
    df = SS.sse_ingest_job(spark, tables_dir)
    same(df, SS.SSE_INGEST_SQL, tables_dir)
    for r in df.select("data", "event_type", "value").collect():
        assert json.loads(bytes(r.value).decode("utf-8")) == {"data": r.data, "event_type": r.event_type}


def test_sse_frame_parsing_edge_cases(spark):
    # Frames made up for the test: comment, split data, ping without data, CRLF, no space.
    frames = [
        (1, 1, ":ok"),
        (2, 1, 'event: message\nid: 1\ndata: {"id":1}'),
        (3, 1, 'data: {"id":\ndata: 2}'),
        (4, 1, "event: ping\ndata:"),
        (5, 1, 'event: other\r\ndata:{"id":3}'),
        (6, 1, "event:\ndata: x"),
    ]
    df = spark.createDataFrame(frames, "frame_id long, connection_id long, frame string").withColumn(
        "received_at", F.current_timestamp()
    )
    got = {r.frame_id: (r.data, r.event_type) for r in SS.sse_ingest(df).collect()}
    assert got == {
        2: ('{"id":1}', "message"),
        3: ('{"id":\n2}', "message"),
        5: ('{"id":3}', "other"),
        6: ("x", "message"),
    }


def test_inferred_and_fixed_schema_reads_agree_per_server(spark, tables_dir):
    from changeflow.plans import analyses

    inferred = {r.server_name: r["count"] for r in L.lines_changes_by_server_job(spark, tables_dir).collect()}
    scanned = L.json_lines_scan_job(spark, tables_dir)
    fixed = {r.server_name: r["count"] for r in analyses.changes_by_server(scanned).collect()}
    assert inferred == fixed


def test_inferred_read_with_repeated_keys_and_other_case(spark, tmp_path):
    # Lines made up for the test.
    path = tmp_path / "events.jsonl"
    path.write_text('{"user":"a","User":"b","length":{"old":1}}\n{"id":1,"id":2,"extra":1.5}\n\n{"user":"c","id":3}\n{"id":\n')
    rows = read_json_inferred(spark, str(path))
    assert sorted(rows.columns) == ["_corrupt_record", "extra", "id", "length", "user"]
    found = sorted((r.user or "", r.id or 0, r.extra or 0, r._corrupt_record or "") for r in rows.collect())
    assert found == [("", 0, 0, '{"id":'), ("", 2, 1.5, ""), ("a", 0, 0, ""), ("c", 3, 0, "")]


def test_captured_feed_run(spark, tables_dir, same):
    from changeflow.plans.capture import CAPTURED_FEED_RUN_SQL, captured_feed_run_job

    same(captured_feed_run_job(spark, tables_dir), CAPTURED_FEED_RUN_SQL, tables_dir)


def test_one_command_publishes_archives_and_counts(spark, tmp_path):
    from changeflow import cli
    from changeflow.streaming import feed_jobs

    # Captured feed text made up for the test: two events and a comment.
    folder = tmp_path / "captures" / "connection_id=1"
    folder.mkdir(parents=True)
    event = json.dumps({"id": 1, "type": "edit", "server_name": "s"})
    (folder / "part-1.txt").write_text(f"data: {event}\n\n:ok\n\nevent: message\ndata: {event}\n\n")
    out, feed = str(tmp_path / "out"), str(tmp_path / "feed")
    queries = cli.run(["--publish", str(tmp_path / "captures"), "--feed-path", feed, "-a", "-s", "--output", out, "--limit", "25"], spark)
    assert set(queries) == {"publish", "archive", "server_counts"}
    found = feed_jobs.read_results(spark, ["archive", "server_counts"], out).collect()
    assert sorted(map(tuple, found)) == [("capture_all", None, None, 2.0), ("server_counts", None, "s", 2.0)]
