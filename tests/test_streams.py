"""Streams give the batch results; late data, retries and empty batches behave as documented."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from changeflow import cli
from changeflow.plans import analyses as A
from changeflow.plans import streams as ST
from changeflow.schema import EVENT_SCHEMA
from changeflow.sources.tables import folder_stream
from changeflow.streaming import feed_jobs, runner
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.sinks import changelog_writer, read_changelog, read_changelog_latest, snapshot_writer

STREAM_CASES = [
    (ST.changes_by_server_stream_job, A.CHANGES_BY_SERVER_SQL, ["server_name", "count"]),
    (ST.changes_per_minute_stream_job, A.CHANGES_PER_MINUTE_SQL, None),
    (ST.changes_by_type_stream_job, A.CHANGES_BY_TYPE_SQL, ["type", "count"]),
    (ST.user_activity_stream_job, A.USER_ACTIVITY_SQL, ["window_start", "user", "activity_count"]),
    (ST.avg_size_change_stream_job, A.AVG_SIZE_CHANGE_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_equals_batch(spark, tables_dir, same, job, sql, order):
    same(job(spark, tables_dir), sql, tables_dir, ordered_by=order)


def test_feed_counts_equal_decoded_batch(spark, tables_dir):
    from changeflow.plans.feed import event_decode_job

    decoded = event_decode_job(spark, tables_dir)
    want = {r.server_name: r["count"] for r in decoded.groupBy("server_name").count().collect()}
    got = {r.server_name: r["count"] for r in ST.feed_server_counts_job(spark, tables_dir).collect()}
    assert got == want


T0 = 1764972720  # 2025-12-05 22:12:00 UTC, a whole minute

# Edge rows made up for the test: (id, second, type, user, bot, server, (old, new)).
EDGE_ROWS = [
    (1, 0, "edit", "ann", False, "en.wikipedia.org", (100, 130)),
    (2, 59, "edit", "ann", False, "en.wikipedia.org", (130, 120)),
    (3, 60, "edit", "bob", False, "de.wikipedia.org", (None, 50)),
    (4, 10, "edit", "robo", True, "en.wikipedia.org", (0, 100)),
    (5, 20, "new", "bob", False, "commons.wikimedia.org", (None, 70)),
    (6, 30, "log", None, False, "en.wikipedia.org", None),
    (7, 40, "categorize", "cy", None, "en.wikipedia.org", None),
    (8, None, "edit", "ann", False, "en.wikipedia.org", (1, 2)),
    (9, 61, None, "cy", False, None, None),
    (10, 62, "edit", "cy", False, "notwikipedia.org", None),
]


def _edge_events(spark):
    rows = []
    for i, t, typ, user, bot, server, length in EDGE_ROWS:
        ln = None if length is None else {"old": length[0], "new": length[1]}
        rows.append(
            {
                "id": i,
                "timestamp": None if t is None else T0 + t,
                "type": typ,
                "user": user,
                "bot": bot,
                "server_name": server,
                "length": ln,
            }
        )
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _by_start(df, start_col, value_col):
    return {
        int(r[start_col].replace(tzinfo=dt.timezone.utc).timestamp()) - T0: r[value_col]
        for r in df.collect()
    }


def test_edge_rows(spark):
    ev = _edge_events(spark)
    q1 = {r.server_name: r["count"] for r in A.changes_by_server(ev).collect()}
    assert q1 == {"en.wikipedia.org": 6, None: 1, "commons.wikimedia.org": 1, "de.wikipedia.org": 1, "notwikipedia.org": 1}
    assert _by_start(A.changes_per_minute(ev), "minute_start", "edits_per_minute") == {0: 3, 60: 2}
    q3 = {r.type: r["count"] for r in A.changes_by_type(ev).collect()}
    assert q3 == {"edit": 5, None: 1, "log": 1, "new": 1}
    q4 = {
        (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - T0, r.user): r.activity_count
        for r in A.user_activity(ev).collect()
    }
    assert q4 == {(0, "ann"): 2, (60, "cy"): 2, (0, "bob"): 1, (60, "bob"): 1}
    q5 = _by_start(A.avg_size_change(ev), "window_start", "avg_delta_length")
    assert q5 == {-90: 65.0, -60: 40.0, -30: 40.0, 0: 40.0, 30: -10.0, 60: None}


def _write_batch_file(spark, folder, idx, seconds):
    rows = [{"timestamp": T0 + s, "bot": False, "server_name": "en.wikipedia.org", "type": "edit"} for s in seconds]
    path = os.path.join(folder, f"batch-{idx:02d}")
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_000_000 + idx, 1_000_000 + idx))


def test_late_data_replay(spark, tmp_path):
    # One file per micro-batch, read one file per trigger; times are seconds after T0.
    src = tmp_path / "src"
    src.mkdir()
    batches = [[10, 70], [400], [20, 290], [30, 250, 230], [700]]
    files = []
    for i, secs in enumerate(batches):
        _write_batch_file(spark, str(tmp_path / "staging"), i, secs)
        files.append(str(tmp_path / "staging" / f"batch-{i:02d}"))
    for i, d in enumerate(files):
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(src, f"b{i:02d}.parquet"))
                os.utime(os.path.join(src, f"b{i:02d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stream = folder_stream(spark, str(src), EVENT_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    q = feed_jobs.start_job(stream, "edits_per_minute", out, AVAILABLE_NOW)
    runner.run_to_end(q)
    latest = feed_jobs.read_result(spark, "edits_per_minute", out)
    assert _by_start(latest, "minute_start", "edits_per_minute") == {0: 2, 60: 1, 240: 2, 360: 1, 660: 1}
    versions = read_changelog(spark, feed_jobs.output_path(out, "edits_per_minute"), feed_jobs.JOBS["edits_per_minute"].schema)
    assert versions.where(F.col("edits_per_minute") <= 0).count() == 0


def test_changelog_retry_replaces_its_folder_and_empty_batches_write_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = "k string, v long"
    write = changelog_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    write(spark.createDataFrame([("a", 2)], schema), 1)  # retried batch
    write(spark.createDataFrame([], schema), 2)  # empty batch
    from pyspark.sql import types as T

    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert read_changelog(spark, path, st).count() == 3
    assert sorted(map(tuple, read_changelog_latest(spark, path, st, ["k"]).collect())) == [("a", 2), ("b", 1)]
    snap = str(tmp_path / "snap")
    snapshot_writer(snap)(spark.createDataFrame([("a", 1)], schema), 0)
    snapshot_writer(snap)(spark.createDataFrame([], schema), 1)
    assert spark.read.schema(st).json(snap).count() == 1


def test_cli_test_mode_returns_every_selected_analysis(spark, tables_dir, tmp_path):
    from changeflow.sources.lines import read_lines_table, write_lines

    path = write_lines(read_lines_table(spark, tables_dir), str(tmp_path / "events.jsonl"))
    out = cli.run(["--test", path, "-s", "-t", "-e", "-u", "-d"], spark)
    assert set(out) == {"server_counts", "edits_by_type", "edits_per_minute", "user_counts", "avg_edit_length"}
    assert all(df.count() > 0 for df in out.values())


def test_kafka_options():
    from changeflow.sources.feed import KafkaFeed, kafka_sink_options

    opts = KafkaFeed("broker:9092", max_offsets_per_trigger=1000, min_partitions=64).options()
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sse-topic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert kafka_sink_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092", "topic": "sse-topic"}
    assert json.dumps(opts)


def test_cli_live_mode_runs_chosen_jobs_for_a_bounded_time(spark, tables_dir, tmp_path):
    out = str(tmp_path / "out")
    feed_path = f"{tables_dir}/feed_records.parquet"
    queries = cli.run(["-s", "-t", "-a", "--feed-path", feed_path, "--limit", "20", "--output", out], spark)
    assert set(queries) == {"server_counts", "edits_by_type", "archive"}
    assert not any(q.isActive for q in queries.values())
    records = spark.read.parquet(feed_path).count()
    counts = feed_jobs.read_result(spark, "server_counts", out).collect()
    assert sum(r["count"] for r in counts) == records
    assert feed_jobs.read_result(spark, "archive", out).count() == records


def test_failed_job_stops_the_others_and_raises(spark, tables_dir, tmp_path):
    from changeflow.operators.decode import decode_records
    from changeflow.sources.feed import FileFeed

    events = decode_records(FileFeed(f"{tables_dir}/feed_records.parquet").read_stream(spark))
    good = feed_jobs.start_job(events, "server_counts", str(tmp_path / "out"), runner.Trigger(processing_time="1 second"))

    def broken(batch, batch_id):
        raise ValueError("made-up failure for the test")

    bad = runner.start_foreach_batch(events, broken, str(tmp_path / "ck"), "append", runner.Trigger())
    with pytest.raises(Exception):
        runner.await_all({"good": good, "bad": bad}, seconds=60)
    assert not good.isActive and not bad.isActive


def test_cli_analyses_read_the_capture_archive(spark, tables_dir, tmp_path):
    capture = str(tmp_path / "capture")
    feed_path = f"{tables_dir}/feed_records.parquet"
    cli.run(["-a", "--feed-path", feed_path, "--limit", "15", "--output", capture], spark)
    out = str(tmp_path / "out")
    archive = feed_jobs.output_path(capture, "archive")
    cli.run(["-s", "--from-archive", archive, "--limit", "15", "--output", out], spark)
    counts = feed_jobs.read_result(spark, "server_counts", out).collect()
    assert sum(r["count"] for r in counts) == spark.read.parquet(feed_path).count()


def test_written_user_batches_are_sorted_across_part_files(spark, tables_dir, tmp_path):
    import glob

    out = str(tmp_path / "out")
    events = ST.event_stream(spark, tables_dir)
    q = feed_jobs.start_job(events, "user_counts", out, AVAILABLE_NOW)
    runner.run_to_end(q)
    batches = sorted(glob.glob(f"{feed_jobs.output_path(out, 'user_counts')}/batch_id=*"))
    assert batches
    for folder in batches:
        rows = []
        for part in sorted(glob.glob(f"{folder}/part-*.json")):
            with open(part, encoding="utf-8") as fh:
                rows.extend(json.loads(line) for line in fh if line.strip())
        # ISO text orders like time, except that years past 9999 carry a leading '+'.
        keys = [(-r["activity_count"], r["window_start"].startswith("+"), r["window_start"], r["user"]) for r in rows]
        assert keys == sorted(keys)


FEED_CASES = [
    (ST.feed_server_counts_job, ST.FEED_SERVER_COUNTS_SQL, ["server_name", "count"]),
    (ST.feed_changes_by_type_job, ST.FEED_CHANGES_BY_TYPE_SQL, ["type", "count"]),
    (ST.feed_edits_per_minute_job, ST.FEED_EDITS_PER_MINUTE_SQL, None),
    (ST.feed_user_counts_job, ST.FEED_USER_COUNTS_SQL, ["window_start", "user", "activity_count"]),
    (ST.feed_avg_size_change_job, ST.FEED_AVG_SIZE_CHANGE_SQL, None),
    (ST.changelog_latest_job, ST.FEED_EDITS_PER_MINUTE_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
def test_feed_streams_match_sql(spark, tables_dir, same, job, sql, order):
    same(job(spark, tables_dir), sql, tables_dir, ordered_by=order)
