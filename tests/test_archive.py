"""Archive compaction and resume, stateful first-seen and de-duplication streams, fan-out."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.plans import archive as AR
from changeflow.plans import streams as ST


def test_archive_compaction_matches_distinct_rows(spark, tables_dir, same):
    same(AR.archive_compaction_job(spark, tables_dir), AR.ARCHIVE_COMPACTION_SQL, tables_dir)


def test_archive_compaction_rerun_gives_same_table(spark, tables_dir, tmp_path):
    from changeflow.plans.common import events_table

    path = str(tmp_path / "events")
    first = AR.compact_archive(spark, events_table(spark, tables_dir), path).count()
    second = AR.compact_archive(spark, events_table(spark, tables_dir), path).count()
    assert first == second


def _multiset(df):
    flat = df.select(F.to_json(F.struct(*df.columns)).alias("j"))
    return sorted(r.j for r in flat.collect())


def test_archive_resume_holds_every_record_once(spark, tables_dir):
    resumed = AR.archive_resume_job(spark, tables_dir)
    direct = ST.feed_archive_job(spark, tables_dir)
    assert _multiset(resumed) == _multiset(direct)


def test_first_seen_users_stream(spark, tables_dir, same):
    same(AR.first_seen_users_stream_job(spark, tables_dir), AR.FIRST_SEEN_USERS_STREAM_SQL, tables_dir)


def test_feed_dedup_stream(spark, tables_dir, same):
    same(AR.feed_dedup_stream_job(spark, tables_dir), AR.FEED_DEDUP_STREAM_SQL, tables_dir)


def test_fan_out_runs_every_job(spark, tables_dir):
    rows = {r.job: r for r in AR.feed_fan_out_job(spark, tables_dir).collect()}
    assert set(rows) == set(AR.FAN_OUT_JOBS)
    assert rows["archive"].result_rows == spark.read.parquet(f"{tables_dir}/feed_records.parquet").count()


def test_first_rows_reduce_each_batch_to_one_row_a_key(spark):
    from changeflow.streaming.stateful import first_rows

    rows = [(1, "a", 3, "x"), (2, "a", None, "y"), (3, "b", 5, None), (4, "b", 5, "z"), (5, None, 1, "n"), (6, None, 1, "m")]
    table = spark.createDataFrame(rows * 50, "n int, key string, time int, name string").coalesce(1)
    found = first_rows(table, "key", ["time", "name"]).collect()
    assert sorted(r.n for r in found) == [1, 4, 6]
    assert first_rows(table.limit(0), "key", ["time"]).collect() == []


def test_dedup_deliveries_keeps_first_records_without_a_python_call_per_event(spark, tmp_path):
    import os

    from changeflow.streaming import runner
    from changeflow.streaming.stateful import DEDUP_SCHEMA, dedup_deliveries

    fields = "partition int, offset long, id long, server_name string, timestamp long"

    def record(meta_id, second, partition, offset, server="a.example"):
        return (meta_id, second, partition, offset, None if meta_id == "e1" else offset, server, second)

    # Deliveries made up for the test: e0 to e2999 once each, some of them again.
    first = [record(f"e{i}", 100, 1, i) for i in range(3000)]
    first += [record("e5", 99, 3, 9000), record("e6", 100, 0, 9001), record("e7", 100, 1, 0, None)]
    first += [record("e8", 101, 0, 1), record(None, 100, 2, 7), record(None, 100, 2, 8)]
    second = [record("e5", 98, 0, 0), record("e9", 130, 0, 1), record("new", 131, 0, 3), record("new", 131, 0, 2)]
    for n, rows in enumerate([first, second]):
        table = spark.createDataFrame(rows, f"meta_id string, second long, {fields}").select(
            F.struct(F.col("meta_id").alias("id")).alias("meta"),
            F.timestamp_seconds("second").alias("record_time"),
            *["partition", "offset", "id", "server_name", "timestamp"],
        )
        folder = tmp_path / "in" / f"n={n}"
        table.coalesce(1).write.parquet(str(folder))
        for file in folder.glob("*.parquet"):
            os.utime(file, (1_000_000 + n, 1_000_000 + n))

    schema = f"meta struct<id: string>, record_time timestamp, {fields}"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    query = runner.start_files(
        dedup_deliveries(stream.repartition(5)), out, str(tmp_path / "checkpoint"), "parquet", runner.AVAILABLE_NOW
    )
    runner.run_to_end(query)

    best = {f"e{i}": (1, i) for i in range(3000)} | {"e5": (3, 9000), "e6": (0, 9001), "e7": (1, 0), "new": (0, 2)}
    found = spark.read.schema(DEDUP_SCHEMA).parquet(out).collect()
    assert len(found) == len(best)
    assert {r.meta_id: (r.partition, r.offset) for r in found} == best
    assert {r.meta_id for r in found if r.id is None} == {"e1"}
    assert {r.meta_id for r in found if r.server_name is None} == {"e7"}
    assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["dedupeWithinWatermark"]
