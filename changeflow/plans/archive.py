"""The event archive: live capture with resume, compaction into a partitioned
table, stateful first-seen and de-duplication streams, and the feed fan-out.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.decode import decode_records
from changeflow.plans.feed import DECODED_FEED_SQL
from changeflow.plans.common import as_timestamp, bucket_start, events_table
from changeflow.schema import EVENT_COLUMNS, EVENT_SCHEMA
from changeflow.session import replay_session, run_dir
from changeflow.sources.feed import FileFeed, write_replay
from changeflow.sources.tables import table_path, table_stream
from changeflow.streaming import feed_jobs, runner
from changeflow.streaming.runner import AVAILABLE_NOW, Trigger
from changeflow.streaming.stateful import DEDUP_SCHEMA, dedup_deliveries, first_seen_users

COMPACTED_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("event_hour", T.TimestampType())])


def compact_archive(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Rewrite events as Parquet partitioned by event hour and wiki, exact repeats removed.

    Rows equal in all event columns are kept once (NULL equals NULL); copies are
    removed within each input partition before the shuffle. The folders carry
    the hour in epoch seconds and the wiki behind a mark, which keeps an empty
    name apart from a missing one and does not depend on a time zone; the files
    hold all columns themselves. The number of files follows the data: large
    folders are split over several tasks, small ones share a task.
    """
    hour = bucket_start("timestamp", 3600)
    distinct = events.select(*EVENT_COLUMNS).distinct().withColumn("event_hour", as_timestamp(hour))
    placed = distinct.withColumns({"hour_part": hour, "wiki_part": F.concat(F.lit("w-"), F.col("wiki"))})
    placed.hint("rebalance", "hour_part", "wiki_part").write.mode("overwrite").partitionBy("hour_part", "wiki_part").parquet(path)
    return spark.read.schema(COMPACTED_SCHEMA).parquet(path).select(*[f.name for f in COMPACTED_SCHEMA.fields])


def archive_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'archive_compaction')}/events"
    return compact_archive(spark, events_table(spark, tables_dir), path)


def capture_with_restart(
    spark: SparkSession,
    feed: FileFeed,
    output_root: str,
    stop_after_batches: int = 2,
) -> DataFrame:
    """Run the capture, stop it after some micro-batches, resume it from its checkpoint to the end.

    Returns the archive as a reader of its folder sees it: the file sink's
    log lists only files of committed batches.
    """
    first = feed_jobs.start_job(decode_records(feed.read_stream(spark)), "archive", output_root, Trigger())
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] + 1 < stop_after_batches):
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    second = feed_jobs.start_job(decode_records(feed.read_stream(spark)), "archive", output_root, AVAILABLE_NOW)
    runner.run_to_end(second)
    return feed_jobs.read_result(spark, "archive", output_root)


def archive_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    root = run_dir(spark, "archive_resume")
    records = FileFeed(table_path(tables_dir, "feed_records")).read(spark)
    replay = write_replay(records, f"{root}/replay")
    return capture_with_restart(spark, FileFeed(replay, max_files_per_trigger=1), root)


FIRST_SEEN_OUT = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("first_server", T.StringType()),
        T.StructField("first_id", T.LongType()),
    ]
)


def first_seen_users_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    root = run_dir(spark, "first_seen_users_stream")
    q = runner.start_files(
        first_seen_users(table_stream(spark, tables_dir, "recent_changes")),
        f"{root}/first_seen",
        f"{root}/_checkpoint",
        "parquet",
        AVAILABLE_NOW,
    )
    runner.run_to_end(q)
    return spark.read.schema(FIRST_SEEN_OUT).parquet(f"{root}/first_seen")


def decoded_with_position(records: DataFrame) -> DataFrame:
    """Decoded events with the record's time, partition and offset."""
    return decode_records(
        records.withColumnRenamed("timestamp", "record_time"), keep=["record_time", "partition", "offset"]
    )


def feed_dedup_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    root = run_dir(spark, "feed_dedup_stream")
    stream = FileFeed(table_path(tables_dir, "feed_records")).read_stream(spark)
    q = runner.start_files(
        dedup_deliveries(decoded_with_position(stream)),
        f"{root}/events",
        f"{root}/_checkpoint",
        "parquet",
        AVAILABLE_NOW,
    )
    runner.run_to_end(q)
    return spark.read.schema(DEDUP_SCHEMA).parquet(f"{root}/events")


FAN_OUT_JOBS = ("archive", "server_counts", "edits_per_minute", "edits_by_type", "user_counts", "avg_edit_length")


def feed_fan_out(
    spark: SparkSession,
    feed: FileFeed,
    output_root: str,
    jobs=FAN_OUT_JOBS,
    seconds: float | None = None,
    trigger: Trigger | None = AVAILABLE_NOW,
) -> DataFrame:
    """Run the chosen feed jobs at once over one decoded stream; summarise each result.

    Returns one row per job: its sink, output mode and the rows its result
    holds when the run ends.
    """
    events = decode_records(feed.read_stream(spark))
    feed_jobs.run_jobs(events, list(jobs), output_root, seconds, trigger)
    parts = []
    for name in jobs:
        spec = feed_jobs.JOBS[name]
        parts.append(
            feed_jobs.read_result(spark, name, output_root)
            .agg(F.count(F.lit(1)).alias("result_rows"))
            .select(
                F.lit(name).alias("job"),
                F.lit(spec.sink).alias("sink"),
                F.lit(spec.output_mode).alias("output_mode"),
                "result_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    root = run_dir(spark, "feed_fan_out")
    return feed_fan_out(spark, FileFeed(table_path(tables_dir, "feed_records")), root)


# The same results stated in SQL (DuckDB dialect); the tests compare them.

ARCHIVE_COMPACTION_SQL = """
SELECT DISTINCT schema_uri, meta, id, type, namespace, title, title_url, comment, "timestamp", "user", bot, minor,
       patrolled, server_name, wiki, length,
       make_timestamp(("timestamp" - ((("timestamp" % 3600) + 3600) % 3600)) * 1000000) AS event_hour
FROM recent_changes
"""

FIRST_SEEN_USERS_STREAM_SQL = """
WITH r AS (
  SELECT "user", "timestamp", server_name, id,
         row_number() OVER (PARTITION BY "user" ORDER BY "timestamp", server_name ASC NULLS LAST, id ASC NULLS LAST) AS rn
  FROM recent_changes WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT "user", make_timestamp("timestamp" * 1000000) AS first_time, server_name AS first_server, id AS first_id
FROM r WHERE rn = 1
"""

FEED_DEDUP_STREAM_SQL = DECODED_FEED_SQL + """
, ev AS (
  SELECT json_extract_string(d, '$.meta.id') AS meta_id, "partition", "offset", "timestamp" AS record_time,
         CASE WHEN json_type(d, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.id') AS BIGINT) END AS id,
         json_extract_string(d, '$.server_name') AS server_name,
         CASE WHEN json_type(d, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(d, '$.timestamp') AS BIGINT) END AS event_time
  FROM doc
), r AS (
  SELECT *, row_number() OVER (PARTITION BY meta_id ORDER BY record_time, "partition", "offset") AS rn
  FROM ev WHERE meta_id IS NOT NULL
)
SELECT meta_id, "partition", "offset", id, server_name, event_time AS "timestamp" FROM r WHERE rn = 1
"""
