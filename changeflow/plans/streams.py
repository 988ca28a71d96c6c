"""The analyses run as real streams, over the decoded table or the raw feed.

The decoded table is read as a stream of files with the whole table available
at start; the feed is read from its earliest offset and decoded. Each job
writes its sink under a fresh run folder in the shared checkpoint area and
its result is read back from there, as a consumer of the sink would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.decode import decode_records
from changeflow.plans.feed import DECODED_EVENTS_SQL
from changeflow.session import replay_session, run_dir
from changeflow.sources.feed import FileFeed
from changeflow.sources.tables import table_path, table_stream
from changeflow.streaming import feed_jobs, runner
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.sinks import changelog_writer, read_changelog_latest


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded change-event table as a stream."""
    return table_stream(spark, tables_dir, "recent_changes")


def feed_source(tables_dir: str, max_files_per_trigger: int | None = None) -> FileFeed:
    return FileFeed(table_path(tables_dir, "feed_records"), max_files_per_trigger)


def decoded_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records read from the earliest offset and decoded into events."""
    return decode_records(feed_source(tables_dir).read_stream(spark))


def _run(spark: SparkSession, events: DataFrame, job: str, label: str) -> DataFrame:
    """Run a job over a bounded input with the job's own trigger, then read its result.

    Jobs without a trigger of their own process what is available and stop.
    """
    root = run_dir(spark, label)
    spec = feed_jobs.JOBS[job]
    runner.replay(lambda trigger: feed_jobs.start_job(events, spec, root, trigger), spec.trigger)
    return feed_jobs.read_result(spark, spec, root)


def _over_table(spark: SparkSession, tables_dir: str, job: str, label: str) -> DataFrame:
    spark = replay_session(spark)
    return _run(spark, event_stream(spark, tables_dir), job, label)


def _over_feed(spark: SparkSession, tables_dir: str, job: str, label: str) -> DataFrame:
    spark = replay_session(spark)
    return _run(spark, decoded_feed_stream(spark, tables_dir), job, label)


# Over the decoded table.


def changes_by_server_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "server_counts", "changes_by_server_stream")


def changes_per_minute_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "edits_per_minute", "changes_per_minute_stream")


def changes_by_type_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "edits_by_type", "changes_by_type_stream")


def user_activity_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "user_counts", "user_activity_stream")


def avg_size_change_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "avg_edit_length", "avg_size_change_stream")


# Over the raw feed.


def feed_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "archive", "feed_archive")


def feed_server_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "server_counts", "feed_server_counts")


def feed_edits_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "edits_per_minute", "feed_edits_per_minute")


def feed_changes_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "edits_by_type", "feed_changes_by_type")


def feed_user_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "user_counts", "feed_user_counts")


def feed_avg_size_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_feed(spark, tables_dir, "avg_edit_length", "feed_avg_size_change")


def changelog_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-minute feed changelog read back as the latest version of every window."""
    spark = replay_session(spark)
    root = run_dir(spark, "changelog_latest")
    spec = feed_jobs.JOBS["edits_per_minute"]
    events = decoded_feed_stream(spark, tables_dir)
    runner.replay(lambda trigger: feed_jobs.start_job(events, spec, root, trigger), spec.trigger)
    return read_changelog_latest(spark, feed_jobs.output_path(root, spec.name), spec.schema, list(spec.keys))


APPROX_USERS_SCHEMA = T.StructType(
    [
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("changes", T.LongType()),
        T.StructField("est_users", T.LongType()),
    ]
)


def approx_users_per_minute(events: DataFrame, rsd: float = 0.01, watermark: str = "2 minutes") -> DataFrame:
    """Changes and estimated distinct users per event-time minute (HyperLogLog++).

    The estimate's relative standard deviation is ``rsd``; each minute keeps
    one fixed-size sketch as state, whatever the number of users.
    """
    from changeflow.functions.time import event_time

    timed = (
        events.select("user", event_time("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
    )
    return timed.groupBy(F.window("event_time", "1 minute")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("user", rsd).alias("est_users"),
    ).select(F.col("window.start").alias("minute_start"), "changes", "est_users")


def approx_users_per_minute_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    root = run_dir(spark, "approx_users_per_minute_stream")
    out, ckpt = f"{root}/approx_users", f"{root}/_checkpoints/approx_users"
    q = runner.start_foreach_batch(
        approx_users_per_minute(event_stream(spark, tables_dir)), changelog_writer(out), ckpt, "update", AVAILABLE_NOW
    )
    runner.run_to_end(q)
    return read_changelog_latest(spark, out, APPROX_USERS_SCHEMA, ["minute_start"])


# The live feed analyses equal batch results over the decoded feed, stated
# in SQL (DuckDB dialect); the tests compare them.

FEED_SERVER_COUNTS_SQL = DECODED_EVENTS_SQL + """
SELECT server_name, count(*) AS count FROM events GROUP BY server_name
ORDER BY count DESC, server_name ASC NULLS FIRST
"""

FEED_CHANGES_BY_TYPE_SQL = DECODED_EVENTS_SQL + """
SELECT type, count(*) AS count FROM events WHERE bot = false GROUP BY type
ORDER BY count DESC, type ASC NULLS FIRST
"""

FEED_EDITS_PER_MINUTE_SQL = DECODED_EVENTS_SQL + """
SELECT make_timestamp(m * 1000000) AS minute_start, make_timestamp((m + 60) * 1000000) AS minute_end,
       count(*) AS edits_per_minute
FROM (SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m FROM events
      WHERE bot = false AND ends_with(server_name, 'wikipedia.org') AND "timestamp" IS NOT NULL)
GROUP BY m
"""

FEED_USER_COUNTS_SQL = DECODED_EVENTS_SQL + """
SELECT make_timestamp(m * 1000000) AS window_start, make_timestamp((m + 60) * 1000000) AS window_end,
       "user", count(*) AS activity_count
FROM (SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m, "user" FROM events
      WHERE bot = false AND "user" IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY m, "user"
ORDER BY activity_count DESC, window_start, "user"
"""

FEED_AVG_SIZE_CHANGE_SQL = DECODED_EVENTS_SQL + """
, kept AS (
  SELECT "timestamp" - ((("timestamp" % 30) + 30) % 30) AS slot,
         CAST(length_new AS BIGINT) - CAST(length_old AS BIGINT) AS d
  FROM events WHERE type = 'edit' AND has_length AND "timestamp" IS NOT NULL
)
SELECT make_timestamp((slot - 30 * i) * 1000000) AS window_start,
       make_timestamp((slot - 30 * i + 120) * 1000000) AS window_end, avg(d) AS avg_delta_length
FROM kept CROSS JOIN (VALUES (0), (1), (2), (3)) AS shifts(i)
GROUP BY slot - 30 * i
"""
