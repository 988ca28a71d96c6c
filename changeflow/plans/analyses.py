"""The five core analyses of the change stream.

Each analysis is a pure ``DataFrame -> DataFrame`` function that works on a
batch table and on a streaming DataFrame alike, so the live job and a replay
share one definition. Keys, window sizes, watermark delays and the host
suffix are parameters whose defaults are those of the live job.

* changes per server, busiest first (bots and every change type included)
* human changes on Wikipedia hosts per one-minute event-time window
* human changes per change type, commonest first
* changes per known human user per minute, most active first
* the average signed page-size change of edits over sliding windows

Watermarks are declared after the filters, so filtered-out rows never move
them; in batch they have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.time import event_time
from changeflow.operators.filters import has_length, host_suffix, is_human, known_user, of_type, size_delta
from changeflow.sources.tables import read_table


def count_per_key(events: DataFrame, key: str, sort: bool = True) -> DataFrame:
    """Rows per key, NULL its own group; busiest first, ties by key (NULL first)."""
    counts = events.groupBy(key).count()
    if sort:
        counts = counts.orderBy(F.desc("count"), F.asc_nulls_first(key))
    return counts


def changes_by_server(events: DataFrame, sort: bool = True) -> DataFrame:
    """Changes per server over all rows: bots, every type and repeats included."""
    return count_per_key(events.select("server_name"), "server_name", sort)


def changes_by_type(events: DataFrame, sort: bool = True) -> DataFrame:
    """Human changes (``bot = false``) per change type, commonest first."""
    return count_per_key(events.where(is_human()).select("type"), "type", sort)


def changes_per_minute(
    events: DataFrame,
    suffix: str = "wikipedia.org",
    window: str = "1 minute",
    watermark: str = "2 minutes",
) -> DataFrame:
    """Human changes on hosts ending in ``suffix`` per epoch-aligned event-time window."""
    kept = (
        events.where(is_human() & host_suffix(suffix))
        .select(event_time("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
    )
    return kept.groupBy(F.window("event_time", window)).agg(F.count(F.lit(1)).alias("edits_per_minute")).select(
        F.col("window.start").alias("minute_start"),
        F.col("window.end").alias("minute_end"),
        "edits_per_minute",
    )


def user_activity(
    events: DataFrame,
    window: str = "1 minute",
    watermark: str = "1 minute",
    sort: bool = True,
) -> DataFrame:
    """Changes per known human user per window, most active first across all windows.

    Streams cannot sort in update mode, so a stream passes ``sort=False`` and
    sorts each written micro-batch and the final read instead.
    """
    kept = (
        events.where(is_human() & known_user())
        .select("user", event_time("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
    )
    counts = kept.groupBy(F.window("event_time", window), "user").agg(
        F.count(F.lit(1)).alias("activity_count")
    )
    out = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "user",
        "activity_count",
    )
    return sort_user_activity(out) if sort else out


def sort_user_activity(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("activity_count"), F.asc("window_start"), F.asc("user"))


def avg_size_change(
    events: DataFrame,
    window: str = "2 minutes",
    slide: str = "30 seconds",
    watermark: str = "2 minutes",
) -> DataFrame:
    """Mean signed size change of edits per sliding window; bots count.

    A NULL ``old`` or ``new`` makes that row's change NULL, which the mean
    skips; a window holding only such rows reports NULL.
    """
    kept = (
        events.where(of_type("edit") & has_length())
        .select(size_delta("length").alias("delta_length"), event_time("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
    )
    return (
        kept.groupBy(F.window("event_time", window, slide))
        .agg(F.avg("delta_length").alias("avg_delta_length"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "avg_delta_length",
        )
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recent_changes")


def changes_by_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_by_server(_events(spark, tables_dir))


def changes_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_per_minute(_events(spark, tables_dir))


def changes_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_by_type(_events(spark, tables_dir))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(_events(spark, tables_dir))


def avg_size_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_size_change(_events(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect) over the decoded table; the tests compare them.
# Window bounds are built from epoch microseconds, so they are zone-less UTC.

CHANGES_BY_SERVER_SQL = """
SELECT server_name, count(*) AS count
FROM recent_changes
GROUP BY server_name
ORDER BY count DESC, server_name ASC NULLS FIRST
"""

CHANGES_PER_MINUTE_SQL = """
SELECT make_timestamp(m * 1000000) AS minute_start,
       make_timestamp((m + 60) * 1000000) AS minute_end,
       count(*) AS edits_per_minute
FROM (SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m
      FROM recent_changes
      WHERE bot = false AND ends_with(server_name, 'wikipedia.org') AND "timestamp" IS NOT NULL)
GROUP BY m
"""

CHANGES_BY_TYPE_SQL = """
SELECT type, count(*) AS count
FROM recent_changes
WHERE bot = false
GROUP BY type
ORDER BY count DESC, type ASC NULLS FIRST
"""

USER_ACTIVITY_SQL = """
SELECT make_timestamp(m * 1000000) AS window_start,
       make_timestamp((m + 60) * 1000000) AS window_end,
       "user",
       count(*) AS activity_count
FROM (SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m, "user"
      FROM recent_changes
      WHERE bot = false AND "user" IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY m, "user"
ORDER BY activity_count DESC, window_start, "user"
"""

AVG_SIZE_CHANGE_SQL = """
WITH kept AS (
  SELECT "timestamp" - ((("timestamp" % 30) + 30) % 30) AS slot,
         CAST(length.new AS BIGINT) - CAST(length.old AS BIGINT) AS d
  FROM recent_changes
  WHERE type = 'edit' AND length IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT make_timestamp((slot - 30 * i) * 1000000) AS window_start,
       make_timestamp((slot - 30 * i + 120) * 1000000) AS window_end,
       avg(d) AS avg_delta_length
FROM kept CROSS JOIN (VALUES (0), (1), (2), (3)) AS shifts(i)
GROUP BY slot - 30 * i
"""
