"""Data-quality analyses over the decoded table: implausible event times,
repeated deliveries and the lag of event time behind emission time.

``meta.dt`` is the emission time as ISO-8601 UTC text with milliseconds; it is
parsed with its zone, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.time import instant_seconds, parse_iso_instant
from changeflow.plans.common import events_table
from changeflow.session import run_dir

DAY_SECONDS = 86_400


def timestamp_issue(tolerance_seconds: int = DAY_SECONDS) -> Column:
    """What is wrong with a row's event time against ``meta.dt``; NULL if nothing is.

    Issues, in order: ``missing`` (NULL timestamp), ``no_dt`` (NULL or
    unreadable ``meta.dt``), ``future`` (more than the tolerance after dt,
    such as milliseconds sent as seconds), ``past`` (more than it before).
    """
    dt_seconds = instant_seconds(parse_iso_instant(F.col("meta.dt")))
    ts = F.col("timestamp")
    return (
        F.when(ts.isNull(), "missing")
        .when(dt_seconds.isNull(), "no_dt")
        .when(ts - dt_seconds > tolerance_seconds, "future")
        .when(dt_seconds - ts > tolerance_seconds, "past")
    )


def timestamp_issues(events: DataFrame, tolerance_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows whose event time is missing or implausible, with the first issue found."""
    flagged = events.select(
        F.col("meta.id").alias("meta_id"),
        "id",
        "server_name",
        "timestamp",
        F.col("meta.dt").alias("dt"),
        timestamp_issue(tolerance_seconds).alias("issue"),
    )
    return flagged.where(F.col("issue").isNotNull())


def timestamp_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write flagged rows to a side table and return it as written."""
    side = f"{run_dir(spark, 'timestamp_anomalies')}/flagged"
    timestamp_issues(events_table(spark, tables_dir)).write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


def dedup_changes(events: DataFrame) -> DataFrame:
    """One row per ``meta.id``: copies, the first upstream offset and that delivery's fields.

    Exact repeats and re-sent copies (new ``meta.offset``) collapse alike.
    Copies at the first offset normally agree; when they do not (a mirror
    re-publishing under its own host name), the one with the smallest
    (id, server_name, timestamp), NULLs first, is taken so that the result is
    deterministic. The reduction is a grouped min/count, combined on the map
    side, so a heavily repeated event costs no more than any other.
    """
    offset = F.col("meta.offset")
    rows = events.where(F.col("meta.id").isNotNull()).select(
        F.col("meta.id").alias("meta_id"),
        F.struct(
            offset.isNull().alias("no_offset"),
            offset.alias("offset"),
            "id",
            "server_name",
            "timestamp",
        ).alias("delivery"),
    )
    grouped = rows.groupBy("meta_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("delivery").alias("_first"),
    )
    return grouped.select(
        "meta_id",
        "copies",
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.id").alias("id"),
        F.col("_first.server_name").alias("server_name"),
        F.col("_first.timestamp").alias("timestamp"),
    )


def late_change_share(events: DataFrame, late_after_seconds: int = 120) -> DataFrame:
    """Per server: how far event time lags emission time (``meta.dt`` minus ``timestamp``)."""
    dt_seconds = instant_seconds(parse_iso_instant(F.col("meta.dt")))
    timed = events.select("server_name", (dt_seconds - F.col("timestamp")).alias("lag")).where(
        F.col("lag").isNotNull()
    )
    lag = F.col("lag")
    return timed.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("rows_timed"),
        F.count(F.when(lag > late_after_seconds, F.lit(1))).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
        F.avg(lag).alias("avg_lag_seconds"),
    )


def dedup_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_changes(events_table(spark, tables_dir))


def late_change_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_change_share(events_table(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect); the tests compare them.

_DT = "epoch(try_cast(meta.dt AS TIMESTAMPTZ))"

TIMESTAMP_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT meta.id AS meta_id, id, server_name, "timestamp", meta.dt AS dt,
         CASE WHEN "timestamp" IS NULL THEN 'missing'
              WHEN {_DT} IS NULL THEN 'no_dt'
              WHEN "timestamp" - {_DT} > 86400 THEN 'future'
              WHEN {_DT} - "timestamp" > 86400 THEN 'past' END AS issue
  FROM recent_changes
)
SELECT * FROM c WHERE issue IS NOT NULL
"""

DEDUP_CHANGES_SQL = """
WITH r AS (
  SELECT meta.id AS meta_id, meta.offset AS o, id, server_name, "timestamp",
         count(*) OVER (PARTITION BY meta.id) AS copies,
         row_number() OVER (PARTITION BY meta.id ORDER BY meta.offset ASC NULLS LAST, id ASC NULLS FIRST,
                            server_name ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM recent_changes WHERE meta.id IS NOT NULL
)
SELECT meta_id, copies, o AS first_offset, id, server_name, "timestamp" FROM r WHERE rn = 1
"""

LATE_CHANGE_SHARE_SQL = f"""
WITH t AS (
  SELECT server_name, {_DT} - "timestamp" AS lag FROM recent_changes
  WHERE "timestamp" IS NOT NULL AND {_DT} IS NOT NULL
)
SELECT server_name, count(*) AS rows_timed, count(*) FILTER (WHERE lag > 120) AS late_rows,
       max(lag) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM t GROUP BY server_name
"""
