"""Silences in which the capture received nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.decode import decode_records
from changeflow.operators.neighbours import with_next
from changeflow.plans.feed import DECODED_EVENTS_SQL, feed_records

#: The feed reader's time-out in seconds: longer silences are outages.
TIMEOUT = 60


def feed_outages(records: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Each silence of more than ``timeout`` seconds between records, and the changes made meanwhile that still arrived.

    Record times are first reduced to the earliest and latest of each span of
    ``timeout`` seconds, within which no silence can be long enough.
    """
    micros, size = F.unix_micros("timestamp"), timeout * 1_000_000
    spans = records.groupBy(F.floor(micros / size).alias("span")).agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    ends = spans.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("start"))
    silences = with_next(ends, "start").where(F.col("next") - F.col("start") > size)
    silences = silences.select("start", F.col("next").alias("end"))

    # Changes meet silences by span, and are first counted per second.
    changes = decode_records(records.withColumnRenamed("timestamp", "record_time")).where("timestamp IS NOT NULL")
    changes = changes.groupBy("timestamp").agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.expr(f"timestamp div {timeout}"))
    covered = F.explode(F.sequence(F.expr(f"start div {size}"), F.expr(f"end div {size}"))).alias("span")
    within = (F.col("timestamp") > F.col("start") / 1_000_000) & (F.col("timestamp") < F.col("end") / 1_000_000)
    recovered = silences.select("start", "end", covered).join(changes, "span").where(within).groupBy("start").agg(F.sum("n").alias("n"))
    return silences.join(recovered, "start", "left").select(
        F.timestamp_micros("start").alias("silence_start"),
        F.timestamp_micros("end").alias("silence_end"),
        ((F.col("end") - F.col("start")) / 1_000_000).alias("silent_seconds"),
        F.coalesce("n", F.lit(0)).alias("recovered_events"),
    )


def feed_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_outages(feed_records(spark, tables_dir))


FEED_OUTAGES_SQL = DECODED_EVENTS_SQL + """
, times AS (SELECT DISTINCT epoch_us(record_time) AS t FROM events),
gaps AS (SELECT t, lead(t) OVER (ORDER BY t) AS n FROM times QUALIFY n - t > 60000000)
SELECT make_timestamp(t) AS silence_start, make_timestamp(n) AS silence_end, (n - t) / 1e6 AS silent_seconds,
       (SELECT count(*) FROM events WHERE "timestamp" > t / 1e6 AND "timestamp" < n / 1e6) AS recovered_events
FROM gaps
"""
