"""Distinct editors from stored sketches that can be merged over any span of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.common import as_timestamp, bucket_start, events_table, ratio
from changeflow.session import run_dir

#: Binary logarithm of the number of counters in a sketch: a standard error of 1.6 % in 4 KB at most.
SKETCH_BITS = 12


def minute_sketches(events: DataFrame) -> DataFrame:
    """(minute, editors): a HyperLogLog sketch of the users of each epoch-aligned minute with rows."""
    timed = events.where("timestamp IS NOT NULL")
    user = F.concat(F.lit("="), "user")  # sketches ignore empty text, but the empty name is one
    return timed.groupBy(bucket_start("timestamp", 60).alias("minute")).agg(F.hll_sketch_agg(user, SKETCH_BITS).alias("editors"))


def hourly_editors(sketches: DataFrame) -> DataFrame:
    """(hour, minutes, est_users) merged from stored minutes; a user active in several of them counts once."""
    return sketches.groupBy(bucket_start("minute", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"), F.hll_sketch_estimate(F.hll_union_agg("editors")).alias("est_users")
    )


def checked_rollup(events: DataFrame, path: str) -> DataFrame:
    """Store the sketches of ``events`` at ``path``, merge hours from there, and hold them against exact counts."""
    minute_sketches(events).write.parquet(path)
    rolled = hourly_editors(events.sparkSession.read.parquet(path))
    timed = events.where("timestamp IS NOT NULL")
    exact = timed.groupBy(bucket_start("timestamp", 3600).alias("hour")).agg(F.countDistinct("user").alias("exact_users"))
    error = ratio(F.abs(F.col("est_users") - F.col("exact_users")), F.col("exact_users"))
    return rolled.join(exact, "hour").select(
        as_timestamp("hour").alias("hour_start"), "minutes", "est_users", "exact_users", error.alias("relative_error")
    )


def hourly_rollup_from_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_rollup(events_table(spark, tables_dir), f"{run_dir(spark, 'editor_sketches')}/minutes")


#: All columns but those of the estimate.
HOURLY_EDITORS_SQL = """
SELECT make_timestamp("timestamp" // 3600 * 3600000000) AS hour_start, count(DISTINCT "timestamp" // 60) AS minutes,
       count(DISTINCT "user") AS exact_users
FROM recent_changes WHERE "timestamp" IS NOT NULL GROUP BY "timestamp" // 3600
"""
