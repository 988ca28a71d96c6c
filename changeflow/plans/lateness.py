"""Which rows the live per-minute count drops as late, per minute and per server.

The live job takes what has arrived every 30 seconds and has a watermark of two
minutes. Here the same windowed count runs as a stream over the feed export,
with one micro-batch for each 30 seconds of record time in which something
arrived. What it counts in the end is held against all rows: the rest was dropped.

Rows of one arrival slot, minute and server share their fate, so the stream gets
them as one row with their number and latest time. Its input grows with the time
covered and the number of servers, not with the volume of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.time import event_time
from changeflow.operators.decode import decode_records
from changeflow.operators.filters import host_suffix, is_human
from changeflow.plans.common import ratio
from changeflow.plans.feed import feed_records
from changeflow.session import PARTITIONS, replay_session, run_dir
from changeflow.streaming import runner
from changeflow.streaming.runner import AVAILABLE_NOW

#: Seconds between micro-batches, and seconds by which an event may run ahead of its record before it is ignored.
TRIGGER_SECONDS, MOST_AHEAD = 30, 86_400

DELAY, WINDOW = "2 minutes", "1 minute"

SLOT_SCHEMA = "server_name string, event_time timestamp, n long"


def arrivals(records: DataFrame, kept: Column) -> DataFrame:
    """(slot, server_name, minute, event_time, n): the ``kept`` events of each arrival slot.

    A slot without any has one row without time, as its micro-batch ran too.
    Times far ahead of the record, such as milliseconds in place of seconds, are
    left out: a single one would make everything after it late.
    """
    decoded = decode_records(records.withColumnRenamed("timestamp", "record_time"), keep=["record_time"])
    ahead = F.col("timestamp") - F.unix_micros("record_time") / F.lit(1_000_000)
    time = F.when(kept & (ahead <= MOST_AHEAD), event_time("timestamp"))
    slot = F.floor(F.unix_micros("record_time") / F.lit(TRIGGER_SECONDS * 1_000_000))
    rows = decoded.select(slot.alias("slot"), "server_name", time.alias("event_time"))
    rows = rows.withColumn("server_name", F.when(F.col("event_time").isNotNull(), F.col("server_name")))
    minute = F.date_trunc("minute", "event_time").alias("minute")
    return rows.groupBy("slot", "server_name", minute).agg(F.max("event_time").alias("event_time"), F.count("event_time").alias("n"))


def counted_by_stream(spark: SparkSession, slots: DataFrame, root: str) -> DataFrame:
    """(minute, server_name, counted): what the windowed count has seen after one micro-batch for each slot."""
    # The stream takes files by age. One task writes them, as only their order makes them a replay.
    named = slots.select(F.lpad(F.col("slot").cast("string"), 12, "0").alias("slot"), "server_name", "event_time", "n")
    named.repartition(1).sortWithinPartitions("slot").write.partitionBy("slot").parquet(f"{root}/slots")

    spark = replay_session(spark)
    spark.conf.set(PARTITIONS, "1")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    arriving = spark.readStream.schema(SLOT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/slots/*")
    windows = arriving.withWatermark("event_time", DELAY).groupBy(F.window("event_time", WINDOW), "server_name")
    counts = windows.agg(F.sum("n").alias("counted")).select(F.col("window.start").alias("minute"), "server_name", "counted")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    runner.run_to_end(runner.start_foreach_batch(counts, write, f"{root}/_checkpoint", "update", AVAILABLE_NOW))
    schema = "minute timestamp, server_name string, counted long"
    # Counts only grow, so the greatest is the last.
    versions = spark.read.schema(schema).parquet(f"{root}/counts")
    return versions.groupBy("minute", "server_name").agg(F.max("counted").alias("counted"))


def late_rows(spark: SparkSession, records: DataFrame, kept: Column) -> DataFrame:
    """(minute, server_name, arrived_rows, dropped_rows) of the ``kept`` events."""
    root = run_dir(spark, "late_rows")
    arrivals(records, kept).write.parquet(f"{root}/arrivals")
    slots = spark.read.parquet(f"{root}/arrivals")
    arrived = slots.where("n > 0").groupBy("minute", "server_name").agg(F.sum("n").alias("arrived_rows"))
    if slots.isEmpty():
        return arrived.withColumn("dropped_rows", F.lit(0).cast("long"))
    counted = counted_by_stream(spark, slots, root)
    same = arrived["minute"].eqNullSafe(counted["minute"]) & arrived["server_name"].eqNullSafe(counted["server_name"])
    dropped = F.col("arrived_rows") - F.coalesce("counted", F.lit(0))
    found = arrived.join(counted, same, "left").withColumn("dropped_rows", dropped)
    return found.select(arrived["minute"], arrived["server_name"], "arrived_rows", "dropped_rows")


def late_drops(spark: SparkSession, records: DataFrame, suffix: str = "wikipedia.org") -> DataFrame:
    """Per minute of event time, human changes on hosts with ``suffix``: arrived, dropped as late, and counted."""
    found = late_rows(spark, records, is_human() & host_suffix(suffix)).groupBy("minute")
    found = found.agg(F.sum("arrived_rows").alias("arrived_rows"), F.sum("dropped_rows").alias("dropped_rows"))
    return found.select(
        F.col("minute").alias("minute_start"),
        (F.col("minute") + F.expr(f"INTERVAL {WINDOW}")).alias("minute_end"),
        "arrived_rows",
        "dropped_rows",
        (F.col("arrived_rows") - F.col("dropped_rows")).alias("counted_rows"),
    )


def late_share_by_server(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Per server, the human changes that arrived and those dropped as late; one watermark serves all servers."""
    found = late_rows(spark, records, is_human()).groupBy("server_name")
    found = found.agg(F.sum("arrived_rows").alias("arrived_rows"), F.sum("dropped_rows").alias("dropped_rows"))
    return found.withColumn("late_share", ratio(F.col("dropped_rows"), F.col("arrived_rows")))


def watermark_late_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_drops(spark, feed_records(spark, tables_dir))


def late_row_share_by_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_share_by_server(spark, feed_records(spark, tables_dir))
