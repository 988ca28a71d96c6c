"""Activity sessions: maximal runs of a key's events less than ``gap`` seconds apart.

A window over each key's whole history would put a prolific account (one bot
can make a tenth of all changes) into one task. The sessionizer works in two
levels that are both bounded by time, not by volume:

1. events are first reduced to one row per (key, second, attribute) with a
   row count, so a key has at most ``chunk`` rows per chunk and attribute;
2. sessions are found inside each (key, time chunk) with a lag window;
3. the per-chunk sessions, a handful per key and chunk, are stitched across
   chunk borders with a second lag window per key.

A run that crosses a chunk border is merged exactly when the first event of
the later chunk follows the last event of the earlier one by less than
``gap``, which is the plain definition applied to the border pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    time_seconds: str,
    attribute: str,
    gap: int = 1800,
    chunk: int = 3600,
) -> DataFrame:
    """Sessions per ``key``: start and end (epoch seconds), row count and distinct ``attribute`` values.

    Rows with a NULL key or time are ignored; NULL attributes are not counted.
    Output columns: key, session_start, session_end, changes, attributes.
    """
    points = (
        events.where(F.col(key).isNotNull() & F.col(time_seconds).isNotNull())
        .groupBy(key, time_seconds, attribute)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_chunk", F.col(time_seconds) - F.pmod(F.col(time_seconds), F.lit(chunk).cast("long")))
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time_seconds)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(time_seconds).over(in_chunk)
    local = (
        points.withColumn("_new", (prev.isNull() | (F.col(time_seconds) - prev >= gap)).cast("int"))
        .withColumn("_local", F.sum("_new").over(running))
        .groupBy(key, "_chunk", "_local")
        .agg(
            F.min(time_seconds).alias("_start"),
            F.max(time_seconds).alias("_end"),
            F.sum("_n").alias("_changes"),
            F.collect_set(attribute).alias("_attrs"),
        )
    )
    per_key = Window.partitionBy(key).orderBy("_start")
    running_key = per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.lag("_end").over(per_key)
    starts_session = (prev_end.isNull() | (F.col("_start") - prev_end >= gap)).cast("int")
    stitched = local.withColumn("_new", starts_session).withColumn("_session", F.sum("_new").over(running_key))
    return stitched.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_changes").alias("changes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_attrs")))).cast("long").alias("attributes"),
    ).drop("_session")
