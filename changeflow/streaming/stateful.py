"""Stateful stream operators that emit each key once.

Both keep one small state row per key, in append mode. Before the shuffle by
key, each Arrow batch of the input is reduced to the first row of each key
(``first_rows``), so the task of a busy key receives one row for thousands.
Rate limits on the source (``maxOffsetsPerTrigger``) bound a micro-batch.

Users, of whom many return, have their state in ``applyInPandasWithState``.
Events are nearly all different, so one Python call for each would take most of
the time: they are reduced many keys at a time (``first_rows_of_batch``), and
Spark's own de-duplication keeps their state. Where the keys of a bound exceed
the executors' memory, the session can name the RocksDB state store.

The functions run in Python workers. They are shipped by value, so the
executors need pandas and pyarrow but not this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("first_seconds", T.LongType()),
        T.StructField("first_server", T.StringType()),
        T.StructField("first_id", T.LongType()),
    ]
)
_EMITTED_STATE = T.StructType([T.StructField("emitted", T.BooleanType())])


def _first_of_keys(rows: pa.RecordBatch | pa.Table, key: str, order: list[str]) -> pa.RecordBatch | pa.Table:
    """The first row of each ``key`` by ``order``, NULLs last."""
    ordered = rows.take(pc.sort_indices(rows, sort_keys=[(name, "ascending") for name in order]))
    places = pa.table({"key": ordered[key], "place": pa.array(range(len(ordered)), pa.int64())})
    return ordered.take(places.group_by("key").aggregate([("place", "min")])["place_min"].combine_chunks())


def first_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows reduced within each Arrow batch to the first of each ``key`` by ``order``, NULLs last."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _first_of_keys(batch, key, order)

    return rows.mapInArrow(reduce, rows.schema)


def first_rows_of_batch(rows: DataFrame, key: str, order: list[str], groups: int = 1024) -> DataFrame:
    """The first row of each ``key`` by ``order`` in the whole micro-batch (or table), NULLs last.

    Keys are spread by hash over ``groups``, each reduced in one call. A group
    must fit a Python worker: about a thousandth of the different keys.
    """

    def reduce(group: pa.Table) -> pa.Table:
        return _first_of_keys(group, key, order)

    group = F.pmod(F.xxhash64(key), F.lit(groups))
    return first_rows(rows, key, order).groupBy(group).applyInArrow(reduce, rows.schema)


def _smallest(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame | None:
    best = None
    for pdf in pdfs:
        if pdf.empty:
            continue
        top = pdf.sort_values(order, na_position="last", kind="mergesort").head(1)
        if best is not None:
            top = pd.concat([best, top]).sort_values(order, na_position="last", kind="mergesort").head(1)
        best = top
    return best


def _first_seen(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in pdfs:
            pass
        return
    best = _smallest(pdfs, ["timestamp", "server_name", "id"])
    if best is None:
        return
    state.update((True,))
    yield pd.DataFrame(
        {
            "user": [key[0]],
            "first_seconds": [int(best["timestamp"].iloc[0])],
            "first_server": [best["server_name"].iloc[0]],
            "first_id": [None if pd.isna(best["id"].iloc[0]) else int(best["id"].iloc[0])],
        }
    )


def first_seen_users(events: DataFrame) -> DataFrame:
    """Each user once, when first seen: the earliest time, and its server and id.

    Ties at the earliest time go to the smallest non-NULL server name, then
    the smallest id. ``first_time`` is a TIMESTAMP; the state per user is one
    flag, kept for as long as the query runs.
    """
    rows = events.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user", "timestamp", "server_name", "id"
    )
    seen = first_rows(rows, "user", ["timestamp", "server_name", "id"]).groupBy("user").applyInPandasWithState(
        _first_seen, FIRST_SEEN_SCHEMA, _EMITTED_STATE, "append", GroupStateTimeout.NoTimeout
    )
    from changeflow.functions.time import seconds_to_timestamp

    return seen.select(
        "user", seconds_to_timestamp("first_seconds").alias("first_time"), "first_server", "first_id"
    )


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("meta_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def dedup_deliveries(decoded: DataFrame, bound: str = "10 minutes") -> DataFrame:
    """Drop repeated deliveries of an event, keeping its first record.

    ``decoded`` holds ``record_time`` (the feed record's timestamp), its
    ``partition`` and ``offset``, and the decoded event columns. The first
    record of a ``meta.id`` is the one with the smallest record time, then
    partition, then offset. A key's state is dropped once the watermark on
    record time passes its first record by ``bound``; copies are expected
    within that bound.
    """
    rows = decoded.where(F.col("meta.id").isNotNull()).select(
        F.col("meta.id").alias("meta_id"),
        # A number, as a time would come back from Arrow in another zone than the session's.
        F.unix_micros("record_time").alias("record_us"),
        "partition",
        "offset",
        "id",
        "server_name",
        "timestamp",
    )
    first = first_rows_of_batch(rows, "meta_id", ["record_us", "partition", "offset"])
    # The watermark follows the reduction, whose output has no event-time mark.
    timed = first.withColumn("record_time", F.timestamp_micros("record_us")).withWatermark("record_time", bound)
    return timed.dropDuplicatesWithinWatermark(["meta_id"]).select(*DEDUP_SCHEMA.names)
