"""Starting, bounding and stopping streaming queries.

A live job runs until stopped or for a given number of seconds. A replay of a
bounded input runs to the end of what is available: with an ``availableNow``
trigger the query stops by itself, and no time limit is set.
Failures are raised, never swallowed: when one of several queries fails, the
others are stopped and the first error is raised.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeflow.streaming.sinks import BatchWriter


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: ``processing_time`` (e.g. '30 seconds'), or
    ``available_now`` to process what is available and stop."""

    processing_time: str | None = None
    available_now: bool = False

    def kwargs(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {}


AVAILABLE_NOW = Trigger(available_now=True)
DEFAULT = Trigger()


def start_foreach_batch(
    df: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str,
    trigger: Trigger = DEFAULT,
    name: str | None = None,
) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    kw = trigger.kwargs()
    if kw:
        w = w.trigger(**kw)
    return w.start()


def start_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "json",
    trigger: Trigger = DEFAULT,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink; its metadata log hides files of unfinished batches."""
    w = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        w = w.queryName(name)
    kw = trigger.kwargs()
    if kw:
        w = w.trigger(**kw)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has processed its input; raise its error, if any."""
    query.awaitTermination()
    if (error := query.exception()) is not None:
        raise error


def replay(start: Callable[[Trigger], StreamingQuery], trigger: Trigger = AVAILABLE_NOW, poll: float = 0.2) -> None:
    """Run a job over a bounded input from its beginning to its end, however long that takes.

    ``start`` starts the job with a given trigger, always from the same
    checkpoint. A job with a processing-time trigger runs under it until its
    first micro-batch is committed; the rest follows at once instead of one
    batch an interval.
    """
    if trigger.processing_time:
        first = start(trigger)
        while first.isActive and first.lastProgress is None:
            time.sleep(poll)
        first.stop()
        if (error := first.exception()) is not None:
            raise error
    run_to_end(start(AVAILABLE_NOW))


def await_all(queries: Mapping[str, StreamingQuery], seconds: float | None = None, poll: float = 1.0) -> None:
    """Run queries until all stop, or for ``seconds``; stop the rest if one fails."""
    deadline = None if seconds is None else time.monotonic() + seconds
    try:
        while True:
            if any(not q.isActive and q.exception() is not None for q in queries.values()):
                break
            if not any(q.isActive for q in queries.values()):
                break
            if deadline is not None and time.monotonic() >= deadline:
                break
            time.sleep(poll)
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()
    for q in queries.values():
        err = q.exception()
        if err is not None:
            raise err
