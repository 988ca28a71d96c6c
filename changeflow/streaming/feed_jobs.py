"""The live feed jobs and their fan-out.

Each job reads the decoded change stream and keeps one result. Sorted
results are sorted in each written micro-batch, outside the streaming plan:

==================  ==========  ========  ==========================================
job                 mode        sink      result
==================  ==========  ========  ==========================================
archive             append      files     every decoded event, as JSON files
server_counts       complete    snapshot  changes per server, busiest first
edits_per_minute    update      changelog human changes on Wikipedia hosts per minute
edits_by_type       complete    snapshot  human changes per type, commonest first
user_counts         update      changelog changes per known human user per minute
avg_edit_length     update      changelog mean size change of edits, sliding windows
==================  ==========  ========  ==========================================

Every job has its own checkpoint under ``<output>/_checkpoints/<job>``, so a
restart resumes where it stopped, and its own output folder. Snapshots (one
row per server or type) are written as one file; changelog batches are
written by many tasks, a sorted batch as range-sorted part files. Any subset can
run at once over one decoded stream definition; each query reads the source
on its own, as Structured Streaming queries do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.plans import analyses
from changeflow.schema import EVENT_SCHEMA
from changeflow.streaming import runner
from changeflow.streaming.runner import Trigger
from changeflow.streaming.sinks import changelog_writer, read_changelog_latest, read_snapshot, snapshot_writer

TS = T.TimestampType()
LONG = T.LongType()


@dataclass(frozen=True)
class FeedJob:
    name: str
    flag: str
    short_flag: str
    build: Callable[[DataFrame], DataFrame] | None
    sink: str  # "files", "snapshot" or "changelog"
    output_mode: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    order: tuple[Callable[[], Column], ...] = ()
    trigger: Trigger = field(default_factory=Trigger)
    single_file: bool = False


def _server_counts(events: DataFrame) -> DataFrame:
    return analyses.changes_by_server(events, sort=False)


def _edits_by_type(events: DataFrame) -> DataFrame:
    return analyses.changes_by_type(events, sort=False)


def _user_counts(events: DataFrame) -> DataFrame:
    return analyses.user_activity(events, sort=False)


_USER_ORDER = (lambda: F.desc("activity_count"), lambda: F.asc("window_start"), lambda: F.asc("user"))

JOBS: dict[str, FeedJob] = {
    "archive": FeedJob("archive", "--capture-all", "-a", None, "files", "append", EVENT_SCHEMA),
    "server_counts": FeedJob(
        "server_counts",
        "--server-counts",
        "-s",
        _server_counts,
        "snapshot",
        "complete",
        T.StructType([T.StructField("server_name", T.StringType()), T.StructField("count", LONG)]),
        keys=("server_name",),
        order=(lambda: F.desc("count"), lambda: F.asc_nulls_first("server_name")),
    ),
    "edits_per_minute": FeedJob(
        "edits_per_minute",
        "--edits-per-minute",
        "-e",
        analyses.changes_per_minute,
        "changelog",
        "update",
        T.StructType(
            [
                T.StructField("minute_start", TS),
                T.StructField("minute_end", TS),
                T.StructField("edits_per_minute", LONG),
            ]
        ),
        keys=("minute_start",),
        trigger=Trigger(processing_time="30 seconds"),
    ),
    "edits_by_type": FeedJob(
        "edits_by_type",
        "--edits-by-type",
        "-t",
        _edits_by_type,
        "snapshot",
        "complete",
        T.StructType([T.StructField("type", T.StringType()), T.StructField("count", LONG)]),
        keys=("type",),
        order=(lambda: F.desc("count"), lambda: F.asc_nulls_first("type")),
    ),
    "user_counts": FeedJob(
        "user_counts",
        "--user-counts",
        "-u",
        _user_counts,
        "changelog",
        "update",
        T.StructType(
            [
                T.StructField("window_start", TS),
                T.StructField("window_end", TS),
                T.StructField("user", T.StringType()),
                T.StructField("activity_count", LONG),
            ]
        ),
        keys=("window_start", "user"),
        order=_USER_ORDER,
    ),
    "avg_edit_length": FeedJob(
        "avg_edit_length",
        "--avg-edit-length-change",
        "-d",
        analyses.avg_size_change,
        "changelog",
        "update",
        T.StructType(
            [
                T.StructField("window_start", TS),
                T.StructField("window_end", TS),
                T.StructField("avg_delta_length", T.DoubleType()),
            ]
        ),
        keys=("window_start",),
    ),
}


def output_path(output_root: str, job: str) -> str:
    return f"{output_root.rstrip('/')}/{job}"


def checkpoint_path(output_root: str, job: str) -> str:
    return f"{output_root.rstrip('/')}/_checkpoints/{job}"


def start_job(
    events: DataFrame,
    job: str | FeedJob,
    output_root: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Start one job over a decoded change stream."""
    spec = JOBS[job] if isinstance(job, str) else job
    trig = trigger or spec.trigger
    out = output_path(output_root, spec.name)
    ckpt = checkpoint_path(output_root, spec.name)
    if spec.sink == "files":
        return runner.start_files(events, out, ckpt, "json", trig, name=None)
    result = spec.build(events)
    sort = [o() for o in spec.order] if spec.order else None
    if spec.sink == "snapshot":
        writer = snapshot_writer(out, sort=sort)
    else:
        writer = changelog_writer(out, sort=sort, single_file=spec.single_file)
    return runner.start_foreach_batch(result, writer, ckpt, spec.output_mode, trig)


def read_result(spark: SparkSession, job: str | FeedJob, output_root: str) -> DataFrame:
    """A job's current result as a reader of its output folder sees it."""
    spec = JOBS[job] if isinstance(job, str) else job
    out = output_path(output_root, spec.name)
    if spec.sink == "files":
        return spark.read.schema(spec.schema).json(out)
    if spec.sink == "snapshot":
        df = read_snapshot(spark, out, spec.schema)
    else:
        df = read_changelog_latest(spark, out, spec.schema, list(spec.keys))
    if spec.order:
        df = df.orderBy(*[o() for o in spec.order])
    return df


def read_results(spark: SparkSession, jobs: Iterable[str], output_root: str) -> DataFrame:
    """The current results of several jobs in one table: job, window_start, name and value.

    ``name`` is the server, type or user that a row counts; the archive gives
    one row, ``capture_all``, with its number of events.
    """
    parts = []
    for job in jobs:
        spec, result = JOBS[job], read_result(spark, job, output_root)
        if spec.sink == "files":
            result = result.agg(F.count(F.lit(1)).alias(result.columns[-1]))
        keys = {spec.schema[key].dataType: F.col(key) for key in spec.keys}
        window, name = (keys.get(kind, F.lit(None).cast(kind)) for kind in (TS, T.StringType()))
        value = F.col(result.columns[-1]).cast("double")
        label = "capture_all" if spec.sink == "files" else job
        parts.append(result.select(F.lit(label).alias("job"), window.alias("window_start"), name.alias("name"), value.alias("value")))
    return reduce(DataFrame.union, parts)


def run_job_to_end(
    spark: SparkSession,
    events: DataFrame,
    job: str,
    output_root: str,
    trigger: Trigger | None = None,
) -> DataFrame:
    """Run one job over all available input, then read its result back."""
    spec = JOBS[job]
    runner.replay(lambda trig: start_job(events, spec, output_root, trig), trigger or spec.trigger)
    return read_result(spark, spec, output_root)


def start_jobs(
    events: DataFrame,
    jobs: Iterable[str],
    output_root: str,
    trigger: Trigger | None = None,
) -> dict[str, StreamingQuery]:
    """Start a subset of jobs at once; stops those already started if one fails to start."""
    started: dict[str, StreamingQuery] = {}
    try:
        for name in jobs:
            started[name] = start_job(events, name, output_root, trigger)
    except Exception:
        for q in started.values():
            q.stop()
        raise
    return started


def run_jobs(
    events: DataFrame,
    jobs: Sequence[str],
    output_root: str,
    seconds: float | None = None,
    trigger: Trigger | None = None,
) -> dict[str, StreamingQuery]:
    """Fan out: run the chosen jobs for ``seconds`` (None: until they stop or fail)."""
    queries = start_jobs(events, jobs, output_root, trigger)
    runner.await_all(queries, seconds)
    return queries
