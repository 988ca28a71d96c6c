"""One entry point for the feed jobs.

    python -m changeflow.cli --server-counts --edits-per-minute --output out/
    python -m changeflow.cli -a -s --feed-path export/ --limit 120
    python -m changeflow.cli --publish captures/ --feed-path feed/ -a -s -e -t -u -d
    python -m changeflow.cli --test events.jsonl -s -e -t -u -d

Live mode reads the Kafka topic (``--kafka-servers``, default from
KAFKA_SERVERS or localhost:9092), or with ``--feed-path`` a folder of
feed records with the Kafka record schema, or with ``--from-archive`` the
capture's folder of decoded events (decoded once by the capture, then read by
every analysis instead of each query decoding the feed); it runs the chosen jobs at once,
each with its own checkpoint under the output folder, for ``--limit``
seconds or until stopped. ``--publish`` also publishes captured feed text, to the
topic or into the folder of ``--feed-path``, while the jobs run. Test mode reads a JSON-lines file of bare events
with schema inference and prints every chosen analysis.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.decode import decode_records
from changeflow.plans.lines import analysis_columns
from changeflow.schema import EVENT_SCHEMA
from changeflow.plans.sse import capture_records
from changeflow.sources.feed import FileFeed, KafkaFeed, publish_stream_to_kafka, read_captures
from changeflow.sources.lines import read_json_inferred
from changeflow.sources.tables import folder_stream
from changeflow.streaming import feed_jobs
from changeflow.streaming.runner import await_all, start_files


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="changeflow", description="Spark jobs over the wiki change feed")
    for spec in feed_jobs.JOBS.values():
        p.add_argument(spec.short_flag, spec.flag, dest=spec.name, action="store_true")
    p.add_argument("--output", default="output", help="root folder of sinks and checkpoints")
    p.add_argument("--kafka-servers", default=os.environ.get("KAFKA_SERVERS", "localhost:9092"))
    p.add_argument("--topic", default="sse-topic")
    p.add_argument("--publish", metavar="FOLDER", help="publish the captured feed text of a folder, to the topic or --feed-path")
    p.add_argument("--feed-path", help="read feed records from files instead of Kafka")
    p.add_argument("--from-archive", help="read decoded events from the capture's archive folder")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--min-partitions", type=int, help="split topic partitions over at least this many tasks")
    p.add_argument("-l", "--limit", type=float, help="run for this many seconds, then stop")
    p.add_argument("--test", metavar="JSONL", help="batch run over a JSON-lines file of events")
    return p


def selected(args: argparse.Namespace) -> list[str]:
    return [name for name in feed_jobs.JOBS if getattr(args, name)]


def start_publishing(args: argparse.Namespace, spark: SparkSession) -> StreamingQuery:
    """Publish captured feed text to the topic, or as files where the jobs read files."""
    records = capture_records(read_captures(spark, args.publish, stream=True), args.topic)
    checkpoint = f"{args.output}/_checkpoints/publish"
    if args.feed_path:
        return start_files(records.select("key", "value", "topic"), args.feed_path, checkpoint, "parquet")
    return publish_stream_to_kafka(records, args.kafka_servers, checkpoint, args.topic)


def live_events(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    """The stream of decoded events that the jobs read."""
    if args.from_archive:
        return folder_stream(spark, args.from_archive, EVENT_SCHEMA, fmt="json")
    if args.feed_path:
        return decode_records(FileFeed(args.feed_path).read_stream(spark))
    limits = {"max_offsets_per_trigger": args.max_offsets_per_trigger, "min_partitions": args.min_partitions}
    return decode_records(KafkaFeed(args.kafka_servers, args.topic, **limits).read_stream(spark))


def run(argv: list[str] | None = None, spark: SparkSession | None = None):
    args = parser().parse_args(argv)
    jobs = selected(args)
    if not jobs and not args.publish:
        parser().error("choose at least one job")
    spark = spark or SparkSession.builder.appName("changeflow").getOrCreate()
    if args.test:
        events = analysis_columns(read_json_inferred(spark, args.test))
        results = {}
        for name in jobs:
            spec = feed_jobs.JOBS[name]
            results[name] = events if spec.build is None else spec.build(events)
        return results
    publishing = {"publish": start_publishing(args, spark)} if args.publish else {}
    try:
        started = feed_jobs.start_jobs(live_events(args, spark), jobs, args.output) if jobs else {}
    except Exception:
        for query in publishing.values():
            query.stop()
        raise
    await_all(publishing | started, args.limit)
    return publishing | started


def main() -> None:
    out = run(sys.argv[1:])
    if isinstance(out, dict):
        for name, df in out.items():
            if hasattr(df, "show"):
                print(f"== {name}")
                df.show(50, truncate=False)


if __name__ == "__main__":
    main()
