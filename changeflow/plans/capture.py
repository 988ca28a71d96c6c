"""The whole application over captured feed text: publish, archive and analyse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.decode import decode_records
from changeflow.plans import streams
from changeflow.plans.sse import SSE_INGEST_SQL, sse_ingest
from changeflow.session import replay_session, run_dir
from changeflow.sources.feed import FileFeed
from changeflow.sources.tables import table_stream
from changeflow.streaming import feed_jobs, runner
from changeflow.streaming.runner import AVAILABLE_NOW


def run_captured_feed(frames: DataFrame, output_root: str, jobs: Sequence[str] = tuple(feed_jobs.JOBS)) -> DataFrame:
    """Publish a stream of captured frames as feed records, run the chosen jobs on them at once, and gather their results.

    The records go into a folder that stands for the topic. Each job keeps its
    own folder and checkpoint under ``output_root``, so a run that is
    repeated with the same folder goes on where it stopped. See
    ``feed_jobs.read_results`` for the columns.
    """
    spark, feed = frames.sparkSession, f"{output_root}/feed"
    records = sse_ingest(frames).select("key", "value", "topic")
    runner.run_to_end(runner.start_files(records, feed, f"{output_root}/_checkpoints/publish", "parquet", AVAILABLE_NOW))
    feed_jobs.run_jobs(decode_records(FileFeed(feed).read_stream(spark)), jobs, output_root, trigger=AVAILABLE_NOW)
    return feed_jobs.read_results(spark, jobs, output_root)


def captured_feed_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = replay_session(spark)
    return run_captured_feed(table_stream(spark, tables_dir, "sse_frames"), run_dir(spark, "captured_feed_run"))


# The same result stated in SQL (DuckDB dialect): each job's statement, with the published records as the feed.

CAPTURED_FEED_RUN_SQL = f"""
WITH feed_records AS (
  SELECT value, 0 AS "partition", frame_id AS "offset", NULL::TIMESTAMP AS "timestamp" FROM ({SSE_INGEST_SQL})
)
SELECT 'capture_all' AS job, NULL::TIMESTAMP AS window_start, NULL::VARCHAR AS name, count(*)::DOUBLE AS value FROM feed_records
UNION ALL SELECT 'server_counts', NULL, server_name, count FROM ({streams.FEED_SERVER_COUNTS_SQL})
UNION ALL SELECT 'edits_by_type', NULL, type, count FROM ({streams.FEED_CHANGES_BY_TYPE_SQL})
UNION ALL SELECT 'edits_per_minute', minute_start, NULL, edits_per_minute FROM ({streams.FEED_EDITS_PER_MINUTE_SQL})
UNION ALL SELECT 'user_counts', window_start, "user", activity_count FROM ({streams.FEED_USER_COUNTS_SQL})
UNION ALL SELECT 'avg_edit_length', window_start, NULL, avg_delta_length FROM ({streams.FEED_AVG_SIZE_CHANGE_SQL})
"""
