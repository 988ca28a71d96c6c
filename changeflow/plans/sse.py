"""Server-Sent Events captures: frames to feed records, connection summaries
and payloads the feed delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.sse import envelope_json, frame_data, frame_event, is_comment_frame, split_frames
from changeflow.schema import FEED_TOPIC
from changeflow.sources.tables import read_table, spread


def sse_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sse_frames"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Frames with their ``data`` and ``event_type`` fields."""
    return frames.select("*", frame_data(F.col("frame")).alias("data"), frame_event(F.col("frame")).alias("event_type"))


def feed_messages(frames: DataFrame, keep: str, topic: str = FEED_TOPIC) -> DataFrame:
    """Keyless feed records, one per frame with non-empty data, ready to publish to ``topic``; ``keep`` is carried along."""
    parsed = parse_frames(frames).where(F.length("data") > 0)
    return parsed.select(
        keep,
        "data",
        "event_type",
        F.lit(None).cast("binary").alias("key"),
        envelope_json(F.col("data"), F.col("event_type")).alias("value"),
        F.lit(topic).alias("topic"),
    )


def sse_ingest(frames: DataFrame, topic: str = FEED_TOPIC) -> DataFrame:
    """The feed records of captured frames, with their ``frame_id``."""
    return feed_messages(frames, "frame_id", topic)


def capture_records(captures: DataFrame, topic: str = FEED_TOPIC) -> DataFrame:
    """The feed records of captured feed texts (``connection_id``, ``value``), read as a table or as a stream."""
    frames = captures.select("connection_id", F.explode(split_frames(F.col("value"))).alias("frame"))
    return feed_messages(frames, "connection_id", topic)


def sse_connection_summary(frames: DataFrame) -> DataFrame:
    """Per connection: frames, events, comment frames, time covered and whether CR line ends occur."""
    parsed = parse_frames(frames)
    return parsed.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.length("data") > 0, F.lit(1))).alias("events"),
        F.count(F.when(is_comment_frame(F.col("frame")), F.lit(1))).alias("comments"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max(F.col("frame").contains("\r")).alias("crlf"),
    )


def sse_replays(frames: DataFrame) -> DataFrame:
    """Payloads delivered in two frames or more, with their connections and first frame.

    Payloads are grouped by a SHA-256 digest and their length, so the shuffle
    carries 40 bytes per frame rather than the payload text; the text of the
    repeated payloads is then fetched back by a join on the digest.
    """
    parsed = parse_frames(frames).where(F.length("data") > 0).select(
        "frame_id", "connection_id", "data", F.sha2("data", 256).alias("_digest"), F.length("data").alias("_len")
    )
    repeated = (
        parsed.groupBy("_digest", "_len")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("connection_id").alias("connections"),
            F.min("frame_id").alias("first_frame_id"),
        )
        .where(F.col("copies") >= 2)
    )
    first = parsed.select("_digest", "_len", F.col("frame_id").alias("first_frame_id"), "data")
    return repeated.join(first, ["_digest", "_len", "first_frame_id"]).select(
        "data", "copies", "connections", "first_frame_id"
    )


def sse_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sse_ingest(sse_frames(spark, tables_dir))


def sse_connection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sse_connection_summary(sse_frames(spark, tables_dir))


def sse_replays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sse_replays(sse_frames(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect); the tests compare them.
# Frames are split into lines, fields parsed per line.

PARSED_FRAMES_SQL = _PARSED = """
WITH lines AS (
  SELECT f.frame_id, f.connection_id, f.received_at, f.frame, l.line, l.pos
  FROM sse_frames f,
       LATERAL (SELECT unnest(string_split_regex(f.frame, '\\r\\n|\\r|\\n')) AS line,
                       generate_subscripts(string_split_regex(f.frame, '\\r\\n|\\r|\\n'), 1) AS pos) l
), fields AS (
  SELECT *, CASE WHEN starts_with(line, ':') THEN NULL
                 WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) ELSE line END AS name,
            CASE WHEN strpos(line, ':') > 0 THEN regexp_replace(substr(line, strpos(line, ':') + 1), '^ ', '')
                 ELSE '' END AS val
  FROM lines
), parsed AS (
  SELECT frame_id, any_value(connection_id) AS connection_id, any_value(received_at) AS received_at,
         any_value(frame) AS frame,
         coalesce(string_agg(val, chr(10) ORDER BY pos) FILTER (WHERE name = 'data'), '') AS data,
         arg_max(val, pos) FILTER (WHERE name = 'event') AS last_event,
         bool_and(starts_with(line, ':')) AS comment
  FROM fields GROUP BY frame_id
)
"""

SSE_INGEST_SQL = _PARSED + """
SELECT frame_id, data, CASE WHEN coalesce(last_event, '') = '' THEN 'message' ELSE last_event END AS event_type,
       NULL::BLOB AS key,
       encode(to_json({'data': data, 'event_type': CASE WHEN coalesce(last_event, '') = '' THEN 'message'
                                                        ELSE last_event END})::VARCHAR) AS value,
       'sse-topic' AS topic
FROM parsed WHERE data <> ''
"""

SSE_CONNECTION_SUMMARY_SQL = _PARSED + """
SELECT connection_id, count(*) AS frames, count(*) FILTER (WHERE data <> '') AS events,
       count(*) FILTER (WHERE comment) AS comments,
       min(received_at)::TIMESTAMP AS first_received, max(received_at)::TIMESTAMP AS last_received,
       bool_or(contains(frame, chr(13))) AS crlf
FROM parsed GROUP BY connection_id
"""

SSE_REPLAYS_SQL = _PARSED + """
SELECT data, count(*) AS copies, count(DISTINCT connection_id) AS connections, min(frame_id) AS first_frame_id
FROM parsed WHERE data <> '' GROUP BY data HAVING count(*) >= 2
"""
