"""Single building blocks of the analyses, each run alone over the tables.

Every job here applies one operator (a filter, a decoder, a derived column, a
window, a sink) to a whole table, so the operator can be checked and timed in
isolation with the same code the analyses use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.sse import envelope_json, frame_data, frame_event
from changeflow.functions.time import event_time
from changeflow.operators.decode import decode_records, value_text
from changeflow.operators.filters import (
    has_length,
    host_suffix,
    is_human,
    known_user,
    nonempty_payload,
    of_type,
    size_delta,
)
from changeflow.plans.common import events_table
from changeflow.plans.feed import feed_records
from changeflow.plans.sse import PARSED_FRAMES_SQL, SSE_INGEST_SQL, sse_frames
from changeflow.schema import EVENT_SCHEMA
from changeflow.session import replay_session, run_dir
from changeflow.sources.lines import read_lines_table, write_lines
from changeflow.sources.tables import table_stream
from changeflow.streaming import runner
from changeflow.streaming.runner import AVAILABLE_NOW


def nested_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields read from inside the ``meta`` and ``length`` structs."""
    ev = events_table(spark, tables_dir)
    return ev.select(
        "id",
        F.col("meta.id").alias("meta_id"),
        F.col("meta.dt").alias("meta_dt"),
        F.col("length.old").alias("length_old"),
        F.col("length.new").alias("length_new"),
    )


def flatten_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records decoded and expanded into the 16 top-level event columns."""
    return decode_records(feed_records(spark, tables_dir))


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and signed size change added as columns."""
    ev = events_table(spark, tables_dir)
    return ev.withColumns({"event_time": event_time("timestamp"), "delta_length": size_delta()}).select(
        "id", "timestamp", "event_time", "delta_length"
    )


def _filtered(spark: SparkSession, tables_dir: str, cond, *cols: str) -> DataFrame:
    return events_table(spark, tables_dir).where(cond).select(*cols)


def filter_human_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with ``bot = false``; a NULL flag is not human."""
    return _filtered(spark, tables_dir, is_human(), "id", "user", "bot", "server_name")


def filter_host_suffix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose host ends with ``wikipedia.org`` (case-sensitive, no dot required)."""
    return _filtered(spark, tables_dir, host_suffix(), "id", "server_name")


def filter_known_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a user name; the empty name passes."""
    return _filtered(spark, tables_dir, known_user(), "id", "user")


def filter_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose type is exactly ``edit``."""
    return _filtered(spark, tables_dir, of_type("edit"), "id", "type")


def filter_has_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that carry a ``length`` struct (its parts may be NULL)."""
    ev = events_table(spark, tables_dir).where(has_length())
    return ev.select("id", F.col("length.old").alias("length_old"), F.col("length.new").alias("length_new"))


def filter_nonempty_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSE frames whose joined data is not empty."""
    frames = sse_frames(spark, tables_dir).select("frame_id", frame_data(F.col("frame")).alias("data"))
    return frames.where(nonempty_payload("data"))


def decode_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record bytes as UTF-8 text; NULL for NULL or invalid bytes."""
    return feed_records(spark, tables_dir).select("partition", "offset", value_text("value").alias("text"))


def event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds as event time; far-future values are kept."""
    return events_table(spark, tables_dir).select("id", "timestamp", event_time("timestamp").alias("event_time"))


def size_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed page-size change in 64 bits for rows with a ``length`` struct."""
    ev = events_table(spark, tables_dir).where(has_length())
    return ev.select("id", size_delta().alias("delta_length"))


def default_event_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's event name, ``message`` when absent or empty."""
    return sse_frames(spark, tables_dir).select("frame_id", frame_event(F.col("frame")).alias("event_type"))


def encode_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and event name of each frame with data, wrapped as a UTF-8 JSON envelope."""
    frames = sse_frames(spark, tables_dir).select(
        "frame_id", frame_data(F.col("frame")).alias("data"), frame_event(F.col("frame")).alias("event_type")
    )
    return frames.where(nonempty_payload("data")).select(
        "frame_id", envelope_json(F.col("data"), F.col("event_type")).alias("value")
    )


def sse_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames split into payload and event name; frames without data dropped."""
    frames = sse_frames(spark, tables_dir).select(
        "frame_id", frame_data(F.col("frame")).alias("data"), frame_event(F.col("frame")).alias("event_type")
    )
    return frames.where(nonempty_payload("data"))


def tumbling_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per one-minute event-time window, every row with a time included."""
    t = events_table(spark, tables_dir).select(event_time("timestamp").alias("t")).where(F.col("t").isNotNull())
    return t.groupBy(F.window("t", "1 minute")).agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes"
    )


def sliding_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per two-minute window sliding every 30 seconds; each row lies in four windows."""
    t = events_table(spark, tables_dir).select(event_time("timestamp").alias("t")).where(F.col("t").isNotNull())
    return t.groupBy(F.window("t", "2 minutes", "30 seconds")).agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes"
    )


def json_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON-lines file read with the fixed event schema (the default) by the JSON reader.

    Blank lines give no row; a line that is not a JSON object gives a row of
    NULLs.
    """
    folder = f"{run_dir(spark, 'json_scan')}/events.jsonl"
    path = write_lines(read_lines_table(spark, tables_dir).select("line"), folder)
    schema = EVENT_SCHEMA
    json_schema = ", ".join(
        f"`{'$schema' if f.name == 'schema_uri' else f.name}` {f.dataType.simpleString()}" for f in schema.fields
    )
    return spark.read.schema(json_schema).json(path).withColumnRenamed("$schema", "schema_uri")


def json_stream_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded table streamed through the JSON file sink and read back."""
    spark = replay_session(spark)
    root = run_dir(spark, "json_stream_sink")
    q = runner.start_files(
        table_stream(spark, tables_dir, "recent_changes"),
        f"{root}/events",
        f"{root}/_checkpoint",
        "json",
        AVAILABLE_NOW,
    )
    runner.run_to_end(q)
    return spark.read.schema(EVENT_SCHEMA).json(f"{root}/events")


# The same results stated in SQL (DuckDB dialect); the tests compare them.

NESTED_FIELD_SQL = """
SELECT id, meta.id AS meta_id, meta.dt AS meta_dt, length.old AS length_old, length.new AS length_new
FROM recent_changes
"""

DERIVE_COLUMNS_SQL = """
SELECT id, "timestamp", make_timestamp("timestamp" * 1000000) AS event_time,
       CAST(length.new AS BIGINT) - CAST(length.old AS BIGINT) AS delta_length
FROM recent_changes
"""

FILTER_HUMAN_SQL = 'SELECT id, "user", bot, server_name FROM recent_changes WHERE bot = false'
FILTER_HOST_SUFFIX_SQL = "SELECT id, server_name FROM recent_changes WHERE ends_with(server_name, 'wikipedia.org')"
FILTER_KNOWN_USER_SQL = 'SELECT id, "user" FROM recent_changes WHERE "user" IS NOT NULL'
FILTER_TYPE_SQL = "SELECT id, type FROM recent_changes WHERE type = 'edit'"
FILTER_HAS_LENGTH_SQL = (
    "SELECT id, length.old AS length_old, length.new AS length_new FROM recent_changes WHERE length IS NOT NULL"
)
DECODE_VALUE_SQL = 'SELECT "partition", "offset", try(decode(value)) AS text FROM feed_records'
EVENT_TIME_SQL = 'SELECT id, "timestamp", make_timestamp("timestamp" * 1000000) AS event_time FROM recent_changes'
SIZE_DELTA_SQL = """
SELECT id, CAST(length.new AS BIGINT) - CAST(length.old AS BIGINT) AS delta_length
FROM recent_changes WHERE length IS NOT NULL
"""

TUMBLING_WINDOW_SQL = """
SELECT make_timestamp(m * 1000000) AS window_start, make_timestamp((m + 60) * 1000000) AS window_end,
       count(*) AS changes
FROM (SELECT "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m FROM recent_changes WHERE "timestamp" IS NOT NULL)
GROUP BY m
"""

SLIDING_WINDOW_SQL = """
SELECT make_timestamp((s - 30 * i) * 1000000) AS window_start,
       make_timestamp((s - 30 * i + 120) * 1000000) AS window_end, count(*) AS changes
FROM (SELECT "timestamp" - ((("timestamp" % 30) + 30) % 30) AS s FROM recent_changes WHERE "timestamp" IS NOT NULL)
CROSS JOIN (VALUES (0), (1), (2), (3)) AS shifts(i)
GROUP BY s - 30 * i
"""

_EVENT_NAME = "CASE WHEN coalesce(last_event, '') = '' THEN 'message' ELSE last_event END"

FILTER_NONEMPTY_PAYLOAD_SQL = PARSED_FRAMES_SQL + "SELECT frame_id, data FROM parsed WHERE data <> ''"
DEFAULT_EVENT_NAME_SQL = PARSED_FRAMES_SQL + f"SELECT frame_id, {_EVENT_NAME} AS event_type FROM parsed"
SSE_DECODE_SQL = PARSED_FRAMES_SQL + f"SELECT frame_id, data, {_EVENT_NAME} AS event_type FROM parsed WHERE data <> ''"
ENCODE_ENVELOPE_SQL = "SELECT frame_id, value FROM (" + SSE_INGEST_SQL + ") AS ingested"
