"""Batch analyses over the raw feed: decoding, quarantine, field type errors,
ingest lag and log actions.

The feed export has the Kafka record schema, so these jobs run unchanged over
``KafkaFeed(...).read(spark)`` on a cluster with the Kafka connector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json import is_json_object
from changeflow.functions.time import instant_seconds
from changeflow.operators.decode import POSITION_COLUMNS, decode_records, envelope, event_columns, parse_records
from changeflow.operators.filters import is_human, of_type
from changeflow.plans.common import count_where
from changeflow.schema import EVENT_COLUMNS
from changeflow.session import replay_session, run_dir
from changeflow.sources.feed import FileFeed
from changeflow.sources.tables import spread, table_path
from changeflow.streaming import runner
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.sinks import read_snapshot, snapshot_writer


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed export as a batch, spread over the cores when it arrives in few splits."""
    return spread(FileFeed(table_path(tables_dir, "feed_records")).read(spark))


def envelope_decode(records: DataFrame) -> DataFrame:
    """Each record's envelope: payload text and event name, NULL when the value holds no JSON object."""
    env = envelope("value")
    return records.select("partition", "offset", env["data"].alias("data"), env["event_type"].alias("event_type"))


def event_decode(records: DataFrame) -> DataFrame:
    """Each record decoded into a typed event, keeping its position in the topic."""
    ev = decode_records(records, keep=["partition", "offset"])
    return ev.select(
        "partition",
        "offset",
        "id",
        "type",
        "namespace",
        "title",
        "timestamp",
        "user",
        "bot",
        "minor",
        "patrolled",
        "server_name",
        "wiki",
        F.col("length.old").alias("length_old"),
        F.col("length.new").alias("length_new"),
        F.col("meta.id").alias("meta_id"),
        F.col("meta.dt").alias("meta_dt"),
    )


def decode_or_quarantine(
    records: DataFrame, path: str, keep: Sequence[str] = POSITION_COLUMNS, need_id: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write feed records to ``path`` once: as events, or with the reason why they are none.

    Returns the decoded events and the quarantined records (reason, raw), both
    with the record columns in ``keep``. With ``need_id``, an event without a
    ``meta.id`` is quarantined too.
    """
    data, event = F.col("env.data"), dict(zip(EVENT_COLUMNS, event_columns(F.col("ev"))))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("env").isNull(), "bad_envelope")
        .when(data.isNull(), "no_data")
        .when(F.col("ev").isNull(), "bad_event")
    )
    if need_id:
        reason = reason.when(event["meta"]["id"].isNull(), "no_event_id")
    tagged = parse_records(records, [*keep, "value"]).select(
        *keep,
        *event.values(),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("raw"),
        reason.isNotNull().alias("quarantined"),
    )
    tagged.write.partitionBy("quarantined").parquet(path)
    # The schema is given, as a folder without records of one kind has no part for it.
    written = records.sparkSession.read.schema(tagged.schema).parquet(path)
    return (
        written.where("NOT quarantined").select(*keep, *EVENT_COLUMNS),
        written.where("quarantined").select(*keep, "reason", "raw"),
    )


def decode_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records set aside while the others were written as events."""
    return decode_or_quarantine(feed_records(spark, tables_dir), f"{run_dir(spark, 'decode_quarantine')}/records")[1]


# The typed fields checked for values that the fixed schema cannot hold.
CHECKED_FIELDS = ["id", "namespace", "timestamp", "bot", "minor", "patrolled", "length.old", "length.new"]

_CHECKED_TYPES = {"id": "bigint", "namespace": "int", "timestamp": "bigint", "length.old": "int", "length.new": "int"}

_CHECKED_SCHEMA = (
    "id variant, namespace variant, timestamp variant, bot variant, minor variant, patrolled variant, "
    "length struct<old: variant, new: variant>"
)


def field_type_errors(records: DataFrame) -> DataFrame:
    """Per checked field, events carrying a non-null value the fixed schema turns into NULL.

    Quoted numbers and booleans, fractions and out-of-range integers are
    errors. Each payload is parsed once, with the kind of every value kept.
    """
    with_envelope = records.select(F.inline(F.array(F.struct(envelope("value").alias("env")))))
    data = F.col("env.data")
    parsed = F.when(is_json_object(data), F.from_json(data, _CHECKED_SCHEMA))
    events = with_envelope.select(F.inline(F.array(F.struct(parsed.alias("ev")))))

    def wrong(field: str) -> Column:
        value = F.col(f"ev.{field}")
        kind = F.schema_of_variant(value)
        if field not in _CHECKED_TYPES:
            return ~kind.isin("VOID", "BOOLEAN")
        fits = (kind == "BIGINT") & F.try_variant_get(value, "$", _CHECKED_TYPES[field]).isNotNull()
        return (kind != "VOID") & ~fits

    totals = events.agg(*[count_where(wrong(f)).alias(f.replace(".", "_")) for f in CHECKED_FIELDS])
    stacked = ", ".join(f"'{f}', {f.replace('.', '_')}" for f in CHECKED_FIELDS)
    return totals.select(F.expr(f"stack({len(CHECKED_FIELDS)}, {stacked}) AS (field, bad_records)"))


def ingest_lag_per_minute(records: DataFrame) -> DataFrame:
    """Per minute of record time: records, timed events and how far event time lags record time."""
    decoded = decode_records(records.withColumnRenamed("timestamp", "record_time"), keep=["record_time"])
    lag = instant_seconds(F.col("record_time")) - F.col("timestamp")
    per_minute = decoded.groupBy(F.window("record_time", "1 minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("timestamp").alias("timed_events"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return per_minute.select(
        F.col("window.start").alias("minute_start"), "records", "timed_events", "avg_lag_seconds", "max_lag_seconds"
    )


def log_actions(events: DataFrame) -> DataFrame:
    """Log events per server, log type and action (fields outside the fixed schema)."""
    logs = events.where(of_type("log"))
    return logs.groupBy("server_name", "log_type", "log_action").agg(
        F.count(F.lit(1)).alias("changes"), count_where(is_human()).alias("human_changes")
    )


LOG_FIELDS = {"log_type": T.StringType(), "log_action": T.StringType()}

LOG_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("server_name", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("log_action", T.StringType()),
        T.StructField("changes", T.LongType()),
        T.StructField("human_changes", T.LongType()),
    ]
)


def log_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log actions counted over the feed read as a stream, kept as a snapshot."""
    spark = replay_session(spark)
    stream = FileFeed(table_path(tables_dir, "feed_records")).read_stream(spark)
    events = decode_records(stream, extra_fields=LOG_FIELDS)
    root = run_dir(spark, "log_actions")
    q = runner.start_foreach_batch(
        log_actions(events), snapshot_writer(f"{root}/snapshot"), f"{root}/_checkpoint", "complete", AVAILABLE_NOW
    )
    runner.run_to_end(q)
    return read_snapshot(spark, f"{root}/snapshot", LOG_ACTIONS_SCHEMA)


def envelope_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope_decode(feed_records(spark, tables_dir))


def event_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_decode(feed_records(spark, tables_dir))


def field_type_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_type_errors(feed_records(spark, tables_dir))


def ingest_lag_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_lag_per_minute(feed_records(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect); the tests compare them.
# A value decodes when it is valid UTF-8 holding one
# JSON object; the event inside ``data`` must be one JSON object too. Typed
# fields accept only JSON values of their own type and range.


def _long(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END"
    )


def _int(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS INTEGER) END"
    )


def _bool(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN json_extract({doc}, '{path}')::BOOLEAN END"


def _str(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


DECODED_FEED_SQL = _DECODED = """
WITH txt AS (
  SELECT *, try(decode(value)) AS vt FROM feed_records
), env AS (
  SELECT *, CASE WHEN json_valid(vt) AND json_type(vt) = 'OBJECT' THEN vt END AS ev FROM txt
), dat AS (
  SELECT *, json_extract_string(ev, '$.data') AS data, json_extract_string(ev, '$.event_type') AS event_type FROM env
), doc AS (
  SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d FROM dat
)
"""

ENVELOPE_DECODE_SQL = _DECODED + """
SELECT "partition", "offset", data, event_type FROM doc
"""

EVENT_DECODE_SQL = _DECODED + f"""
SELECT "partition", "offset",
       {_long('d', '$.id')} AS id, {_str('d', '$.type')} AS type, {_int('d', '$.namespace')} AS namespace,
       {_str('d', '$.title')} AS title, {_long('d', '$.timestamp')} AS "timestamp", {_str('d', '$.user')} AS "user",
       {_bool('d', '$.bot')} AS bot, {_bool('d', '$.minor')} AS minor, {_bool('d', '$.patrolled')} AS patrolled,
       {_str('d', '$.server_name')} AS server_name, {_str('d', '$.wiki')} AS wiki,
       {_int('d', '$.length.old')} AS length_old, {_int('d', '$.length.new')} AS length_new,
       {_str('d', '$.meta.id')} AS meta_id, {_str('d', '$.meta.dt')} AS meta_dt
FROM doc
"""

DECODE_QUARANTINE_SQL = _DECODED + """
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN ev IS NULL THEN 'bad_envelope'
            WHEN data IS NULL THEN 'no_data' ELSE 'bad_event' END AS reason,
       value AS raw
FROM doc WHERE d IS NULL
"""

_TYPED = {
    "id": _long,
    "namespace": _int,
    "timestamp": _long,
    "bot": _bool,
    "minor": _bool,
    "patrolled": _bool,
    "length.old": _int,
    "length.new": _int,
}
_CHECKS = {
    name: f"json_type(d, '$.{name}') <> 'NULL' AND ({typed('d', '$.' + name)}) IS NULL"
    for name, typed in _TYPED.items()
}

FIELD_TYPE_ERRORS_SQL = _DECODED + "\n UNION ALL ".join(
    f"SELECT '{name}' AS field, count(*) FILTER (WHERE coalesce({cond}, false)) AS bad_records FROM doc WHERE d IS NOT NULL"
    for name, cond in _CHECKS.items()
)

INGEST_LAG_PER_MINUTE_SQL = _DECODED + f"""
, lagged AS (
  SELECT epoch_us("timestamp") // 60000000 AS m,
         {_long('d', '$.timestamp')} AS et,
         epoch_us("timestamp") / 1000000.0 - {_long('d', '$.timestamp')} AS lag
  FROM doc
)
SELECT make_timestamp(m * 60000000) AS minute_start, count(*) AS records, count(et) AS timed_events,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM lagged GROUP BY m
"""

LOG_ACTIONS_SQL = _DECODED + f"""
, ev AS (
  SELECT {_str('d', '$.server_name')} AS server_name, {_str('d', '$.log_type')} AS log_type,
         {_str('d', '$.log_action')} AS log_action, {_str('d', '$.type')} AS type, {_bool('d', '$.bot')} AS bot
  FROM doc
)
SELECT server_name, log_type, log_action, count(*) AS changes, count(*) FILTER (WHERE bot = false) AS human_changes
FROM ev WHERE type = 'log' GROUP BY server_name, log_type, log_action
"""

# The decoded feed as typed events, for SQL over the feed's analyses.
DECODED_EVENTS_SQL = _DECODED + f"""
, events AS (
  SELECT "partition", "offset", "timestamp" AS record_time, {_str('d', '$.title')} AS title,
         {_str('d', '$.meta.id')} AS meta_id,
         {_str('d', '$.log_type')} AS log_type, {_str('d', '$.log_action')} AS log_action,
         {_str('d', '$.server_name')} AS server_name, {_str('d', '$.type')} AS type,
         {_str('d', '$.user')} AS "user", {_bool('d', '$.bot')} AS bot, {_long('d', '$.timestamp')} AS "timestamp",
         {_int('d', '$.length.old')} AS length_old, {_int('d', '$.length.new')} AS length_new,
         json_type(d, '$.length') = 'OBJECT' AS has_length
  FROM doc
)
"""
