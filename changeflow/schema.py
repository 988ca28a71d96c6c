"""Fixed schemas of the change feed.

The feed carries each change event twice encoded: a Kafka record whose value is
a JSON envelope ``{"data": "<event as JSON text>", "event_type": "message"}``.
The event schema below is the contract every decoder and analysis relies on;
fields outside it are ignored unless a job asks for them explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope written by the SSE bridge: payload text and SSE event name.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType(), True),
        T.StructField("request_id", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("domain", T.StringType(), True),
        T.StructField("stream", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)

LENGTH_SCHEMA = T.StructType(
    [
        T.StructField("old", T.IntegerType(), True),
        T.StructField("new", T.IntegerType(), True),
    ]
)


def _event_fields(schema_key: str) -> list[T.StructField]:
    return [
        T.StructField(schema_key, T.StringType(), True),
        T.StructField("meta", META_SCHEMA, True),
        T.StructField("id", T.LongType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("namespace", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("title_url", T.StringType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("bot", T.BooleanType(), True),
        T.StructField("minor", T.BooleanType(), True),
        T.StructField("patrolled", T.BooleanType(), True),
        T.StructField("server_name", T.StringType(), True),
        T.StructField("wiki", T.StringType(), True),
        T.StructField("length", LENGTH_SCHEMA, True),
    ]


# The event as it appears inside the payload JSON (its first key is "$schema").
EVENT_JSON_SCHEMA = T.StructType(_event_fields("$schema"))

# The decoded event as stored in tables: "$schema" is renamed to schema_uri so
# that the column needs no quoting in SQL.
EVENT_SCHEMA = T.StructType(_event_fields("schema_uri"))

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# A record as the Kafka source delivers it.
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The topic the bridge publishes to and the analyses subscribe to.
FEED_TOPIC = "sse-topic"
