"""Decoding of feed records into typed change events.

A record's value is UTF-8 JSON ``{"data": "<event JSON>", "event_type": ...}``.
Decoding is permissive, as the live job's is: unknown keys are ignored, and a
missing, mistyped or out-of-range field becomes NULL while its siblings
survive. A record that holds no event (NULL value, bytes that are not UTF-8,
text that is not one JSON object, no ``data``, or ``data`` that is not one
JSON object) decodes to an event whose every field is NULL; decoding never
drops a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json import is_json_object, loose, strip_bom, typed
from changeflow.schema import ENVELOPE_SCHEMA, EVENT_JSON_SCHEMA

POSITION_COLUMNS = ["partition", "offset"]


def value_text(value: Column | str = "value") -> Column:
    """Record bytes as text; NULL unless they are valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def envelope(value: Column | str = "value") -> Column:
    """The envelope struct ``<data, event_type>``; NULL when the value holds no JSON object."""
    text = value_text(value)
    return F.when(is_json_object(text), F.from_json(text, ENVELOPE_SCHEMA))


def event_schema_with(extra: dict[str, T.DataType] | None = None) -> T.StructType:
    """The event JSON schema, optionally extended by more top-level fields."""
    fields = list(EVENT_JSON_SCHEMA.fields)
    for name, dtype in (extra or {}).items():
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def event(data: Column | str, schema: T.StructType = EVENT_JSON_SCHEMA) -> Column:
    """The event struct parsed from payload text, for ``event_columns``; NULL unless the text is one JSON object."""
    d = F.col(data) if isinstance(data, str) else data
    return F.when(is_json_object(d), F.from_json(d, loose(schema)))


def event_columns(event_col: Column, schema: T.StructType = EVENT_JSON_SCHEMA) -> list[Column]:
    """Typed top-level columns of a parsed event; ``$schema`` becomes ``schema_uri``."""
    names = {"$schema": "schema_uri"}
    return [typed(event_col.getField(f.name), f.dataType).alias(names.get(f.name, f.name)) for f in schema.fields]


def parse_records(records: DataFrame, keep: list[str], schema: T.StructType = EVENT_JSON_SCHEMA) -> DataFrame:
    """``keep`` columns, ``env`` (NULL without an envelope) and ``ev`` (NULL without an event) of each record.

    Each text is checked and parsed once: each struct is produced by its own
    generator step, so neither the optimizer nor later filters copy a parse
    into several expressions.
    """
    with_envelope = records.select(*keep, F.inline(F.array(F.struct(envelope("value").alias("env")))))
    return with_envelope.select(*keep, "env", F.inline(F.array(F.struct(event(F.col("env.data"), schema).alias("ev")))))


def decode_records(
    records: DataFrame,
    keep: list[str] | None = None,
    extra_fields: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Feed records to decoded events, one row per record.

    ``keep`` names record columns carried along (for example ``partition`` and
    ``offset``).
    """
    keep, schema = list(keep or []), event_schema_with(extra_fields)
    return parse_records(records, keep, schema).select(*keep, *event_columns(F.col("ev"), schema))


def decode_lines(lines: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """JSON-lines text to decoded events with the fixed schema.

    A leading byte-order mark and white space around the object are ignored; a
    line that is not one complete JSON object gives an all-NULL event.
    """
    keep = list(keep or [])
    text = strip_bom(F.col(text_col))
    parsed = lines.select(*keep, F.inline(F.array(F.struct(event(text).alias("ev")))))
    return parsed.select(*[F.col(c) for c in keep], *event_columns(F.col("ev")))
