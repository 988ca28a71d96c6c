"""Parsing of Server-Sent Events frames with built-in higher-order functions.

A frame is the text between two blank lines. Lines end at LF, CRLF or CR. A
line starting with ':' is a comment; otherwise the field name is the text
before the first ':' and the value is the rest, less one leading space; a line
without ':' is a field with an empty value. ``data`` joins the frame's data
values with LF; the event name is the last ``event`` value, defaulting to
``message`` when absent or empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EVENT = "message"


def split_frames(text: Column) -> Column:
    """The frames of a captured text: blank lines end them. Line ends are LF, CRLF or CR, mixed freely."""
    return F.split(text, "(?:\\r\\n|\\r(?!\\n)|\\n){2,}")


def frame_lines(frame: Column) -> Column:
    # A line end at the very end starts no further line.
    return F.split(F.regexp_replace(frame, "(\\r\\n|\\r|\\n)\\z", ""), "\\r\\n|\\r|\\n")


def _field(line: Column) -> Column:
    colon = F.instr(line, ":")
    name = F.when(colon > 0, F.substring_index(line, ":", 1)).otherwise(line)
    rest = F.when(colon > 0, F.substr(line, colon + 1)).otherwise(F.lit(""))
    value = F.regexp_replace(rest, "^ ", "")
    return F.struct(
        F.when(line.startswith(":"), F.lit(None)).otherwise(name).alias("name"),
        value.alias("value"),
    )


def frame_fields(frame: Column) -> Column:
    """Array of ``<name, value>`` for the frame's field lines (comments have a NULL name)."""
    return F.transform(frame_lines(frame), _field)


def frame_data(frame: Column) -> Column:
    data_values = F.transform(F.filter(frame_fields(frame), lambda f: f["name"] == "data"), lambda f: f["value"])
    return F.array_join(data_values, "\n")


def frame_event(frame: Column) -> Column:
    events = F.filter(frame_fields(frame), lambda f: f["name"] == "event")
    last = F.try_element_at(events, F.lit(-1))["value"]
    return F.when(F.coalesce(last, F.lit("")) == "", F.lit(DEFAULT_EVENT)).otherwise(last)


def is_comment_frame(frame: Column) -> Column:
    """Every line of the frame is a comment."""
    return F.forall(frame_lines(frame), lambda line: line.startswith(":"))


def envelope_json(data: Column, event_type: Column) -> Column:
    """The UTF-8 JSON envelope ``{"data": ..., "event_type": ...}`` as bytes."""
    return F.to_json(F.struct(data.alias("data"), event_type.alias("event_type"))).cast("binary")
