"""Event-time helpers.

Events carry ``timestamp`` as epoch seconds. A few producers send milliseconds
in that field, which lands tens of thousands of years in the future; those
values are still valid instants and are kept. Only values whose microseconds
would not fit in 64 bits become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude, in seconds, that a Spark timestamp (64-bit microseconds) holds.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (integral) to TIMESTAMP; NULL when out of range."""
    s = _col(seconds)
    return F.when(s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def event_time(seconds: Column | str = "timestamp") -> Column:
    """The event time of a change: its ``timestamp`` field as a TIMESTAMP."""
    return seconds_to_timestamp(seconds)


def epoch_floor(seconds: Column | str, size: int) -> Column:
    """Start, in epoch seconds, of the epoch-aligned bucket of ``size`` seconds."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(size).cast("long"))


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 UTC text such as ``2026-11-03T09:00:17.686Z`` to a TIMESTAMP.

    Unreadable text gives NULL. The zone suffix is parsed, so the result does
    not depend on the session time zone.
    """
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def instant_seconds(ts: Column | str) -> Column:
    """A TIMESTAMP as fractional epoch seconds (double)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
