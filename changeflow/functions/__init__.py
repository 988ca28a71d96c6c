"""Column expressions shared by the operators and analyses.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it runs inside the JVM and whole-stage code generation.
"""

from changeflow.functions.json import is_json_object, strip_bom
from changeflow.functions.text import is_ip_address, is_revert_comment
from changeflow.functions.time import (
    epoch_floor,
    event_time,
    instant_seconds,
    parse_iso_instant,
    seconds_to_timestamp,
)

__all__ = [
    "epoch_floor",
    "event_time",
    "instant_seconds",
    "is_ip_address",
    "is_json_object",
    "is_revert_comment",
    "parse_iso_instant",
    "seconds_to_timestamp",
    "strip_bom",
]
