"""Small helpers shared by the analyses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.time import epoch_floor, seconds_to_timestamp
from changeflow.sources.tables import read_table


def events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded change-event table."""
    return read_table(spark, tables_dir, "recent_changes")


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def bucket_start(seconds: str | Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of ``size`` seconds, as epoch seconds."""
    return epoch_floor(seconds, size)


def as_timestamp(seconds: str | Column) -> Column:
    return seconds_to_timestamp(seconds)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def over_events(fn: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job ``(spark, tables_dir) -> DataFrame`` applying ``fn`` to the decoded change-event table."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(events_table(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = fn.__doc__
    return job
