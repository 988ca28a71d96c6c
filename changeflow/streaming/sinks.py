"""Micro-batch sinks and their readers.

* snapshot: the whole running result, rewritten after each micro-batch that
  has data (complete output mode). The rewrite is an overwrite in place, so a
  reader can briefly see an empty folder.
* changelog: each micro-batch's changed groups (update output mode) written to
  its own ``batch_id=N`` folder. A retried batch overwrites its folder, so
  retries never duplicate rows; readers take the version with the highest
  batch id per key and never sum versions.

Both skip empty micro-batches, leaving earlier output intact, and evaluate the
batch once: it is persisted, tested for emptiness, written, then released.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"

BatchWriter = Callable[[DataFrame, int], None]


def snapshot_writer(
    path: str,
    fmt: str = "json",
    sort: Sequence[Column] | None = None,
    single_file: bool = True,
) -> BatchWriter:
    """A ``foreachBatch`` function that replaces the snapshot at ``path``, optionally sorted."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            out = batch.orderBy(*sort) if sort else batch
            out = out.coalesce(1) if single_file else out
            out.write.mode("overwrite").format(fmt).save(path)
        finally:
            batch.unpersist()

    return write


def changelog_writer(
    path: str,
    fmt: str = "json",
    sort: Sequence[Column] | None = None,
    single_file: bool = False,
) -> BatchWriter:
    """A ``foreachBatch`` function that writes each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            out = batch
            if sort:
                out = out.orderBy(*sort)
            if single_file:
                out = out.coalesce(1)
            out.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    return write


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """The current snapshot; empty when no batch with data has run."""
    return _read(spark, path, schema, fmt)


def read_changelog(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Every version in a changelog, tagged with the batch id that wrote it."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    return _read(spark, path, full, fmt)


def latest_versions(versions: DataFrame, keys: Sequence[str], version_col: str = BATCH_COLUMN) -> DataFrame:
    """One row per key: the row with the highest version; other columns unchanged.

    Grouped with a partial ``max_by``, so each key's versions are reduced on
    the map side before the shuffle.
    """
    values = [c for c in versions.columns if c not in keys and c != version_col]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(version_col)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_changelog_latest(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    fmt: str = "json",
) -> DataFrame:
    """A changelog read back as its current result, columns in ``schema`` order."""
    latest = latest_versions(read_changelog(spark, path, schema, fmt), keys)
    return latest.select(*[f.name for f in schema.fields])
