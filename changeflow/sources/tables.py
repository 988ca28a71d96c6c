"""Parquet tables kept one file (or folder) per table under a common folder.

``tables_dir`` holds ``recent_changes.parquet`` (decoded events),
``feed_records.parquet`` (a topic export with the Kafka record schema),
``event_lines.parquet`` (a JSON-lines file, one row per line) and
``sse_frames.parquet`` (a raw Server-Sent Events capture).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and column pruning reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_glob(path: str) -> str:
    # The file stream source lists a folder or a glob; a table stored as a
    # single file is addressed through a one-name glob of its folder.
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of Parquet files (the whole table available at start)."""
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder that receives new files as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than the cluster has cores.

    CPU-heavy row work (JSON decoding, frame parsing) runs one task per input
    split; a table stored as one small file would otherwise be decoded by a
    single core. Inputs already split at least as finely as the default
    parallelism, as any large table is, are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
