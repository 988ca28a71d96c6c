"""The change feed: a Kafka topic, or an export of one kept as Parquet files.

Both sources yield the Kafka record schema (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so everything
after the source is the same code. The Kafka source needs the
``spark-sql-kafka-0-10`` package matching the cluster's Spark version.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from changeflow.schema import FEED_TOPIC, KAFKA_RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic read from its earliest offset by default.

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions`` splits
    large topic partitions over more tasks without a shuffle, so decoding uses
    the whole cluster even when the topic has few partitions.
    """

    servers: str = "localhost:9092"
    topic: str = FEED_TOPIC
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    extra_options: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        if self.min_partitions:
            opts["minPartitions"] = str(int(self.min_partitions))
        opts.update(self.extra_options)
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.options()).load()

    def read(self, spark: SparkSession) -> DataFrame:
        opts = {k: v for k, v in self.options().items() if k != "maxOffsetsPerTrigger"}
        return spark.read.format("kafka").options(**opts).load()


@dataclass(frozen=True)
class FileFeed:
    """Feed records kept as Parquet with the Kafka record schema.

    ``path`` is a folder that receives files, or a single file. Files are
    taken in modification-time order, ``max_files_per_trigger`` at a time.
    """

    path: str
    max_files_per_trigger: int | None = None

    def _stream_path(self) -> str:
        p = self.path.rstrip("/")
        if p.endswith(".parquet"):
            parent, name = posixpath.split(p)
            return f"{parent}/{{{name}}}"
        return p

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(self.max_files_per_trigger))
        return reader.parquet(self._stream_path())

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(self.path)


def kafka_sink_options(servers: str, topic: str = FEED_TOPIC) -> dict[str, str]:
    """Options of the Kafka sink that publishes records to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_replay(records: DataFrame, folder: str) -> str:
    """Lay a topic export out as Parquet files for a file-stream replay, a few at least.

    Each file becomes one micro-batch under ``maxFilesPerTrigger=1``, which
    lets a replay exercise multi-batch behaviour (restarts, state across
    batches) on a bounded export. Rows are unchanged; topic partitions and
    ranges of their offsets stay together.
    """
    records.repartitionByRange("partition", "offset").write.parquet(folder)
    return folder


def publish_stream_to_kafka(records, servers: str, checkpoint: str, topic: str = FEED_TOPIC):
    """Continuously publish a stream of keyless records (``key``, ``value``) to a Kafka topic."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_captures(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Captured feed text: files of whole frames, in folders ``connection_id=N``, as a table or as a stream.

    Columns: value (the whole text of a file), connection_id. A long connection
    is best kept in several files, as each is read as one value.
    """
    reader = spark.readStream if stream else spark.read
    return reader.schema("value string, connection_id long").option("wholetext", True).format("text").load(path)
