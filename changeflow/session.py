"""Session helpers and the shared work folder.

Streaming checkpoints, sinks and materialised intermediate tables must live in
storage every executor and the driver can reach. The cluster names that place
in ``spark.checkpoint.dir``; jobs read it from the session. Only a local
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "changeflow") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="changeflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/changeflow/{job}-{uuid.uuid4().hex[:12]}"


def replay_session(spark: SparkSession) -> SparkSession:
    """A child session for replaying a bounded input as a stream.

    Stateful streams fix their state partitions to the shuffle partition count
    when they first start. Where nobody has set that count, a replay gets one
    partition per core of the cluster instead of Spark's default. The child has
    all other settings of the caller's session, which stays untouched.
    """
    child = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if child.conf.get(name, None) != value and spark.conf.isModifiable(name):
            child.conf.set(name, value)
    if spark.conf.get(PARTITIONS) == "200" and not spark.sparkContext.getConf().contains(PARTITIONS):
        child.conf.set(PARTITIONS, str(spark.sparkContext.defaultParallelism))
    return child
