"""Neighbouring values in the order of a whole table, without one task holding all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.session import shared_dir


def with_next(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``next``, the value of ``column`` that follows in the table; NULL for the last one.

    Rows are sorted into one range per task. The last row of a range is followed
    by the first of the next range that has any; these first values, one per
    task, are all that is collected. NULL values are dropped.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ranged = rows.where(F.col(column).isNotNull()).repartitionByRange(column)
    # Written, so that every row keeps its range in all that follows.
    ranged = ranged.withColumn("task", F.spark_partition_id()).checkpoint()
    firsts = ranged.groupBy("task").agg(F.min(column).alias("after")).orderBy("task").collect()
    edges = [(one.task, other.after) for one, other in zip(firsts, firsts[1:])]
    kind = ranged.schema[column].dataType.simpleString()
    edges = F.broadcast(spark.createDataFrame(edges, f"task int, after {kind}"))
    inside = F.lead(column).over(Window.partitionBy("task").orderBy(column))
    found = ranged.withColumn("next", inside).join(edges, "task", "left")
    return found.withColumn("next", F.coalesce("next", "after")).drop("task", "after")
