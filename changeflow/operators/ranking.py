"""The k largest rows of each group, ties included.

``rank`` is 1 plus the number of rows of the group with a strictly larger
value, so ties share a rank and may yield more than k rows. Spark applies the
limit on the rank within each input partition before the shuffle, so no task
receives a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int) -> DataFrame:
    """Rows of ``df`` with rank <= k within their group, plus an int ``rank`` column."""
    largest_first = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    return df.withColumn("rank", F.rank().over(largest_first)).where(F.col("rank") <= k)
