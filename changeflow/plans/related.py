"""Pages that the same people edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.plans.common import over_events
from changeflow.session import shared_dir

PAGE = ["server_name", "title"]


def related_pages(events: DataFrame, least_common: int = 2, least_share: float = 0.001) -> DataFrame:
    """Pairs of pages with more common editors than chance explains, as suggestions for editors.

    A pair needs ``least_common`` common editors, and ``least_share`` of all
    editors. So does each of its pages, and pages with fewer are left out
    before any pairs are made. What is left is at most ``1 / least_share`` times as
    many pages as an editor has on average, however large the input, which also
    bounds the pairs that a very active editor adds. Pages are numbered in
    the order of their names, so pairs are counted by two numbers.
    """
    shared_dir(events.sparkSession)
    human = (F.col("bot") == F.lit(False)) & F.col("type").isin("edit", "new") & (F.col("user") != "")
    visits = events.where(human).select(*PAGE, "user").dropna().distinct().checkpoint()
    everyone = visits.agg(F.countDistinct("user")).first()[0]

    def enough(editors: str) -> Column:
        return (F.col(editors) >= least_common) & (F.col(editors) / F.lit(everyone) >= least_share)

    pages = visits.groupBy(*PAGE).agg(F.count("*").alias("editors")).where(enough("editors")).orderBy(*PAGE)
    pages = pages.withColumn("page", F.monotonically_increasing_id()).checkpoint()
    kept = visits.join(pages, PAGE).select("user", "page")
    pairs = kept.withColumnRenamed("page", "a").join(kept.withColumnRenamed("page", "b"), "user").where("a < b")
    common = pairs.groupBy("a", "b").agg(F.count("*").alias("common_editors")).where(enough("common_editors"))
    for side in ("a", "b"):
        names = [F.col(old).alias(new) for old, new in zip(pages.columns, (f"server_{side}", f"title_{side}", f"editors_{side}", side))]
        common = common.join(pages.select(*names), side)
    expected = F.col("editors_a") * F.col("editors_b")
    found = common.where(F.col("common_editors") * everyone > expected)
    lift = (F.col("common_editors") * everyone / expected).alias("lift")
    return found.select("server_a", "title_a", "server_b", "title_b", "common_editors", "editors_a", "editors_b", lift)


related_pages_job = over_events(related_pages)

RELATED_PAGES_SQL = """
WITH v AS (
  SELECT DISTINCT server_name AS s, title AS t, "user" AS u FROM recent_changes
  WHERE bot = false AND type IN ('edit', 'new') AND server_name IS NOT NULL AND title IS NOT NULL AND "user" <> ''
), p AS (SELECT s, t, count(*) AS n FROM v GROUP BY s, t),
e AS (SELECT count(DISTINCT u) AS n FROM v),
c AS (
  SELECT a.s AS sa, a.t AS ta, b.s AS sb, b.t AS tb, count(*) AS n
  FROM v a JOIN v b ON a.u = b.u AND (a.s < b.s OR (a.s = b.s AND a.t < b.t)) GROUP BY ALL
)
SELECT sa AS server_a, ta AS title_a, sb AS server_b, tb AS title_b, c.n AS common_editors, a.n AS editors_a, b.n AS editors_b,
       (c.n * e.n)::DOUBLE / (a.n * b.n) AS lift
FROM c JOIN p a ON a.s = sa AND a.t = ta JOIN p b ON b.s = sb AND b.t = tb CROSS JOIN e
WHERE c.n >= 2 AND c.n * 1000 >= e.n AND c.n * e.n > a.n * b.n
"""
