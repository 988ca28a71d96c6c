"""Page-level analyses: most changed pages, reverts, edit wars, large removals
and category membership changes. A page is a (server_name, title) pair,
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import is_revert_comment
from changeflow.operators.filters import of_type
from changeflow.operators.ranking import top_k_with_ties
from changeflow.plans.common import over_events, as_timestamp, bucket_start, count_where, ratio


def top_pages_per_hour(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most changed pages (edits and creations) per event-time hour, with distinct editors; ties kept."""
    rows = events.where(
        F.col("type").isin("edit", "new")
        & F.col("server_name").isNotNull()
        & F.col("title").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    counts = rows.groupBy(bucket_start("timestamp", 3600).alias("_h"), "server_name", "title").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("user").alias("editors")
    )
    top = top_k_with_ties(counts, ["_h"], "changes", k)
    return top.select(as_timestamp("_h").alias("hour_start"), "server_name", "title", "changes", "editors", "rank")


def revert_activity(events: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Reverting edits per server and window, with their share of all edits."""
    edits = events.where(of_type("edit") & F.col("timestamp").isNotNull())
    counts = edits.groupBy("server_name", bucket_start("timestamp", window_seconds).alias("_w")).agg(
        F.count(F.lit(1)).alias("edits"), count_where(is_revert_comment("comment")).alias("reverts")
    )
    return counts.select(
        "server_name",
        as_timestamp("_w").alias("window_start"),
        "edits",
        "reverts",
        ratio(F.col("reverts"), F.col("edits")).alias("revert_share"),
    )


def edit_war_pages(events: DataFrame, min_reverts: int = 3, min_reverters: int = 2) -> DataFrame:
    """Pages with at least ``min_reverts`` reverting edits by at least ``min_reverters`` users."""
    reverts = events.where(
        of_type("edit")
        & F.col("server_name").isNotNull()
        & F.col("title").isNotNull()
        & is_revert_comment("comment")
    )
    per_page = reverts.groupBy("server_name", "title").agg(
        F.count(F.lit(1)).alias("reverts"),
        F.countDistinct("user").alias("reverters"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_page.where((F.col("reverts") >= min_reverts) & (F.col("reverters") >= min_reverters)).select(
        "server_name",
        "title",
        "reverts",
        "reverters",
        as_timestamp("_first").alias("first_revert"),
        as_timestamp("_last").alias("last_revert"),
    )


def large_removals(events: DataFrame, min_old_size: int = 1000, removed_share: float = 0.9) -> DataFrame:
    """Edits that removed at least ``removed_share`` of a page of at least ``min_old_size`` bytes."""
    old = F.col("length.old").cast("long")
    new = F.col("length.new").cast("long")
    keep_tenths = round((1 - removed_share) * 10)
    cond = of_type("edit") & old.isNotNull() & new.isNotNull() & (old >= min_old_size) & (new * 10 <= old * keep_tenths)
    return events.where(cond).select(
        F.col("meta.id").alias("meta_id"),
        "id",
        "server_name",
        "title",
        "user",
        "bot",
        "timestamp",
        F.col("length.old").alias("old_size"),
        F.col("length.new").alias("new_size"),
    )


def category_changes(events: DataFrame) -> DataFrame:
    """Pages added to and removed from each category page, from categorization events."""
    rows = events.where(of_type("categorize") & F.col("server_name").isNotNull() & F.col("title").isNotNull())
    added = F.coalesce(F.col("comment").contains(" added to category"), F.lit(False))
    removed = F.coalesce(F.col("comment").contains(" removed from category"), F.lit(False))
    return rows.groupBy("server_name", F.col("title").alias("category")).agg(
        count_where(added).alias("added"),
        count_where(~added & removed).alias("removed"),
        count_where(~added & ~removed).alias("other_changes"),
    )


top_pages_per_hour_job = over_events(top_pages_per_hour)
revert_activity_job = over_events(revert_activity)
edit_war_pages_job = over_events(edit_war_pages)
large_removals_job = over_events(large_removals)
category_changes_job = over_events(category_changes)


# The same results stated in SQL (DuckDB dialect); the tests compare them.

_REVERT = "regexp_matches(comment, '^\\s*(?i:reverted edits by|undid revision)')"

TOP_PAGES_PER_HOUR_SQL = """
WITH c AS (
  SELECT "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS h, server_name, title,
         count(*) AS changes, count(DISTINCT "user") AS editors
  FROM recent_changes
  WHERE type IN ('edit', 'new') AND server_name IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY h, server_name, title
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY h ORDER BY changes DESC) AS INTEGER) AS rank FROM c)
SELECT make_timestamp(h * 1000000) AS hour_start, server_name, title, changes, editors, rank FROM r WHERE rank <= 10
"""

REVERT_ACTIVITY_SQL = f"""
WITH e AS (
  SELECT server_name, "timestamp" - ((("timestamp" % 600) + 600) % 600) AS w,
         coalesce({_REVERT}, false) AS rv
  FROM recent_changes WHERE type = 'edit' AND "timestamp" IS NOT NULL
)
SELECT server_name, make_timestamp(w * 1000000) AS window_start, count(*) AS edits,
       count(*) FILTER (WHERE rv) AS reverts, (count(*) FILTER (WHERE rv))::DOUBLE / count(*) AS revert_share
FROM e GROUP BY server_name, w
"""

EDIT_WAR_PAGES_SQL = f"""
SELECT server_name, title, count(*) AS reverts, count(DISTINCT "user") AS reverters,
       make_timestamp(min("timestamp") * 1000000) AS first_revert,
       make_timestamp(max("timestamp") * 1000000) AS last_revert
FROM recent_changes
WHERE type = 'edit' AND server_name IS NOT NULL AND title IS NOT NULL AND coalesce({_REVERT}, false)
GROUP BY server_name, title
HAVING count(*) >= 3 AND count(DISTINCT "user") >= 2
"""

LARGE_REMOVALS_SQL = """
SELECT meta.id AS meta_id, id, server_name, title, "user", bot, "timestamp",
       length.old AS old_size, length.new AS new_size
FROM recent_changes
WHERE type = 'edit' AND length.old >= 1000 AND CAST(length.new AS BIGINT) * 10 <= length.old
"""

CATEGORY_CHANGES_SQL = """
WITH c AS (
  SELECT server_name, title AS category,
         coalesce(contains(comment, ' added to category'), false) AS a,
         coalesce(contains(comment, ' removed from category'), false) AS r
  FROM recent_changes
  WHERE type = 'categorize' AND server_name IS NOT NULL AND title IS NOT NULL
)
SELECT server_name, category, count(*) FILTER (WHERE a) AS added,
       count(*) FILTER (WHERE NOT a AND r) AS removed,
       count(*) FILTER (WHERE NOT a AND NOT r) AS other_changes
FROM c GROUP BY server_name, category
"""
