"""Analyses of what happened before and after a change of a page: missed edits, and what became of reverts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.functions.text import REVERT_PATTERN, is_revert_comment
from changeflow.operators.filters import of_type
from changeflow.plans.common import over_events

PAGE = ["server_name", "title"]


def missed_edits(events: DataFrame) -> DataFrame:
    """Changes whose old page size is none that the page can have had, as edits before them were not captured.

    A change may follow any change of its page at the latest earlier time, or
    another one of the same second. Changes are first gathered by page and
    second, so each page's history is one short row per second with changes.
    """
    changes = events.where(F.col("type").isin("edit", "new") & F.col("length.new").isNotNull()).select(
        *PAGE, "timestamp", F.struct(F.col("length.old").alias("old"), F.col("length.new").alias("new")).alias("change")
    )
    seconds = changes.dropna().groupBy(*PAGE, "timestamp").agg(F.collect_set("change").alias("changes"))
    order = Window.partitionBy(*PAGE).orderBy("timestamp")
    known = seconds.select("*", F.lag("timestamp").over(order).alias("last_seen"), F.lag("changes").over(order).alias("earlier"))
    each = known.where("last_seen IS NOT NULL").withColumn("change", F.explode("changes"))
    follows = "exists(earlier, x -> x.new = change.old) OR exists(changes, x -> x.new = change.old AND NOT x <=> change)"
    size = F.array_max("earlier.new")
    return each.where("change.old IS NOT NULL").where(~F.expr(follows)).select(
        *PAGE,
        "timestamp",
        F.col("change.old").alias("old_size"),
        F.col("change.new").alias("new_size"),
        "last_seen",
        size.alias("known_size"),
        (F.col("change.old").cast("long") - size).alias("missing_bytes"),
    )


missed_edits_job = over_events(missed_edits)

MISSED_EDITS_SQL = """
WITH c AS (
  SELECT DISTINCT server_name, title, "timestamp" AS t, length.old AS o, length.new AS n FROM recent_changes
  WHERE type IN ('edit', 'new') AND server_name IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL AND length.new IS NOT NULL
), s AS (
  SELECT c.*, (SELECT max(p.t) FROM c p WHERE p.server_name = c.server_name AND p.title = c.title AND p.t < c.t) AS seen
  FROM c WHERE o IS NOT NULL
), k AS (
  SELECT s.*, (SELECT max(p.n) FROM c p WHERE p.server_name = s.server_name AND p.title = s.title AND p.t = seen) AS known_size FROM s
)
SELECT server_name, title, t AS "timestamp", o AS old_size, n AS new_size, seen AS last_seen, known_size,
       o::BIGINT - known_size AS missing_bytes
FROM k AS s WHERE seen IS NOT NULL AND NOT EXISTS (
  FROM c p WHERE p.server_name = s.server_name AND p.title = s.title AND p.n = s.o
    AND (p.t = s.seen OR (p.t = s.t AND NOT (p.o IS NOT DISTINCT FROM s.o AND p.n = s.n))))
"""


#: Seconds before and after a revert in which the reverted user's edits belong to it.
RETURN_WITHIN = 86_400

#: The user whose edits a revert undoes, as the wiki software writes it into the summary.
REVERTED_USER = r"\[\[Special:Contributions/([^|\]]+)"


def reverts(events: DataFrame) -> DataFrame:
    """(page, timestamp, user, reverted_user), each revert of another user once."""
    edits = events.where(of_type("edit") & is_revert_comment("comment")).withColumn(
        "reverted_user", F.regexp_extract("comment", REVERTED_USER, 1)
    )
    first = F.expr("substring(comment, instr(comment, '[[Special:Contributions/') + 24, 1)")
    # An empty name right behind the first link is no name, even if another link follows.
    named = (F.col("reverted_user") != "") & ~first.isin("|", "]") & (F.col("reverted_user") != F.col("user"))
    return edits.where(named).select(*PAGE, "timestamp", "user", "reverted_user").dropna().distinct()


def revert_outcomes(events: DataFrame) -> DataFrame:
    """For each revert, whether the reverted user came back within a day, how soon, and restored an own page size.

    A revert meets only the edits that its reverted user made on that page
    within a day of it, one for each second and page size.
    """
    found = reverts(events)
    edits = events.where(of_type("edit")).select(
        *PAGE, F.col("user").alias("reverted_user"), F.col("timestamp").alias("at"), F.col("length.new").alias("size")
    )
    met = found.join(edits.distinct(), [*PAGE, "reverted_user"], "left")
    after = F.col("at") - F.col("timestamp")
    back, before = after.between(1, RETURN_WITHIN), after.between(-RETURN_WITHIN, -1)
    met = met.groupBy(*PAGE, "timestamp", "user", "reverted_user").agg(
        F.countDistinct(F.when(back, after)).alias("returns"),
        F.min(F.when(back, after)).alias("seconds_to_return"),
        F.collect_set(F.when(back, F.col("size"))).alias("later"),
        F.collect_set(F.when(before, F.col("size"))).alias("earlier"),
    )
    return met.withColumn("restored", F.arrays_overlap("later", "earlier")).drop("later", "earlier")


revert_outcomes_job = over_events(revert_outcomes)

REVERT_OUTCOMES_SQL = f"""
WITH e AS (
  SELECT server_name, title, "timestamp" AS t, "user" AS u, length.new AS n, comment FROM recent_changes
  WHERE type = 'edit' AND server_name IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
), r AS (
  SELECT DISTINCT server_name, title, t, u, regexp_extract(comment, '\\[\\[Special:Contributions/([^|\\]]*)', 1) AS v
  FROM e WHERE regexp_matches(comment, '{REVERT_PATTERN}') AND v <> '' AND v <> u
)
SELECT r.server_name, r.title, r.t AS "timestamp", r.u AS "user", v AS reverted_user,
       count(DISTINCT e.t) FILTER (WHERE e.t > r.t AND e.t <= r.t + 86400) AS returns,
       min(e.t - r.t) FILTER (WHERE e.t > r.t AND e.t <= r.t + 86400) AS seconds_to_return,
       coalesce(list_has_any(list(e.n) FILTER (WHERE e.n IS NOT NULL AND e.t > r.t AND e.t <= r.t + 86400),
                             list(e.n) FILTER (WHERE e.n IS NOT NULL AND e.t < r.t AND e.t >= r.t - 86400)), false) AS restored
FROM r LEFT JOIN e ON e.server_name = r.server_name AND e.title = r.title AND e.u = v
GROUP BY r.server_name, r.title, r.t, r.u, v
"""
