"""Per-user analyses: activity ranking, sessions, reach across wikis, bursts,
heavy hitters, co-editing components and distinct-editor estimates.

User names compare exactly: case, white space and Unicode form matter, and
the empty name is a user. One bot account can make a tenth of all changes, so
every analysis here either aggregates with a map-side combine or bounds the
rows a single account sends to one task (see the sessionizer and ranking).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.components import connected_components
from changeflow.operators.filters import is_bot, is_human, known_user, of_type, size_delta
from changeflow.operators.ranking import top_k_with_ties
from changeflow.operators.sessions import sessionize
from changeflow.plans.common import over_events, as_timestamp, bucket_start, count_where


def top_users_per_window(events: DataFrame, window_seconds: int = 600, k: int = 10) -> DataFrame:
    """The k most active known human users in each event-time window, ties kept."""
    counts = (
        events.where(is_human() & known_user() & F.col("timestamp").isNotNull())
        .groupBy(bucket_start("timestamp", window_seconds).alias("_w"), "user")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    top = top_k_with_ties(counts, ["_w"], "changes", k)
    return top.select(as_timestamp("_w").alias("window_start"), "user", "changes", "rank")


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's activity sessions, split by at least ``gap_seconds`` of silence; bots included."""
    sessions = sessionize(events, "user", "timestamp", "server_name", gap=gap_seconds)
    return sessions.select(
        "user",
        as_timestamp("session_start").alias("session_start"),
        as_timestamp("session_end").alias("session_end"),
        "changes",
        F.col("attributes").alias("servers"),
    )


def cross_wiki_users(events: DataFrame, min_servers: int = 3) -> DataFrame:
    """Users active on at least ``min_servers`` distinct servers."""
    counts = (
        events.where(known_user() & F.col("server_name").isNotNull())
        .groupBy("user")
        .agg(
            F.countDistinct("server_name").alias("servers"),
            F.count(F.lit(1)).alias("changes"),
            count_where(is_human()).alias("human_changes"),
        )
    )
    return counts.where(F.col("servers") >= min_servers)


def bot_bursts(events: DataFrame, min_changes: int = 10) -> DataFrame:
    """Bot accounts making at least ``min_changes`` changes within one minute."""
    counts = (
        events.where(is_bot() & known_user() & F.col("timestamp").isNotNull())
        .groupBy("user", bucket_start("timestamp", 60).alias("_m"))
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("server_name").alias("servers"))
    )
    return counts.where(F.col("changes") >= min_changes).select(
        "user", as_timestamp("_m").alias("minute_start"), "changes", "servers"
    )


def heavy_hitter_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users who each make at least ``share`` of all changes with a known user.

    Counts are exact: the grouped count combines on the map side, so the
    shuffle carries one row per user and input partition. The reported
    ``est_changes`` is therefore the exact count.
    """
    named = events.where(known_user()).select("user")
    counts = named.groupBy("user").agg(F.count(F.lit(1)).alias("est_changes"))
    total = named.count()
    return counts.where(F.col("est_changes") >= F.lit(share * total))


def coedit_components(events: DataFrame) -> DataFrame:
    """Human users grouped into components linked by editing the same pages.

    Component names are the smallest user name of the component (code-point
    order); a user without links forms a component alone.
    """
    humans = events.where(is_human() & known_user() & (F.col("user") != F.lit("")))
    vertices = humans.select("user")
    memberships = humans.where(F.col("server_name").isNotNull() & F.col("title").isNotNull()).select(
        "user", F.struct("server_name", "title").alias("page")
    )
    comps = connected_components(vertices, memberships, "user", "page")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("user", "component", "component_size")


def approx_distinct_editors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per server and event-time hour (HyperLogLog++, error ``rsd``)."""
    timed = events.where(F.col("server_name").isNotNull() & F.col("timestamp").isNotNull())
    return timed.groupBy("server_name", bucket_start("timestamp", 3600).alias("_h")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("user", rsd).alias("est_users"),
    ).select("server_name", as_timestamp("_h").alias("hour_start"), "changes", "est_users")


def size_change_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the edit size change per server.

    Greenwald-Khanna summaries are merged across partitions; the rank error is
    at most 1/``accuracy`` of the group size, and every value is one of the
    group's own deltas.
    """
    edits = events.where(
        of_type("edit") & F.col("length.old").isNotNull() & F.col("length.new").isNotNull()
    ).select("server_name", size_delta().alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return edits.groupBy("server_name").agg(F.count(F.lit(1)).alias("edits"), q.alias("_q")).select(
        "server_name",
        "edits",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


top_users_per_window_job = over_events(top_users_per_window)
user_sessions_job = over_events(user_sessions)
cross_wiki_users_job = over_events(cross_wiki_users)
bot_bursts_job = over_events(bot_bursts)
heavy_hitter_users_job = over_events(heavy_hitter_users)
coedit_components_job = over_events(coedit_components)
approx_distinct_editors_job = over_events(approx_distinct_editors)
size_change_quantiles_job = over_events(size_change_quantiles)


# The same results stated in SQL (DuckDB dialect); the tests compare them.

TOP_USERS_PER_WINDOW_SQL = """
WITH c AS (
  SELECT "timestamp" - ((("timestamp" % 600) + 600) % 600) AS w, "user", count(*) AS changes
  FROM recent_changes
  WHERE bot = false AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY w, "user"
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY w ORDER BY changes DESC) AS INTEGER) AS rank FROM c)
SELECT make_timestamp(w * 1000000) AS window_start, "user", changes, rank FROM r WHERE rank <= 10
"""

USER_SESSIONS_SQL = """
WITH e AS (
  SELECT "user", "timestamp" AS t, server_name FROM recent_changes
  WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL
), o AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY "user" ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY "user" ORDER BY t) >= 1800 THEN 1 ELSE 0 END AS nw
  FROM e
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY "user" ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT "user", make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*) AS changes, count(DISTINCT server_name) AS servers
FROM s GROUP BY "user", sid
"""

CROSS_WIKI_USERS_SQL = """
SELECT "user", count(DISTINCT server_name) AS servers, count(*) AS changes,
       count(*) FILTER (WHERE bot = false) AS human_changes
FROM recent_changes
WHERE "user" IS NOT NULL AND server_name IS NOT NULL
GROUP BY "user"
HAVING count(DISTINCT server_name) >= 3
"""

BOT_BURSTS_SQL = """
SELECT "user", make_timestamp(m * 1000000) AS minute_start, count(*) AS changes,
       count(DISTINCT server_name) AS servers
FROM (SELECT *, "timestamp" - ((("timestamp" % 60) + 60) % 60) AS m FROM recent_changes
      WHERE bot = true AND "user" IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY "user", m
HAVING count(*) >= 10
"""

HEAVY_HITTER_USERS_SQL = """
WITH c AS (SELECT "user", count(*) AS n FROM recent_changes WHERE "user" IS NOT NULL GROUP BY "user")
SELECT "user", n AS est_changes FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM recent_changes WHERE "user" IS NOT NULL)
"""

COEDIT_COMPONENTS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT "user" FROM recent_changes
  WHERE bot = false AND "user" IS NOT NULL AND "user" <> ''
), m AS (
  SELECT DISTINCT "user", server_name, title FROM recent_changes
  WHERE bot = false AND "user" IS NOT NULL AND "user" <> '' AND server_name IS NOT NULL AND title IS NOT NULL
), e AS (
  SELECT DISTINCT a."user" AS u, b."user" AS w FROM m a JOIN m b USING (server_name, title)
), reach(u, w) AS (
  SELECT "user", "user" FROM v
  UNION
  SELECT reach.u, e.w FROM reach JOIN e ON reach.w = e.u
), comp AS (SELECT u AS "user", min(w) AS component FROM reach GROUP BY u)
SELECT "user", component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
