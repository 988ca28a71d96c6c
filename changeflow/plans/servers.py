"""Per-server activity analyses over the decoded change-event table.

Every analysis is a grouped aggregate, so Spark combines partial results on
the map side: a host holding a large share of all changes costs no more than
its number of input partitions after the partial aggregation.
Server names compare exactly, and a NULL name is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.text import IPV4_PATTERN, IPV6_PATTERN, is_ip_address
from changeflow.functions.time import event_time
from changeflow.operators.filters import is_bot, is_human, of_type, size_delta
from changeflow.operators.ranking import top_k_with_ties
from changeflow.plans.common import over_events, as_timestamp, bucket_start, count_where, ratio


def server_minute_counts(events: DataFrame) -> DataFrame:
    """Changes per server and minute, split into human, bot and unflagged rows."""
    timed = events.where(F.col("timestamp").isNotNull())
    return (
        timed.groupBy("server_name", bucket_start("timestamp", 60).alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            count_where(is_human()).alias("human_changes"),
            count_where(is_bot()).alias("bot_changes"),
        )
        .select("server_name", as_timestamp("_m").alias("minute_start"), "changes", "human_changes", "bot_changes")
    )


def bot_share_by_server(events: DataFrame) -> DataFrame:
    """Share of flagged changes made by bots on each server."""
    counts = events.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("changes"),
        count_where(is_bot()).alias("bot_changes"),
        count_where(is_human()).alias("human_changes"),
        count_where(F.col("bot").isNull()).alias("unflagged_changes"),
    )
    return counts.withColumn("bot_share", ratio(F.col("bot_changes"), F.col("bot_changes") + F.col("human_changes")))


def namespace_counts(events: DataFrame) -> DataFrame:
    """Changes per server and namespace, with the number of distinct titles touched."""
    return events.groupBy("server_name", "namespace").agg(
        F.count(F.lit(1)).alias("changes"),
        count_where(is_human()).alias("human_changes"),
        F.countDistinct("title").alias("pages"),
    )


def server_type_counts(events: DataFrame) -> DataFrame:
    """Changes per (server, type), with per-server subtotals and a grand total (a rollup)."""
    rolled = events.rollup("server_name", "type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("changes"),
        count_where(is_human()).alias("human_changes"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "server").otherwise("total")
    return rolled.select(level.alias("level"), "server_name", "type", "changes", "human_changes")


def top_servers_per_hour(events: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest servers in each event-time hour, ties kept."""
    hourly = (
        events.where(F.col("timestamp").isNotNull() & F.col("server_name").isNotNull())
        .groupBy(bucket_start("timestamp", 3600).alias("_h"), "server_name")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    top = top_k_with_ties(hourly, ["_h"], "changes", k)
    return top.select(as_timestamp("_h").alias("hour_start"), "server_name", "changes", "rank")


def distinct_editors_per_server(events: DataFrame) -> DataFrame:
    """Exact distinct users, and distinct human users, per non-NULL server."""
    return (
        events.where(F.col("server_name").isNotNull())
        .groupBy("server_name")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct("user").alias("users"),
            F.countDistinct(F.when(is_human(), F.col("user"))).alias("human_users"),
        )
    )


def size_change_stats(events: DataFrame) -> DataFrame:
    """Bytes added and removed by edits per server, with the spread of the size change."""
    edits = events.where(
        of_type("edit") & F.col("length.old").isNotNull() & F.col("length.new").isNotNull()
    ).select("server_name", size_delta().alias("d"))
    d = F.col("d")
    return edits.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum(d).alias("net_bytes"),
        F.sum(F.when(d > 0, d).otherwise(F.lit(0).cast("long"))).alias("bytes_added"),
        F.sum(F.when(d < 0, -d).otherwise(F.lit(0).cast("long"))).alias("bytes_removed"),
        F.min(d).alias("min_delta"),
        F.max(d).alias("max_delta"),
        F.avg(d).alias("avg_delta"),
    )


def page_creations_per_minute(events: DataFrame) -> DataFrame:
    """New pages per server and minute, with their mean initial size."""
    created = events.where(of_type("new") & F.col("timestamp").isNotNull())
    return (
        created.groupBy("server_name", bucket_start("timestamp", 60).alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("new_pages"),
            count_where(is_human()).alias("human_new_pages"),
            F.avg(F.col("length.new")).alias("avg_new_size"),
        )
        .select("server_name", as_timestamp("_m").alias("minute_start"), "new_pages", "human_new_pages", "avg_new_size")
    )


def anonymous_share(events: DataFrame) -> DataFrame:
    """Share of changes per server made under an IP address rather than an account."""
    anon = is_ip_address("user")
    counts = (
        events.where(F.col("user").isNotNull())
        .groupBy("server_name")
        .agg(count_where(~anon).alias("named_changes"), count_where(anon).alias("anonymous_changes"))
    )
    return counts.withColumn(
        "anonymous_share",
        ratio(F.col("anonymous_changes"), F.col("named_changes") + F.col("anonymous_changes")),
    )


def edit_flags_by_server(events: DataFrame) -> DataFrame:
    """Human edits per server by minor flag and patrol state."""
    edits = events.where(of_type("edit") & is_human())
    p = F.col("patrolled")
    return edits.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("edits"),
        count_where(F.col("minor") == F.lit(True)).alias("minor_edits"),
        count_where(p == F.lit(True)).alias("patrolled_edits"),
        count_where(p == F.lit(False)).alias("unpatrolled_edits"),
        count_where(p.isNull()).alias("patrol_unknown"),
    )


def rolling_server_rate(events: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Changes per server over sliding event-time windows."""
    timed = events.where(F.col("timestamp").isNotNull()).select("server_name", event_time("timestamp").alias("t"))
    return timed.groupBy("server_name", F.window("t", size, slide)).agg(F.count(F.lit(1)).alias("changes")).select(
        "server_name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes"
    )


def activity_spikes(
    events: DataFrame,
    baseline_minutes: int = 30,
    sigmas: float = 3.0,
    min_changes: int = 5,
) -> DataFrame:
    """Minutes in which a server's count jumps far above its own recent baseline.

    The baseline is the mean and population standard deviation of the
    server's counts in the ``baseline_minutes`` minutes before, minutes
    without changes counting 0. Only minutes whose whole baseline lies at or
    after the server's first active minute are judged. Sums over a range
    frame of active minutes give the same moments as a zero-filled series,
    so no empty minutes are generated.
    """
    per_minute = (
        events.where(F.col("server_name").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("server_name", bucket_start("timestamp", 60).alias("_m"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    n = baseline_minutes
    w = Window.partitionBy("server_name").orderBy("_m").rangeBetween(-60 * n, -60)
    first = Window.partitionBy("server_name")
    c = F.col("changes")
    framed = (
        per_minute.withColumn("_s1", F.coalesce(F.sum(c).over(w), F.lit(0)))
        .withColumn("_s2", F.coalesce(F.sum(c * c).over(w), F.lit(0)))
        .withColumn("_first", F.min("_m").over(first))
    )
    mean = F.col("_s1") / F.lit(float(n))
    var = (F.lit(n) * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / F.lit(float(n * n))
    judged = framed.where(F.col("_m") - F.lit(60 * n) >= F.col("_first")).select(
        "server_name",
        "_m",
        "changes",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_stddev"),
    )
    spikes = judged.where(
        (c >= min_changes) & (c > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
    )
    return spikes.select(
        "server_name", as_timestamp("_m").alias("minute_start"), "changes", "baseline_mean", "baseline_stddev"
    )


server_minute_counts_job = over_events(server_minute_counts)
bot_share_by_server_job = over_events(bot_share_by_server)
namespace_counts_job = over_events(namespace_counts)
server_type_counts_job = over_events(server_type_counts)
top_servers_per_hour_job = over_events(top_servers_per_hour)
distinct_editors_per_server_job = over_events(distinct_editors_per_server)
size_change_stats_job = over_events(size_change_stats)
page_creations_per_minute_job = over_events(page_creations_per_minute)
anonymous_share_job = over_events(anonymous_share)
edit_flags_by_server_job = over_events(edit_flags_by_server)
rolling_server_rate_job = over_events(rolling_server_rate)
activity_spikes_job = over_events(activity_spikes)


# The same results stated in SQL (DuckDB dialect); the tests compare them.
# Minutes are "timestamp" minus its non-negative
# remainder; bounds are built from epoch microseconds (zone-less UTC).

_MINUTE = '"timestamp" - ((("timestamp" % 60) + 60) % 60)'
_HOUR = '"timestamp" - ((("timestamp" % 3600) + 3600) % 3600)'

SERVER_MINUTE_COUNTS_SQL = f"""
SELECT server_name, make_timestamp(m * 1000000) AS minute_start, count(*) AS changes,
       count(*) FILTER (WHERE bot = false) AS human_changes,
       count(*) FILTER (WHERE bot = true) AS bot_changes
FROM (SELECT server_name, bot, {_MINUTE} AS m FROM recent_changes WHERE "timestamp" IS NOT NULL)
GROUP BY server_name, m
"""

BOT_SHARE_BY_SERVER_SQL = """
SELECT server_name, count(*) AS changes,
       count(*) FILTER (WHERE bot = true) AS bot_changes,
       count(*) FILTER (WHERE bot = false) AS human_changes,
       count(*) FILTER (WHERE bot IS NULL) AS unflagged_changes,
       CASE WHEN count(bot) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE bot = true))::DOUBLE / count(bot) END AS bot_share
FROM recent_changes
GROUP BY server_name
"""

NAMESPACE_COUNTS_SQL = """
SELECT server_name, namespace, count(*) AS changes,
       count(*) FILTER (WHERE bot = false) AS human_changes,
       count(DISTINCT title) AS pages
FROM recent_changes
GROUP BY server_name, namespace
"""

SERVER_TYPE_COUNTS_SQL = """
SELECT 'detail' AS level, server_name, type, count(*) AS changes,
       count(*) FILTER (WHERE bot = false) AS human_changes
FROM recent_changes GROUP BY server_name, type
UNION ALL
SELECT 'server', server_name, NULL, count(*), count(*) FILTER (WHERE bot = false)
FROM recent_changes GROUP BY server_name
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE bot = false)
FROM recent_changes
"""

TOP_SERVERS_PER_HOUR_SQL = f"""
WITH hourly AS (
  SELECT {_HOUR} AS h, server_name, count(*) AS changes
  FROM recent_changes
  WHERE "timestamp" IS NOT NULL AND server_name IS NOT NULL
  GROUP BY h, server_name
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY h ORDER BY changes DESC) AS INTEGER) AS rank FROM hourly
)
SELECT make_timestamp(h * 1000000) AS hour_start, server_name, changes, rank FROM ranked WHERE rank <= 5
"""

DISTINCT_EDITORS_PER_SERVER_SQL = """
SELECT server_name, count(*) AS changes, count(DISTINCT "user") AS users,
       count(DISTINCT "user") FILTER (WHERE bot = false) AS human_users
FROM recent_changes
WHERE server_name IS NOT NULL
GROUP BY server_name
"""

SIZE_CHANGE_STATS_SQL = """
WITH e AS (
  SELECT server_name, CAST(length.new AS BIGINT) - CAST(length.old AS BIGINT) AS d
  FROM recent_changes
  WHERE type = 'edit' AND length.old IS NOT NULL AND length.new IS NOT NULL
)
SELECT server_name, count(*) AS edits, sum(d)::BIGINT AS net_bytes,
       coalesce(sum(d) FILTER (WHERE d > 0), 0)::BIGINT AS bytes_added,
       coalesce(sum(-d) FILTER (WHERE d < 0), 0)::BIGINT AS bytes_removed,
       min(d) AS min_delta, max(d) AS max_delta, avg(d) AS avg_delta
FROM e GROUP BY server_name
"""

PAGE_CREATIONS_PER_MINUTE_SQL = f"""
SELECT server_name, make_timestamp(m * 1000000) AS minute_start, count(*) AS new_pages,
       count(*) FILTER (WHERE bot = false) AS human_new_pages, avg(length.new) AS avg_new_size
FROM (SELECT *, {_MINUTE} AS m FROM recent_changes WHERE type = 'new' AND "timestamp" IS NOT NULL)
GROUP BY server_name, m
"""

ANONYMOUS_SHARE_SQL = """
WITH u AS (
  SELECT server_name,
         regexp_full_match("user", '{ipv4}') OR regexp_full_match("user", '{ipv6}') AS anon
  FROM recent_changes WHERE "user" IS NOT NULL
)
SELECT server_name, count(*) FILTER (WHERE NOT anon) AS named_changes,
       count(*) FILTER (WHERE anon) AS anonymous_changes,
       (count(*) FILTER (WHERE anon))::DOUBLE / count(*) AS anonymous_share
FROM u GROUP BY server_name
""".format(ipv4=IPV4_PATTERN[1:-2], ipv6=IPV6_PATTERN[1:-2])

EDIT_FLAGS_BY_SERVER_SQL = """
SELECT server_name, count(*) AS edits,
       count(*) FILTER (WHERE minor = true) AS minor_edits,
       count(*) FILTER (WHERE patrolled = true) AS patrolled_edits,
       count(*) FILTER (WHERE patrolled = false) AS unpatrolled_edits,
       count(*) FILTER (WHERE patrolled IS NULL) AS patrol_unknown
FROM recent_changes
WHERE type = 'edit' AND bot = false
GROUP BY server_name
"""

ROLLING_SERVER_RATE_SQL = f"""
SELECT server_name, make_timestamp((m - 60 * i) * 1000000) AS window_start,
       make_timestamp((m - 60 * i + 300) * 1000000) AS window_end, count(*) AS changes
FROM (SELECT server_name, {_MINUTE} AS m FROM recent_changes WHERE "timestamp" IS NOT NULL)
CROSS JOIN (VALUES (0), (1), (2), (3), (4)) AS shifts(i)
GROUP BY server_name, m - 60 * i
"""

ACTIVITY_SPIKES_SQL = f"""
WITH pm AS (
  SELECT server_name, {_MINUTE} AS m, count(*) AS changes
  FROM recent_changes WHERE server_name IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY server_name, m
), framed AS (
  SELECT *,
    coalesce(sum(changes) OVER w, 0) AS s1,
    coalesce(sum(changes * changes) OVER w, 0) AS s2,
    min(m) OVER (PARTITION BY server_name) AS first_m
  FROM pm
  WINDOW w AS (PARTITION BY server_name ORDER BY m RANGE BETWEEN 1800 PRECEDING AND 60 PRECEDING)
), judged AS (
  SELECT server_name, m, changes, s1 / 30.0 AS baseline_mean,
         sqrt(greatest((30 * s2 - s1 * s1)::DOUBLE / 900.0, 0.0)) AS baseline_stddev
  FROM framed WHERE m - 1800 >= first_m
)
SELECT server_name, make_timestamp(m * 1000000) AS minute_start, changes, baseline_mean, baseline_stddev
FROM judged WHERE changes >= 5 AND changes > baseline_mean + 3 * baseline_stddev
"""
