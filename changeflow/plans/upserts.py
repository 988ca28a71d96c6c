"""Per-user profiles and per-page state, kept up to date from each micro-batch.

Each micro-batch is reduced to a few facts for each event id and appended under
its batch id, so its cost depends on its own rows only, however large the table
has grown. Readers merge the facts. Ids are counted once and every other column
is a minimum, a maximum or a distinct count, so repeated deliveries and replayed
batches add nothing, and rows out of time order never hide a later state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.common import as_timestamp
from changeflow.session import replay_session, run_dir
from changeflow.sources.tables import table_stream
from changeflow.streaming import runner
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.sinks import changelog_writer, read_changelog

PAGE = ["server_name", "title"]


def _latest(*values: str | Column) -> Column:
    """The values of the latest row by timestamp, then offset; NULL without a timestamp."""
    row = F.struct(F.col("timestamp").alias("ts"), F.col("meta.offset").alias("offset"), *values)
    return F.max(F.when(F.col("timestamp").isNotNull(), row)).alias("latest")


def user_facts(batch: DataFrame) -> DataFrame:
    """What a batch says about its users: one row for each user, event id and server."""
    named = batch.where(F.col("user").isNotNull())
    return named.groupBy("user", F.col("meta.id").alias("meta_id"), "server_name").agg(
        F.max("bot").alias("bot"), F.min("timestamp").alias("first_seconds"), _latest("server_name")
    )


def user_profiles(facts: DataFrame) -> DataFrame:
    """One profile per user from the facts of all batches."""
    merged = facts.groupBy("user").agg(
        F.countDistinct("meta_id").alias("changes"),
        F.min("first_seconds").alias("first_seconds"),
        F.max("latest").alias("latest"),
        F.countDistinct("server_name").alias("servers"),
        F.countDistinct(F.when(F.col("bot"), F.col("meta_id"))).alias("bot_changes"),
    )
    return merged.select(
        "user",
        "changes",
        as_timestamp("first_seconds").alias("first_time"),
        as_timestamp("latest.ts").alias("last_time"),
        "servers",
        F.col("latest.server_name").alias("last_server"),
        "bot_changes",
    )


def page_facts(batch: DataFrame) -> DataFrame:
    """What a batch says about its pages: one row for each page and event id."""
    rows = batch.where(F.col("server_name").isNotNull() & F.col("title").isNotNull())
    return rows.groupBy(*PAGE, F.col("meta.id").alias("meta_id")).agg(
        _latest("user", "id", F.col("length.new").alias("size"))
    )


def page_states(facts: DataFrame) -> DataFrame:
    """The latest state of each page from the facts of all batches."""
    merged = facts.groupBy(*PAGE).agg(F.countDistinct("meta_id").alias("changes"), F.max("latest").alias("latest"))
    return merged.select(
        *PAGE,
        "changes",
        as_timestamp("latest.ts").alias("last_time"),
        F.col("latest.user").alias("last_user"),
        F.col("latest.id").alias("last_id"),
        F.col("latest.size").alias("last_size"),
    )


def facts_writer(facts: Callable[[DataFrame], DataFrame], path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the facts of each batch; a retried batch replaces its own."""
    write = changelog_writer(path, "parquet")
    return lambda batch, batch_id: write(facts(batch), batch_id)


def _kept_facts(spark: SparkSession, tables_dir: str, label: str, facts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the stream over the whole change table, then read the facts of all its batches."""
    spark = replay_session(spark)
    root = run_dir(spark, label)
    changes = table_stream(spark, tables_dir, "recent_changes")
    writer = facts_writer(facts, f"{root}/facts")
    runner.run_to_end(runner.start_foreach_batch(changes, writer, f"{root}/_checkpoint", "append", AVAILABLE_NOW))
    schema = facts(spark.createDataFrame([], changes.schema)).schema
    return read_changelog(spark, f"{root}/facts", schema, "parquet")


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profiles(_kept_facts(spark, tables_dir, "user_profiles", user_facts))


def page_state_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_states(_kept_facts(spark, tables_dir, "page_state_upsert", page_facts))


# The same results stated in SQL (DuckDB dialect); the tests compare them.

USER_PROFILES_SQL = """
WITH r AS (SELECT * FROM recent_changes WHERE "user" IS NOT NULL),
latest AS (
  SELECT "user", server_name AS last_server,
         row_number() OVER (PARTITION BY "user" ORDER BY "timestamp" DESC, meta.offset DESC NULLS LAST,
                            server_name DESC NULLS LAST) AS rn
  FROM r WHERE "timestamp" IS NOT NULL
)
SELECT r."user", count(DISTINCT meta.id) AS changes,
       make_timestamp(min("timestamp") * 1000000) AS first_time,
       make_timestamp(max("timestamp") * 1000000) AS last_time,
       count(DISTINCT server_name) AS servers,
       any_value(l.last_server) AS last_server,
       count(DISTINCT meta.id) FILTER (WHERE bot = true) AS bot_changes
FROM r LEFT JOIN latest l ON l."user" = r."user" AND l.rn = 1
GROUP BY r."user"
"""

PAGE_STATE_UPSERT_SQL = """
WITH r AS (SELECT * FROM recent_changes WHERE server_name IS NOT NULL AND title IS NOT NULL),
latest AS (
  SELECT server_name, title, "timestamp", "user", id, length.new AS size,
         row_number() OVER (PARTITION BY server_name, title
                            ORDER BY "timestamp" DESC, meta.offset DESC NULLS LAST, "user" DESC NULLS LAST,
                                     id DESC NULLS LAST, length.new DESC NULLS LAST) AS rn
  FROM r WHERE "timestamp" IS NOT NULL
), c AS (SELECT server_name, title, count(DISTINCT meta.id) AS changes FROM r GROUP BY server_name, title)
SELECT c.server_name, c.title, c.changes, make_timestamp(l."timestamp" * 1000000) AS last_time,
       l."user" AS last_user, l.id AS last_id, l.size AS last_size
FROM c LEFT JOIN latest l ON l.server_name = c.server_name AND l.title = c.title AND l.rn = 1
"""
