"""Jobs for those who look after the wikis: what blocked accounts did, and which edits will be reverted."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.functions.text import is_ip_address, is_revert_comment
from changeflow.functions.time import event_time
from changeflow.operators.decode import decode_records
from changeflow.operators.filters import of_type, size_delta
from changeflow.plans.common import count_where, events_table
from changeflow.plans.feed import DECODED_EVENTS_SQL, LOG_FIELDS
from changeflow.plans.quality import timestamp_issue
from changeflow.session import replay_session, run_dir
from changeflow.sources.feed import FileFeed
from changeflow.sources.tables import table_path
from changeflow.streaming import runner
from changeflow.streaming.runner import AVAILABLE_NOW

#: Seconds around a block in which the account's changes are listed.
AROUND_BLOCK = 3600

#: Parts over which each account's changes are spread; every block goes to all of them.
ACCOUNT_PARTS = 16

#: Seconds by which an event's time may run ahead of its record before it stops moving the clock.
MOST_AHEAD = 86_400

BLOCKED_CHANGES_SCHEMA = (
    "block_partition int, block_offset long, partition int, offset long, blocked_user string, "
    "block_server string, server_name string, title string, seconds_after long"
)


def clock(delay: str, records: DataFrame) -> DataFrame:
    """Decoded feed records with ``clock``, the event time that ages them, and a watermark of ``delay`` on it."""
    decoded = decode_records(
        records.withColumnRenamed("timestamp", "record_time"), keep=["partition", "offset", "record_time"], extra_fields=LOG_FIELDS
    )
    latest = F.col("record_time") + F.make_interval(secs=F.lit(MOST_AHEAD))
    return decoded.withColumn("clock", F.least(event_time("timestamp"), latest)).where("timestamp IS NOT NULL").withWatermark("clock", delay)


def blocked_user_changes(block_records: DataFrame, change_records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Each account block with each change of that account in the hour before or after it, on any server.

    Both arguments are feed records, as streams or as tables. Streams forget a
    change once no block within reach can still arrive, ``delay`` behind the
    latest event time. The changes of one account are spread over ACCOUNT_PARTS
    tasks, so a very active one does not fill one task.
    """
    colon = F.instr("title", ":")
    blocks = clock(delay, block_records).where(of_type("log") & (F.col("log_type") == "block") & (F.col("log_action") == "block") & (colon > 0))
    blocks = blocks.select(
        F.col("partition").alias("block_partition"),
        F.col("offset").alias("block_offset"),
        F.expr("substr(title, instr(title, ':') + 1)").alias("blocked_user"),
        F.col("server_name").alias("block_server"),
        F.col("timestamp").alias("block_seconds"),
        F.col("clock").alias("block_clock"),
        F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))).alias("block_part"),
    )
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(ACCOUNT_PARTS)).cast("int")
    changes = clock(delay, change_records).where("user IS NOT NULL").withColumn("part", part)
    reach = F.expr(f"INTERVAL {AROUND_BLOCK} SECONDS")
    after = F.col("timestamp") - F.col("block_seconds")
    met = blocks.join(
        changes,
        (F.col("user") == F.col("blocked_user"))
        & (F.col("part") == F.col("block_part"))
        & F.col("clock").between(F.col("block_clock") - reach, F.col("block_clock") + reach)
        & after.between(-AROUND_BLOCK, AROUND_BLOCK),
    )
    return met.select(
        "block_partition", "block_offset", "partition", "offset", "blocked_user", "block_server", "server_name", "title", after.alias("seconds_after")
    )


def one_feed_session(spark: SparkSession) -> SparkSession:
    """A session for joining two streams of the same feed: the one that is further on tells what is too old.

    Blocks are rare. If both streams had to pass a time, every change would be kept until the next block.
    """
    spark = replay_session(spark)
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    return spark


def blocked_user_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean-up list of all blocks in the feed, read as two streams."""
    spark = one_feed_session(spark)
    feed = FileFeed(table_path(tables_dir, "feed_records"))
    root = run_dir(spark, "blocked_user_changes")
    listed = blocked_user_changes(feed.read_stream(spark), feed.read_stream(spark))
    runner.run_to_end(runner.start_files(listed, f"{root}/list", f"{root}/_checkpoint", "parquet", AVAILABLE_NOW))
    return spark.read.schema(BLOCKED_CHANGES_SCHEMA).parquet(f"{root}/list")


BLOCKED_USER_CHANGES_SQL = DECODED_EVENTS_SQL + """
SELECT b."partition" AS block_partition, b."offset" AS block_offset, c."partition", c."offset",
       c."user" AS blocked_user, b.server_name AS block_server, c.server_name, c.title,
       c."timestamp" - b."timestamp" AS seconds_after
FROM events b JOIN events c ON c."user" = substr(b.title, instr(b.title, ':') + 1)
  AND abs(c."timestamp" - b."timestamp") <= 3600
WHERE b.type = 'log' AND b.log_type = 'block' AND b.log_action = 'block' AND contains(b.title, ':')
"""


#: Seconds after an edit within which a revert counts as its own, and seconds at the end of the table that are scored.
REVERTED_WITHIN, NEW_SECONDS = 1800, 3600

RISK_FEATURES = ["page_edits", "page_reverts", "recent_reverts", "recent_share", "user_edits", "anonymous", "reverting", "new_size", "removed", "added", "no_comment"]


def edits_with_history(events: DataFrame) -> DataFrame:
    """Edits with what was known at their time, and ``reverted``: whether another user undid them within half an hour.

    Pages and users are first reduced to one row per second, so a contested
    page or a busy account costs no more than the time covered.
    """
    edits = events.where(timestamp_issue().isNull() & of_type("edit") & F.col("server_name").isNotNull() & F.col("title").isNotNull()).select(
        F.col("meta.id").alias("meta_id"), "server_name", "title", "user", "timestamp", "comment", "length", is_revert_comment("comment").alias("undo")
    )
    by = F.when(F.col("undo"), F.col("user"))
    page = ["server_name", "title"]
    seconds = edits.groupBy(*page, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("undo")).alias("undone"), F.min(by).alias("first_by"), F.max(by).alias("last_by")
    )
    order = Window.partitionBy(*page).orderBy("timestamp")
    before, lately, soon = order.rangeBetween(Window.unboundedPreceding, -1), order.rangeBetween(-REVERTED_WITHIN, -1), order.rangeBetween(1, REVERTED_WITHIN)

    def total(column: str, rows) -> Column:
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    pages = seconds.select(
        *page,
        "timestamp",
        F.log1p(total("n", before)).alias("page_edits"),
        F.log1p(total("undone", before)).alias("page_reverts"),
        F.log1p(total("undone", lately)).alias("recent_reverts"),
        (total("undone", lately) / (total("n", lately) + 1)).alias("recent_share"),
        F.min("first_by").over(soon).alias("first_by"),
        F.max("last_by").over(soon).alias("last_by"),
    )
    active = edits.where("user IS NOT NULL").groupBy("user", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("user").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    active = active.select("user", "timestamp", F.log1p(total("n", earlier)).alias("user_edits"))
    change = F.coalesce(size_delta(), F.lit(0))
    # If somebody else reverts soon, the first or the last name among the reverting users is not the editor's.
    undone = F.coalesce((F.col("first_by") != F.col("user")) | (F.col("last_by") != F.col("user")), F.lit(False))
    return edits.join(pages, [*page, "timestamp"]).join(active, ["user", "timestamp"]).select(
        "meta_id",
        "timestamp",
        undone.alias("reverted"),
        "page_edits",
        "page_reverts",
        "recent_reverts",
        "recent_share",
        "user_edits",
        is_ip_address("user").cast("double").alias("anonymous"),
        F.col("undo").cast("double").alias("reverting"),
        F.log1p(F.greatest(F.coalesce("length.new", F.lit(0)), F.lit(0))).alias("new_size"),
        F.log1p(F.greatest(-change, F.lit(0))).alias("removed"),
        F.log1p(F.greatest(change, F.lit(0))).alias("added"),
        (F.coalesce("comment", F.lit("")) == "").cast("double").alias("no_comment"),
    )


def revert_risk(events: DataFrame) -> DataFrame:
    """(meta_id, reverted, score) for the edits of the last hour; a higher score is likelier to be reverted.

    The model learns from edits whose half hour was over before that hour
    began, and sees of each edit only what was known at its time, so later rows
    never change a score. Where the past has no reverted edit, or nothing else,
    all scores are equal.
    """
    latest = events.where(timestamp_issue().isNull()).agg(F.max("timestamp")).first()[0]
    since = (latest or 0) - NEW_SECONDS
    path = f"{run_dir(events.sparkSession, 'revert_risk')}/edits"
    edits_with_history(events).write.parquet(path)
    edits = events.sparkSession.read.parquet(path)
    past = edits.where(F.col("timestamp") < since - REVERTED_WITHIN).withColumn("label", F.col("reverted").cast("double"))
    new = edits.where((F.col("timestamp") >= since) & F.col("meta_id").isNotNull())
    score = F.lit(0.5)
    if past.select("label").distinct().count() == 2:
        steps = [
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
        new = Pipeline(stages=steps).fit(past).transform(new)
        score = vector_to_array("probability")[1]
    return new.groupBy("meta_id").agg(F.max("reverted").alias("reverted"), F.max(score).alias("score"))


def revert_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revert_risk(events_table(spark, tables_dir))
