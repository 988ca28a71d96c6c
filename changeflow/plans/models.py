"""Learned and forecast analyses with Spark ML: bot scoring, editor clustering
and per-server volume forecasts.

Features are built per account with grouped aggregates over the change
table; models are fitted with ``pyspark.ml`` on those per-account rows, so the
work is distributed and grows with the number of accounts, not of changes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import is_ip_address
from changeflow.operators.filters import is_bot, of_type, size_delta
from changeflow.plans.common import as_timestamp, bucket_start, count_where, events_table
from changeflow.plans.quality import timestamp_issue

# Account names that announce automation: a word "bot" anywhere, ASCII case ignored.
BOT_NAME_PATTERN = "(?i)bot(\\b|_|$)|(^|[ _-])bot"


def account_features(events: DataFrame) -> DataFrame:
    """Per account: activity features that do not use the account's own bot flags."""
    rows = events.where(F.col("user").isNotNull() & (F.col("user") != F.lit("")))
    per_minute = (
        rows.where(F.col("timestamp").isNotNull())
        .groupBy("user", bucket_start("timestamp", 60).alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("user")
        .agg(F.max("_n").alias("max_per_minute"), F.count(F.lit(1)).alias("active_minutes"))
    )
    n = F.count(F.lit(1))

    def share(cond):
        return count_where(cond) / n

    hour = F.pmod(F.col("timestamp"), F.lit(86400)) / F.lit(3600)
    per_user = rows.groupBy("user").agg(
        n.alias("changes"),
        F.countDistinct("server_name").alias("servers"),
        F.countDistinct("title").alias("pages"),
        share(of_type("edit")).alias("edit_share"),
        share(of_type("new")).alias("new_share"),
        share(of_type("log")).alias("log_share"),
        share(of_type("categorize")).alias("categorize_share"),
        share(F.col("minor") == F.lit(True)).alias("minor_share"),
        share(F.col("patrolled") == F.lit(True)).alias("patrolled_share"),
        share(F.coalesce(F.col("comment"), F.lit("")) == F.lit("")).alias("empty_comment_share"),
        share(F.col("server_name").contains("wikidata")).alias("wikidata_share"),
        share(F.col("server_name").contains("wikipedia")).alias("wikipedia_share"),
        share(F.col("server_name").contains("commons")).alias("commons_share"),
        share(hour < 6).alias("night_share"),
        share((hour >= 6) & (hour < 12)).alias("morning_share"),
        share((hour >= 12) & (hour < 18)).alias("afternoon_share"),
        F.avg(F.abs(size_delta())).alias("avg_abs_delta"),
    )
    return per_user.join(per_minute, "user", "left").select(
        "*",
        F.col("user").rlike(BOT_NAME_PATTERN).cast("double").alias("bot_name"),
        is_ip_address("user").cast("double").alias("ip_name"),
        F.log1p("changes").alias("log_changes"),
        F.log1p("servers").alias("log_servers"),
        F.log1p("pages").alias("log_pages"),
        F.log1p(F.coalesce("max_per_minute", F.lit(0))).alias("log_max_per_minute"),
        (F.col("changes") / F.greatest(F.coalesce("active_minutes", F.lit(1)), F.lit(1))).alias("per_active_minute"),
        F.log1p(F.coalesce("avg_abs_delta", F.lit(0.0))).alias("log_avg_abs_delta"),
    )


CLASSIFIER_FEATURES = [
    "bot_name",
    "ip_name",
    "log_changes",
    "log_servers",
    "log_pages",
    "log_max_per_minute",
    "per_active_minute",
    "log_avg_abs_delta",
    "edit_share",
    "new_share",
    "log_share",
    "categorize_share",
    "minor_share",
    "patrolled_share",
    "empty_comment_share",
    "wikidata_share",
    "wikipedia_share",
    "commons_share",
]


def bot_labels(events: DataFrame, min_rows: int = 5) -> DataFrame:
    """Accounts with at least ``min_rows`` flagged rows; label = bot in more than half of them."""
    flagged = events.where(F.col("user").isNotNull() & (F.col("user") != F.lit("")) & F.col("bot").isNotNull())
    return (
        flagged.groupBy("user")
        .agg(F.count(F.lit(1)).alias("_flagged"), count_where(is_bot()).alias("_bots"))
        .where(F.col("_flagged") >= min_rows)
        .select("user", (F.col("_bots") * 2 > F.col("_flagged")).alias("label"))
    )


def bot_classifier(events: DataFrame, folds: int = 3, seed: int = 11) -> DataFrame:
    """Score each labelled account by how bot-like its activity is.

    Accounts are split into ``folds`` groups by a hash of the name; each
    group is scored by a model fitted on the other groups
    (cross-fitting), so no account's own flags reach its score. The model
    is a weighted random forest: trees do not extrapolate, so an account far
    more active than any in its training folds (a bot making a tenth of all
    changes) is judged by the same splits as the rest. Classes are weighted
    to equal total weight in each training set.
    """
    # One row per account, kept in memory across the folds.
    labelled = (
        bot_labels(events)
        .join(account_features(events), "user")
        .na.fill(0.0, CLASSIFIER_FEATURES)
        .withColumn("_fold", F.pmod(F.xxhash64("user"), F.lit(folds)))
        .withColumn("_y", F.col("label").cast("double"))
        .cache()
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="_features"),
            RandomForestClassifier(
                featuresCol="_features",
                labelCol="_y",
                weightCol="_w",
                numTrees=40,
                maxDepth=4,
                featureSubsetStrategy="all",
                seed=seed,
                probabilityCol="_p",
            ),
        ]
    )
    scored = []
    for f in range(folds):
        training = labelled.where(F.col("_fold") != f)
        counts = {r["_y"]: r["n"] for r in training.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
        weight = F.lit(1.0)
        for y, n in counts.items():
            weight = F.when(F.col("_y") == y, F.lit(sum(counts.values()) / (2.0 * n))).otherwise(weight)
        model = pipeline.fit(training.withColumn("_w", weight))
        scored.append(model.transform(labelled.where(F.col("_fold") == f)))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    # A training split without any bot has a one-class model: its scores are 0.
    score = F.coalesce(F.try_element_at(vector_to_array("_p"), F.lit(2)), F.lit(0.0))
    return out.select("user", "label", score.alias("score"), (score >= 0.5).alias("predicted_bot"))


def bot_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_classifier(events_table(spark, tables_dir))


CLUSTER_FEATURES = [
    "edit_share",
    "new_share",
    "log_share",
    "categorize_share",
    "night_share",
    "morning_share",
    "afternoon_share",
    "wikidata_share",
    "wikipedia_share",
    "commons_share",
    "log_servers",
    "log_changes",
    "log_avg_abs_delta",
    "minor_share",
]


def editor_clusters(events: DataFrame, k: int = 6, min_changes: int = 5, seed: int = 7) -> DataFrame:
    """Cluster accounts with at least ``min_changes`` changes by their activity profile (k-means).

    Profiles cover servers, change types, time of day and size changes, each
    standardised. Output: user, cluster, changes and the profile columns.
    """
    feats = (
        account_features(events)
        .where(F.col("changes") >= min_changes)
        .na.fill(0.0, CLUSTER_FEATURES)
        .cache()
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("user", F.col("cluster").cast("int"), "changes", *CLUSTER_FEATURES)


def editor_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editor_clusters(events_table(spark, tables_dir))


def edit_volume_forecast(
    events: DataFrame,
    history_minutes: int = 30,
    horizon_minutes: int = 5,
    as_of_seconds: int | None = None,
) -> DataFrame:
    """Forecast each server's changes per minute for the next minutes.

    The forecast is the median of the server's last ``history_minutes``
    per-minute counts (minutes without changes count 0), ending at the last
    minute of the table or at the minute starting at ``as_of_seconds``. The
    median is robust to the short bursts bots produce; on held-out minutes it
    beat the mean and a least-squares trend. The recent mean and the trend
    slope (changes per minute, per minute) are reported alongside. Rows with
    implausible event times (see timestamp issues) are left out. Each server
    contributes at most ``history_minutes`` counts, so the per-server arrays
    stay small.
    """
    plausible = events.where(timestamp_issue().isNull() & F.col("server_name").isNotNull())
    per_minute = plausible.groupBy("server_name", bucket_start("timestamp", 60).alias("_m")).agg(
        F.count(F.lit(1)).alias("y")
    )
    if as_of_seconds is not None:
        per_minute = per_minute.where(F.col("_m") <= as_of_seconds)
    last = per_minute.agg(F.max("_m").alias("_last")).first()["_last"]
    if last is None:
        last = 0
    n = history_minutes
    first = last - 60 * (n - 1)
    x = (F.col("_m") - F.lit(first)) / F.lit(60)
    recent = per_minute.where((F.col("_m") >= first) & (F.col("_m") <= last)).groupBy("server_name").agg(
        F.sum("y").alias("sy"),
        F.sum(x * F.col("y")).alias("sxy"),
        F.array_sort(F.collect_list("y")).alias("_active"),
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(n) - F.size("_active"))
    counts = F.concat(zeros, F.col("_active"))
    lo, hi = (n + 1) // 2, n // 2 + 1
    median = (F.element_at(counts, lo) + F.element_at(counts, hi)) / F.lit(2.0)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    horizons = F.explode(F.sequence(F.lit(1), F.lit(horizon_minutes))).alias("horizon")
    fitted = recent.select(
        "server_name",
        median.alias("forecast"),
        (F.col("sy") / F.lit(float(n))).alias("recent_mean"),
        slope.alias("trend_per_minute"),
        horizons,
    )
    return fitted.select(
        "server_name",
        as_timestamp(F.lit(last)).alias("as_of"),
        "horizon",
        as_timestamp(F.lit(last) + F.col("horizon") * 60).alias("minute_start"),
        "forecast",
        "recent_mean",
        "trend_per_minute",
    )


def edit_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_volume_forecast(events_table(spark, tables_dir))
