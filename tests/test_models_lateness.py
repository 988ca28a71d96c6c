"""Bot scoring quality, clustering and forecasts; late-drop replay of the per-minute stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeflow.plans import lateness as LT
from changeflow.plans import models as M
from changeflow.plans.common import events_table


def test_bot_classifier_quality(spark, tables_dir):
    rows = M.bot_classifier_job(spark, tables_dir).collect()
    labels = M.bot_labels(events_table(spark, tables_dir)).count()
    assert len(rows) == labels
    pos = [r for r in rows if r.label]
    neg = [r for r in rows if not r.label]
    ranked = sorted(rows, key=lambda r: r.score)
    rank = {r.user: i + 1 for i, r in enumerate(ranked)}
    auc = (sum(rank[r.user] for r in pos) - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    balanced = (sum(r.predicted_bot for r in pos) / len(pos) + sum(not r.predicted_bot for r in neg) / len(neg)) / 2
    assert auc >= 0.9
    assert balanced >= 0.85
    assert all(0.0 <= r.score <= 1.0 and r.predicted_bot == (r.score >= 0.5) for r in rows)


def test_editor_clusters_cover_active_accounts(spark, tables_dir):
    clusters = M.editor_clusters_job(spark, tables_dir)
    active = M.account_features(events_table(spark, tables_dir)).where(F.col("changes") >= 5).count()
    assert clusters.count() == active
    assert clusters.select("cluster").distinct().count() > 1


def test_forecast_is_non_negative_and_covers_horizon(spark, tables_dir):
    rows = M.edit_volume_forecast_job(spark, tables_dir).collect()
    assert rows and all(r.forecast >= 0 for r in rows)
    assert {r.horizon for r in rows} == {1, 2, 3, 4, 5}


def _feed(spark, batches):
    # Made-up feed records: one 30-second arrival slot per batch, events on a Wikipedia host.
    base = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    t0 = 1767225600  # event-time origin, a whole minute
    rows = []
    offset = 0
    for b, times in enumerate(batches):
        for t in times:
            data = '{"bot": false, "server_name": "qaa.wikipedia.org", "timestamp": %d}' % (t0 + t)
            value = ('{"data": %s, "event_type": "message"}' % __import__("json").dumps(data)).encode()
            rows.append((None, value, "sse-topic", 0, offset, base + dt.timedelta(seconds=30 * b), 0))
            offset += 1
    from changeflow.schema import KAFKA_RECORD_SCHEMA

    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA), t0


def test_late_drops_follow_the_lagging_watermark(spark):
    records, t0 = _feed(spark, [[10, 70], [400], [20, 290], [30, 250, 230], [700]])
    got = {
        int(r.minute_start.replace(tzinfo=dt.timezone.utc).timestamp()) - t0: (r.arrived_rows, r.dropped_rows)
        for r in LT.late_drops(spark, records).collect()
    }
    assert got == {0: (3, 1), 60: (1, 0), 180: (1, 1), 240: (2, 0), 360: (1, 0), 660: (1, 0)}


def test_late_share_by_server_ignores_times_far_ahead(spark):
    records, t0 = _feed(spark, [[10, 70, 10**12], [400], [20, 290], [30, 250, 230], [700]])
    [found] = LT.late_share_by_server(spark, records).collect()
    assert tuple(found) == ("qaa.wikipedia.org", 9, 2, 2 / 9)
    assert LT.late_share_by_server(spark, records.limit(0)).collect() == []


def test_forecast_beats_the_recent_mean_on_held_out_minutes(spark, tables_dir):
    from changeflow.plans.common import bucket_start
    from changeflow.plans.quality import timestamp_issues

    events = events_table(spark, tables_dir)
    flagged = timestamp_issues(events).select("meta_id").distinct()
    plausible = events.where(F.col("timestamp").isNotNull() & F.col("server_name").isNotNull()).join(
        flagged, F.col("meta.id") == F.col("meta_id"), "left_anti"
    )
    actual = {
        (r.server_name, r.m): r.n
        for r in plausible.groupBy("server_name", bucket_start("timestamp", 60).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    last = max(m for _, m in actual)
    as_of = last - 5 * 60
    rows = M.edit_volume_forecast(events, as_of_seconds=as_of).collect()
    assert rows and all(r.as_of.replace(tzinfo=dt.timezone.utc).timestamp() == as_of for r in rows)
    err_model = err_mean = 0.0
    for r in rows:
        truth = actual.get((r.server_name, as_of + 60 * r.horizon), 0)
        err_model += abs(r.forecast - truth)
        err_mean += abs(r.recent_mean - truth)
    # On the held-out minutes the forecast must do at least as well as the plain recent mean.
    assert err_model <= err_mean
