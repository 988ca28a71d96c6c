"""Feed decoding, quarantine, type errors, ingest lag and log actions against the same results stated in SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from changeflow.plans import feed as FD
from changeflow.schema import EVENT_COLUMNS, KAFKA_RECORD_SCHEMA

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)

CASES = [
    (FD.envelope_decode_job, FD.ENVELOPE_DECODE_SQL),
    (FD.event_decode_job, FD.EVENT_DECODE_SQL),
    (FD.decode_quarantine_job, FD.DECODE_QUARANTINE_SQL),
    (FD.field_type_errors_job, FD.FIELD_TYPE_ERRORS_SQL),
    (FD.ingest_lag_per_minute_job, FD.INGEST_LAG_PER_MINUTE_SQL),
    (FD.log_actions_job, FD.LOG_ACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sql_tables_dir, same, job, sql):
    same(job(spark, sql_tables_dir), sql, sql_tables_dir)


def test_quarantine_and_events_partition_the_feed(spark, tables_dir, tmp_path):
    records = FD.feed_records(spark, tables_dir)
    events, quarantined = FD.decode_or_quarantine(records, str(tmp_path / "records"))
    assert events.count() + quarantined.count() == records.count()
    assert events.columns == ["partition", "offset", *EVENT_COLUMNS]


def made_up_feed(spark, events):
    """Feed records, made up for the test, whose payloads are the given texts."""
    rows = [(None, json.dumps({"data": e}).encode(), "sse-topic", 0, i, NOON, 0) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_text_fields_hold_text_only_and_keys_may_repeat(spark):
    payloads = [
        '{"user": 12345, "title": {"a": 1}, "type": true, "comment": [1], "id": 1, "meta": {"id": 7, "dt": "x"}}',
        '{"id": 1, "id": 2, "user": "12345", "title": "true", "meta": null}',
        '{"id": 3} {"id": 4}',
        '{"id": "3", "user": null, "bot": "false", "namespace": 3000000000, "length": {"old": 1.5, "new": 2}}',
    ]
    records = made_up_feed(spark, payloads)
    found = {r.offset: r for r in FD.event_decode(records).collect()}
    assert (found[0].user, found[0].title, found[0].type, found[0].id) == (None, None, None, 1)
    assert (found[0].meta_id, found[0].meta_dt) == (None, "x")
    assert (found[1].id, found[1].user, found[1].title, found[1].meta_id) == (2, "12345", "true", None)
    assert found[2].id is None
    assert (found[3].id, found[3].bot, found[3].namespace, found[3].length_old, found[3].length_new) == (None, None, None, None, 2)
    errors = {r.field: r.bad_records for r in FD.field_type_errors(records).collect()}
    assert errors == {f: int(f in ("id", "bot", "namespace", "length.old")) for f in FD.CHECKED_FIELDS}


def test_a_feed_without_bad_records_has_an_empty_quarantine(spark, tmp_path):
    events, quarantined = FD.decode_or_quarantine(made_up_feed(spark, ['{"id": 1}']), str(tmp_path / "records"))
    assert [r.id for r in events.collect()] == [1] and quarantined.collect() == []
