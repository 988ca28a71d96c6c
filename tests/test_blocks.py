"""Single building blocks against the same results stated in SQL, and round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changeflow.plans import blocks as B
from changeflow.plans import feed as FD
from changeflow.plans.common import events_table

CASES = [
    (B.nested_field_job, B.NESTED_FIELD_SQL),
    (B.derive_columns_job, B.DERIVE_COLUMNS_SQL),
    (B.filter_human_job, B.FILTER_HUMAN_SQL),
    (B.filter_host_suffix_job, B.FILTER_HOST_SUFFIX_SQL),
    (B.filter_known_user_job, B.FILTER_KNOWN_USER_SQL),
    (B.filter_type_job, B.FILTER_TYPE_SQL),
    (B.filter_has_length_job, B.FILTER_HAS_LENGTH_SQL),
    (B.filter_nonempty_payload_job, B.FILTER_NONEMPTY_PAYLOAD_SQL),
    (B.decode_value_job, B.DECODE_VALUE_SQL),
    (B.event_time_job, B.EVENT_TIME_SQL),
    (B.size_delta_job, B.SIZE_DELTA_SQL),
    (B.default_event_name_job, B.DEFAULT_EVENT_NAME_SQL),
    (B.sse_decode_job, B.SSE_DECODE_SQL),
    (B.encode_envelope_job, B.ENCODE_ENVELOPE_SQL),
    (B.tumbling_window_job, B.TUMBLING_WINDOW_SQL),
    (B.sliding_window_job, B.SLIDING_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sql_tables_dir, same, job, sql):
    same(job(spark, sql_tables_dir), sql, sql_tables_dir)


def test_flatten_event_agrees_with_event_decode(spark, tables_dir):
    flat = B.flatten_event_job(spark, tables_dir)
    assert flat.columns[0] == "schema_uri" and len(flat.columns) == 16
    assert flat.count() == FD.event_decode_job(spark, tables_dir).count()


def test_encode_envelope_round_trips(spark, tables_dir):
    rows = B.encode_envelope_job(spark, tables_dir).join(B.sse_decode_job(spark, tables_dir), "frame_id").collect()
    assert rows
    for r in rows:
        assert json.loads(bytes(r.value).decode("utf-8")) == {"data": r.data, "event_type": r.event_type}


def test_json_stream_sink_round_trips_the_table(spark, tables_dir):
    back = B.json_stream_sink_job(spark, tables_dir)
    table = events_table(spark, tables_dir)

    def as_json(df):
        return sorted(r.j for r in df.select(F.to_json(F.struct(*df.columns)).alias("j")).collect())

    assert as_json(back) == as_json(table)


def test_json_scan_reads_each_non_blank_line(spark, tables_dir):
    from changeflow.sources.lines import read_lines_table

    non_blank = read_lines_table(spark, tables_dir).where(~F.col("line").rlike("^\\s*$")).count()
    assert B.json_scan_job(spark, tables_dir).count() == non_blank
