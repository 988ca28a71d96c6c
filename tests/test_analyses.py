"""The five core analyses against the same results stated in SQL on the test tables."""

from __future__ import annotations

from changeflow.plans import analyses as A


def test_changes_by_server(spark, sql_tables_dir, same):
    df = A.changes_by_server_job(spark, sql_tables_dir)
    assert df.columns == ["server_name", "count"]
    same(df, A.CHANGES_BY_SERVER_SQL, sql_tables_dir, ordered_by=["server_name", "count"])


def test_changes_per_minute(spark, sql_tables_dir, same):
    df = A.changes_per_minute_job(spark, sql_tables_dir)
    assert df.columns == ["minute_start", "minute_end", "edits_per_minute"]
    same(df, A.CHANGES_PER_MINUTE_SQL, sql_tables_dir)


def test_changes_by_type(spark, sql_tables_dir, same):
    df = A.changes_by_type_job(spark, sql_tables_dir)
    same(df, A.CHANGES_BY_TYPE_SQL, sql_tables_dir, ordered_by=["type", "count"])


def test_user_activity(spark, sql_tables_dir, same):
    df = A.user_activity_job(spark, sql_tables_dir)
    assert df.columns == ["window_start", "window_end", "user", "activity_count"]
    same(df, A.USER_ACTIVITY_SQL, sql_tables_dir, ordered_by=["window_start", "user", "activity_count"])


def test_avg_size_change(spark, sql_tables_dir, same):
    df = A.avg_size_change_job(spark, sql_tables_dir)
    same(df, A.AVG_SIZE_CHANGE_SQL, sql_tables_dir)
