"""User profiles and page state kept from micro-batches: results against SQL, and replay safety."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.plans import upserts as UP
from changeflow.plans.common import events_table


def test_user_profiles(spark, sql_tables_dir, same):
    same(UP.user_profiles_job(spark, sql_tables_dir), UP.USER_PROFILES_SQL, sql_tables_dir)


def test_page_state_upsert(spark, sql_tables_dir, same):
    same(UP.page_state_upsert_job(spark, sql_tables_dir), UP.PAGE_STATE_UPSERT_SQL, sql_tables_dir)


@pytest.mark.parametrize(
    "facts, merge, sql",
    [(UP.user_facts, UP.user_profiles, UP.USER_PROFILES_SQL), (UP.page_facts, UP.page_states, UP.PAGE_STATE_UPSERT_SQL)],
)
def test_replayed_and_out_of_order_batches_change_nothing(spark, tables_dir, tmp_path, same, facts, merge, sql):
    events = events_table(spark, tables_dir)
    is_early = F.coalesce(F.col("meta.offset") % 2 == 0, F.lit(False))
    path = str(tmp_path / "facts")
    write = UP.facts_writer(facts, path)
    write(events.where(~is_early), 0)
    write(events.where(is_early), 1)
    write(events.where(is_early), 1)  # a retried batch
    write(events.where(~is_early), 2)  # the first batch delivered again
    write(events.limit(0), 3)
    same(merge(spark.read.parquet(path)), sql, tables_dir)
