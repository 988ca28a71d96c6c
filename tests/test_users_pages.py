"""User, page and data-quality analyses against the same results stated in SQL."""

from __future__ import annotations

import pytest

from changeflow.plans import pages as P
from changeflow.plans import quality as Q
from changeflow.plans import users as U

CASES = [
    (U.top_users_per_window_job, U.TOP_USERS_PER_WINDOW_SQL),
    (U.user_sessions_job, U.USER_SESSIONS_SQL),
    (U.cross_wiki_users_job, U.CROSS_WIKI_USERS_SQL),
    (U.bot_bursts_job, U.BOT_BURSTS_SQL),
    (U.heavy_hitter_users_job, U.HEAVY_HITTER_USERS_SQL),
    (U.coedit_components_job, U.COEDIT_COMPONENTS_SQL),
    (P.top_pages_per_hour_job, P.TOP_PAGES_PER_HOUR_SQL),
    (P.revert_activity_job, P.REVERT_ACTIVITY_SQL),
    (P.edit_war_pages_job, P.EDIT_WAR_PAGES_SQL),
    (P.large_removals_job, P.LARGE_REMOVALS_SQL),
    (P.category_changes_job, P.CATEGORY_CHANGES_SQL),
    (Q.timestamp_anomalies_job, Q.TIMESTAMP_ANOMALIES_SQL),
    (Q.dedup_changes_job, Q.DEDUP_CHANGES_SQL),
    (Q.late_change_share_job, Q.LATE_CHANGE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sql_tables_dir, same, job, sql):
    same(job(spark, sql_tables_dir), sql, sql_tables_dir)
