"""Per-server analyses against the same results stated in SQL on the test tables."""

from __future__ import annotations

import pytest

from changeflow.plans import servers as S

CASES = [
    (S.server_minute_counts_job, S.SERVER_MINUTE_COUNTS_SQL),
    (S.bot_share_by_server_job, S.BOT_SHARE_BY_SERVER_SQL),
    (S.namespace_counts_job, S.NAMESPACE_COUNTS_SQL),
    (S.server_type_counts_job, S.SERVER_TYPE_COUNTS_SQL),
    (S.top_servers_per_hour_job, S.TOP_SERVERS_PER_HOUR_SQL),
    (S.distinct_editors_per_server_job, S.DISTINCT_EDITORS_PER_SERVER_SQL),
    (S.size_change_stats_job, S.SIZE_CHANGE_STATS_SQL),
    (S.page_creations_per_minute_job, S.PAGE_CREATIONS_PER_MINUTE_SQL),
    (S.anonymous_share_job, S.ANONYMOUS_SHARE_SQL),
    (S.edit_flags_by_server_job, S.EDIT_FLAGS_BY_SERVER_SQL),
    (S.rolling_server_rate_job, S.ROLLING_SERVER_RATE_SQL),
    (S.activity_spikes_job, S.ACTIVITY_SPIKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sql_tables_dir, same, job, sql):
    same(job(spark, sql_tables_dir), sql, sql_tables_dir)


def test_server_type_rollup_laws(spark, tables_dir):
    rows = S.server_type_counts_job(spark, tables_dir).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    assert sum(r.changes for r in rows if r.level == "server") == total[0].changes
