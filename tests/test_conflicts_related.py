"""Users ranked by whom they revert, against a direct solution, and pages with common editors, against SQL."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from changeflow.plans import conflicts as C
from changeflow.plans import related as R
from changeflow.plans.common import events_table
from changeflow.plans.history import reverts
from changeflow.schema import EVENT_SCHEMA


def solved(found):
    """Scores from the equations themselves, solved as a dense system."""
    wins = Counter((r.user, r.reverted_user) for r in found)
    names = sorted({name for pair in wins for name in pair})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for (winner, loser), n in wins.items():
        passed[place[winner], place[loser]] = n
    lost = passed.sum(axis=0)
    passed = np.where(lost > 0, passed / np.maximum(lost, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return {name: (passed_on, score) for name, passed_on, score in zip(names, lost, scores)}


def check_ranks(events):
    got = {r.user: r for r in C.revert_rank(events).collect()}
    want = solved(reverts(events).collect())
    assert got.keys() == want.keys()
    for name, (lost, score) in want.items():
        assert got[name].times_reverted == lost
        assert got[name].score == pytest.approx(score, rel=0.001)
    assert sum(r.score for r in got.values()) == pytest.approx(1)


def test_ranks_equal_a_direct_solution(spark, sql_tables_dir):
    check_ranks(events_table(spark, sql_tables_dir))


def test_ranks_of_rings_hubs_and_repeats(spark):
    def revert(second, user, other):
        comment = f"Undid revision 7 by [[Special:Contributions/{other}|{other}]]"
        return {"type": "edit", "server_name": "s", "title": "p", "user": user, "timestamp": second, "comment": comment}

    ring = [("a", "b"), ("b", "a"), ("hub", "a"), ("c", "hub")] + [("hub", f"u{i}") for i in range(9)] + [(f"u{i}", "hub") for i in range(9)]
    rows = [revert(i, *pair) for i, pair in enumerate(ring)] + [revert(0, *ring[0]), revert(99, "a", "a")]
    check_ranks(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert C.revert_rank(spark.createDataFrame([], EVENT_SCHEMA)).collect() == []


def test_related_pages(spark, sql_tables_dir, same):
    found = R.related_pages_job(spark, sql_tables_dir)
    assert not found.isEmpty()
    same(found, R.RELATED_PAGES_SQL, sql_tables_dir)


def test_related_pages_without_events(spark):
    assert R.related_pages(spark.createDataFrame([], EVENT_SCHEMA)).collect() == []
