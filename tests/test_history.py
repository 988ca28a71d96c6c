"""Missed edits, outcomes of reverts, address ranges and rate shifts, also on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from changeflow.plans import history as H
from changeflow.plans import ranges as R
from changeflow.plans import shifts as S
from changeflow.plans.common import events_table
from changeflow.schema import EVENT_SCHEMA


@pytest.mark.parametrize("job, sql", [(H.missed_edits_job, H.MISSED_EDITS_SQL), (H.revert_outcomes_job, H.REVERT_OUTCOMES_SQL)])
def test_matches_sql(spark, sql_tables_dir, same, job, sql):
    same(job(spark, sql_tables_dir), sql, sql_tables_dir)


def edit(second, user, size=None, comment="", page="p"):
    length = size and {"old": size[0], "new": size[1]}
    return {"type": "edit", "server_name": "s", "title": page, "user": user, "timestamp": second, "length": length, "comment": comment}


def test_missed_edits_in_any_order(spark):
    rows = [edit(30, "a", (7, 9)), edit(10, "a", (0, 5)), edit(20, "a", (5, 6)), edit(20, "b", (6, 8)), edit(20, "a", (5, 6)), edit(40, "a", (9, 9)), edit(40, "a", (3, 3))]
    found = H.missed_edits(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [(30, 7, 9, 20, 8, -1), (40, 3, 3, 30, 9, -6)]


def test_reverted_users_who_come_back(spark):
    def undo(name):
        return f"Undid revision 7 by [[Special:Contributions/{name}|{name}]]"

    rows = [
        edit(1, "ann", (0, 5)), edit(2, "bob", (5, 0), undo("ann")), edit(2, "bob", (5, 0), undo("ann")), edit(9, "ann", (0, 5), undo("bob")),
        edit(10, "cy", (5, 4), undo("cy")), edit(11, "cy", (5, 4), undo("")), edit(12, "cy", (4, 1), undo("bob")), edit(90_000, "bob", (1, 0)),
    ]
    found = H.revert_outcomes(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        (2, "bob", "ann", 1, 7, True),
        (9, "ann", "bob", 0, None, False),
        (12, "cy", "bob", 0, None, False),
    ]


def listed_ranges(addresses, share):
    """The same ranges from Python's own address type."""
    parsed = [ipaddress.ip_address(".".join(str(int(x)) for x in a.split(".")) if "." in a else a) for a in addresses]
    least, found, left = share * len(parsed), [], Counter(parsed)
    for version, widest, longest in ((4, 16, 32), (6, 19, 128)):
        for size in range(longest, widest - 1, -1):
            inside = {}
            for a in left:
                if a.version == version:
                    inside.setdefault(ipaddress.ip_network((a, size), strict=False), []).append(a)
            for network, members in inside.items():
                own = sum(left[a] for a in members)
                if own and own >= least:
                    whole = [a for a in parsed if a in network]
                    text = str(network.network_address) if version == 4 else ":".join(f"{int(x, 16):X}" for x in network.network_address.exploded.split(":"))
                    found.append((f"{text}/{size}", own, len(whole), len(set(whole))))
                    for a in members:
                        left[a] = 0
    return sorted(found)


def test_address_ranges_equal_a_plain_search(spark, tables_dir):
    users = ["1.2.3.4"] * 5 + ["1.2.3.5", "01.2.3.6", "1.2.9.1", "1.2.200.1"] + ["2001:db8::1", "2001:DB8:0::1", "2001:db8:0:0:1::", "::", "1::2"] + ["ann", "1.2.3", None]
    events = spark.createDataFrame([edit(0, u) for u in users], EVENT_SCHEMA)
    assert sorted(map(tuple, R.busy_address_ranges(events, 0.15).collect())) == listed_ranges(users[:14], 0.15)
    assert R.busy_address_ranges(events.limit(0)).collect() == []

    events = events_table(spark, tables_dir)
    addresses = [r.user for r in events.where(R.is_ip_address("user")).select("user").collect()]
    assert sorted(map(tuple, R.busy_address_ranges(events).collect())) == listed_ranges(addresses, R.LEAST_SHARE)


def test_cuts_equal_the_best_of_all():
    def cost(counts, cuts):
        parts = np.split(counts, cuts)
        return sum(-p.sum() * log(p.mean()) for p in parts if p.sum()) + S.CUT_COST * log(len(counts)) * len(cuts)

    dice = np.random.default_rng(3)
    for _ in range(30):
        counts = dice.poisson(np.repeat(dice.choice([0, 1, 8, 30], 3), dice.integers(1, 5, 3)))
        every = [c for n in range(len(counts)) for c in combinations(range(1, len(counts)), n)]
        want = min(every, key=lambda c: (round(cost(counts, c), 7), len(c), c))
        assert tuple(S.best_cuts(counts)) == want


def test_rate_shifts_of_a_server(spark):
    start = 1767225600
    rows = []
    for minute in range(60):
        for i in range(20 if 20 <= minute < 40 else 2):
            second = start + 60 * minute + i
            dt_text = dt.datetime.fromtimestamp(second, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
            rows.append(edit(second, "a") | {"meta": {"dt": dt_text}})
            if i < 2:
                rows.append(rows[-1] | {"server_name": "steady"})
    found = S.rate_shifts(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("minute_start").collect()
    minutes = [(r.minute_start.timestamp() - dt.datetime.fromtimestamp(start).timestamp()) / 60 for r in found]
    assert [(r.server_name, m, r.rate_before, r.rate_after) for r, m in zip(found, minutes)] == [("s", 20, 2, 20), ("s", 40, 20, 2)]
