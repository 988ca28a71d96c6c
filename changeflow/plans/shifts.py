"""Lasting shifts in a server's rate of changes."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.plans.common import as_timestamp, bucket_start, over_events
from changeflow.plans.quality import timestamp_issue

#: Cost of a cut, times the logarithm of the number of minutes.
CUT_COST = 3.0

#: Costs that differ by less are equal; sums of logarithms are not exact.
EQUAL = 1e-9


def best_cuts(counts: np.ndarray) -> list[int]:
    """Where to cut a series of counts so that stretches of even rate cost least together.

    A stretch of n minutes with S events costs -S ln(S / n), each cut CUT_COST
    times ln(len(counts)). Of equally good solutions the one with the fewest
    cuts, then the earliest, is taken. Beginnings that can no longer lie on the
    best way are dropped, so the time hardly grows faster than the series.
    """
    total, cost = np.concatenate([[0.0], np.cumsum(counts, dtype=float)]), CUT_COST * log(max(len(counts), 1))
    best, ways, starts = np.zeros(len(counts) + 1), [()] * (len(counts) + 1), np.zeros(1, np.int64)
    best[0] = -cost
    for end in range(1, len(counts) + 1):
        events, minutes = total[end] - total[starts], end - starts
        reached = best[starts] - events * np.log(np.where(events > 0, events, 1) / np.where(events > 0, minutes, 1))
        best[end] = reached.min() + cost
        equal = starts[reached <= reached.min() + EQUAL].tolist()
        ways[end] = min(((*ways[s], s) if s else () for s in equal), key=lambda way: (len(way), way))
        starts = np.append(starts[reached <= best[end] + EQUAL], end)
    return list(ways[-1])


def rate_shifts(events: DataFrame) -> DataFrame:
    """(server_name, minute_start, rate_before, rate_after) of each moment at which a server's rate shifted for good.

    Changes are counted per server and minute first; a server's series has one
    number a minute, however busy it is.
    """
    timed = events.where(timestamp_issue().isNull() & F.col("server_name").isNotNull())
    counts = timed.groupBy("server_name", bucket_start("timestamp", 60).alias("minute")).agg(F.count(F.lit(1)).alias("n"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        first = int(series.minute.min())
        filled = np.zeros((int(series.minute.max()) - first) // 60 + 1, np.int64)
        filled[(series.minute.to_numpy() - first) // 60] = series.n
        cuts = best_cuts(filled)
        rates = [part.mean() for part in np.split(filled, cuts)]
        minutes = [first + 60 * c for c in cuts]
        return pd.DataFrame({"server_name": series.server_name.iloc[0], "minute": minutes, "rate_before": rates[:-1], "rate_after": rates[1:]})

    found = counts.groupBy("server_name").applyInPandas(cut, "server_name string, minute long, rate_before double, rate_after double")
    return found.select("server_name", as_timestamp("minute").alias("minute_start"), "rate_before", "rate_after")


rate_shifts_job = over_events(rate_shifts)
