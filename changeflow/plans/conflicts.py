"""Who prevails in edit conflicts: users ranked by whom they revert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.plans.common import over_events
from changeflow.plans.history import reverts
from changeflow.session import shared_dir

#: The share of a user's weight that passes on to those who revert them.
PASSED_ON = 0.85

#: Rounds that run as one job; their result is checkpointed.
ROUNDS = 10


def revert_weights(links: DataFrame, users: DataFrame, passed_on: float, tolerance: float) -> DataFrame:
    """(user, weight) where each weight is 1 plus what the user receives from those they revert.

    ``links`` holds (loser, user, share), the shares of a loser adding up to 1.
    Weights only grow from round to round, and all that ``ROUNDS`` more rounds
    can add is at most ``passed_on ** ROUNDS`` times what the last ones added. The search
    ends when everything still to come is below ``tolerance``, so no single
    weight, each of which is 1 or more, is further off than that.
    """
    base = users.select("user", F.lit(1.0).alias("weight"))
    weights, total, shrink = base, float(users.count()), passed_on**ROUNDS
    while True:
        for _ in range(ROUNDS):
            held = weights.select(F.col("user").alias("loser"), "weight")
            received = links.join(held, "loser").select("user", (F.col("weight") * F.col("share") * passed_on).alias("weight"))
            weights = base.union(received).groupBy("user").agg(F.sum("weight").alias("weight"))
        weights = weights.checkpoint()
        before, total = total, weights.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
        if (total - before) * shrink / (1 - shrink) <= tolerance:
            return weights


def revert_rank(events: DataFrame, passed_on: float = PASSED_ON, tolerance: float = 0.0005) -> DataFrame:
    """Users by whom they revert: reverting someone who ranks high counts for more.

    A user's score is passed on to those who revert them, in proportion to their
    reverts; the score of users whom nobody reverts is spread over all. That
    spreading only scales all scores alike, so it is left out of the rounds, and
    the scores are scaled to a sum of 1 at the end. Scores are within
    ``tolerance`` of the exact ones, relative to each. Without reverts the result is empty.
    """
    shared_dir(events.sparkSession)
    pairs = reverts(events).groupBy(F.col("reverted_user").alias("loser"), "user").agg(F.count("*").alias("n")).checkpoint()
    roles = pairs.select("user", F.col("n").alias("made"), F.lit(0).alias("lost")).union(pairs.select("loser", F.lit(0), "n"))
    users = roles.groupBy("user").agg(F.sum("made").alias("reverts_made"), F.sum("lost").alias("times_reverted")).checkpoint()
    lost = users.select(F.col("user").alias("loser"), "times_reverted")
    links = pairs.join(lost, "loser").select("loser", "user", (F.col("n") / F.col("times_reverted")).alias("share")).checkpoint()
    weights = revert_weights(links, users, passed_on, tolerance / 2)
    total = weights.agg(F.sum("weight")).first()[0]
    return users.join(weights, "user").select("user", "reverts_made", "times_reverted", (F.col("weight") / F.lit(total)).alias("score"))


revert_rank_job = over_events(revert_rank)
