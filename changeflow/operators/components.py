"""Connected components by alternating large and small stars.

Each round links every vertex to the smallest vertex it knows of: first the
larger neighbours of each vertex, then the smaller ones. Every component ends
as a star around its smallest vertex, after a number of rounds that grows with
the logarithm of its size, also for long chains. Both steps are a grouped
minimum, which combines on the map side, and a join with these minimums, in
which each vertex occurs once, so that adaptive execution can split the rows of
a vertex with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest of each vertex ``u`` and its neighbours ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``u`` to its smaller end ``v``."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()


def link_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the links (u, v) but those that are the smallest of theirs.

    ``component`` is the smallest vertex reachable. Links with a NULL end are ignored.
    """
    shared_dir(links.sparkSession)
    edges, before = _tidy(links.select("u", "v")).checkpoint(), None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = _tidy(large)
        low = _smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = _tidy(small.union(low.select("u", F.col("low").alias("v")))).checkpoint()


def connected_components(vertices: DataFrame, memberships: DataFrame, vertex: str, group: str) -> DataFrame:
    """One row per vertex: ``vertex`` and ``component`` (the smallest vertex of its component).

    Vertices are linked when they share a group. A group links its members to
    its smallest one, so links never outnumber memberships.
    """
    shared_dir(vertices.sparkSession)
    member = memberships.select(F.col(vertex).alias("u"), F.col(group).alias("g")).distinct().checkpoint()
    smallest = member.groupBy("g").agg(F.min("u").alias("v"))
    found = link_components(member.join(smallest, "g").select("u", "v")).withColumnRenamed("vertex", vertex)
    names = vertices.select(vertex).distinct()
    return names.join(found, vertex, "left").select(vertex, F.coalesce("component", vertex).alias("component"))
