"""A Merkle manifest: one digest that vouches for a whole dataset, and a proof for each row.

The rows of each group hang on a tree of their own, and the roots of the groups
on one more tree. A digest travels to its parent as a message labelled with the
parent's number (time-forward processing). Between tasks, Spark's shuffle by
label carries the messages: a task takes a block of BLOCK neighbouring nodes,
delivers their digests upwards through a queue ordered by label, and sends on
the one that is left. Afterwards the blocks are visited in reverse order, and
each hands the rest of the proof down to its nodes. No task ever holds more
than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import saved, sized

#: Children of a node, and levels that one task handles.
CHILDREN, LEVELS = 3, 8
BLOCK = CHILDREN**LEVELS

#: A step of a proof holds the sibling digests before and behind a node's own.
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes before it, "-" for NULL."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def send_up(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, int, list[str]]]]:
    """The digest above a block of neighbouring nodes, and the runs of siblings below it in the order of their labels.

    A run is (level of the parent, its number, number of the first sibling, digests).
    The block is joined until one digest is left, and for ``levels`` at least.
    """
    queue = [(1, i // CHILDREN, i, digest) for i, digest in enumerate(digests)]
    heapify(queue)
    runs = []
    while len(queue) > 1 or (levels and queue[0][0] <= levels):
        level, parent, first, digest = heappop(queue)
        run = [digest]
        while queue and queue[0][:2] == (level, parent):
            run.append(heappop(queue)[3])
        runs.append((level, parent, first, run))
        heappush(queue, (level + 1, parent // CHILDREN, parent, joined(run)))
    return queue[0][3], runs


def block_levels(block: int) -> int:
    """Least levels to join in a block. Only the first block may be a whole tree, which ends where one node is left."""
    return LEVELS if block else 0


def join_block(key: tuple, nodes: pa.Table) -> pa.Table:
    part, block = (k.as_py() for k in key)
    digests = nodes.sort_by("at").column("digest").to_pylist()
    digest, _ = send_up(digests, block_levels(block))
    return pa.table({"part": [part], "at": pa.array([block], pa.int64()), "digest": [digest]})


def proofs(digests: list[str], levels: int, above: pa.Array) -> pa.Array:
    """The steps from each node of a block to the root; ``above`` has those from the block's own root on."""
    _, runs = send_up(digests, levels)
    before, after = [], []
    steps: dict[tuple[int, int], list[int]] = {}
    shared = list(range(-len(above), 0))
    for level, parent, first, run in reversed(runs):
        rest = steps.get((level, parent), shared)
        for i in range(len(run)):
            steps[level - 1, first + i] = [len(before), *rest]
            before.append("".join(run[:i]))
            after.append("".join(run[i + 1 :]))
    own = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP))
    chains = [steps.get((0, i), shared) for i in range(len(digests))]
    flat = np.array([s for chain in chains for s in chain], np.int64)
    flat[flat < 0] += len(own) + len(above)
    ends = np.cumsum([0, *map(len, chains)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays([own, above]).take(pa.array(flat)))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` within their ``part``, in the given order.

    Rows are sorted over all tasks; only row counts per part and task are added
    up, so a part may span any number of tasks.
    """
    ranged = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    ranged = saved(ranged.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    pieces = ranged.groupBy("part", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per part and task: even the largest part has no more of them than there are tasks.
    earlier = F.expr("coalesce(sum(n) OVER (PARTITION BY part ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    pieces = saved(pieces.select("part", "task", (earlier - F.col("first")).alias("shift")))
    placed = ranged.join(sized(pieces), ["part", "task"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def join_up(nodes: DataFrame) -> list[DataFrame]:
    """(part, at, digest) of the nodes that the tasks exchange, from the given ones to one root per part."""
    levels = [nodes]
    while not levels[-1].where("at > 0").isEmpty() or len(levels) == 1:
        level = levels[-1].select("part", "at", "digest")
        levels.append(saved(level.groupBy("part", F.expr(f"at div {BLOCK}").alias("block")).applyInArrow(join_block, "part string, at long, digest string")))
    return levels


def hand_down(levels: list[DataFrame], tops: DataFrame, names: list[str]) -> DataFrame:
    """The nodes of the lowest level with their ``proof``, and the columns ``names`` of ``tops``, their part's root."""
    schema = "".join(f", {name} string" for name in names)
    for i, level in enumerate(reversed(levels[:-1])):
        columns = level.columns

        def visit(key: tuple, nodes: pa.Table, top: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("at")
            above = pa.concat_arrays(top.column("proof").chunks).flatten().cast(STEP)
            found = proofs(nodes.column("digest").to_pylist(), block_levels(key[1].as_py()), above)
            nodes = nodes.select(columns).append_column("proof", found)
            for name in names:
                nodes = nodes.append_column(name, pa.array(top.column(name).to_pylist() * len(nodes), pa.string()))
            return nodes

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
        tops = level.groupBy("part", F.expr(f"at div {BLOCK}").alias("block")).cogroup(tops.groupBy("part", F.col("at").alias("block")))
        tops = tops.applyInArrow(visit, f"{kinds}, proof {PROOF}{schema}")
        if i < len(levels) - 2:
            tops = saved(tops)
    return tops


def manifest(
    rows: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, kept columns, leaf, proof, subroot, root) for every row.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group
    (rows by id, NULL first), ``root`` that of all groups (by name, NULL
    first). ``proof`` lists the siblings on the way to the root; ``root_from``
    follows it. ``keep`` names further columns to pass on, as {name: column}.
    Repeated ids are ordered by their digests. An empty table has no rows and no root.
    """
    # A mark before the name tells a NULL group from an empty one and keeps their order.
    part = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit("")).alias("part")
    own = F.struct(F.col(id_col).alias("doc_id"), *(column.alias(name) for name, column in (keep or {}).items()))
    leaves = saved(rows.select(part, own.alias("own"), row_digest(columns).alias("digest")))
    levels = join_up(saved(numbered(leaves, ["own.doc_id", "digest"])))
    groups = levels[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    above = join_up(saved(numbered(groups, ["name"])))
    top = above[-1].select("part", "at", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    subroots = hand_down(above, top, ["root"]).select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root"
    )
    done = hand_down(levels, saved(subroots), ["subroot", "root"])
    return done.select("own.*", F.col("digest").alias("leaf"), "proof", "subroot", "root")


def siblings(proof: Column | str = "proof") -> Column:
    """All sibling digests of a proof as one text, from the row's own level to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def root_from(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a row's digest and its proof; another one than the manifest's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
