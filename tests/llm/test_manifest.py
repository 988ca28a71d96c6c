"""Manifests against trees built node by node, on rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from changeflow.llm import manifest

COLUMNS = ["id", "host", "text"]
SCHEMA = "id long, host string, text string, at string, part string, row string, digest string"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root above ``leaves``, and the siblings on the way to it for each."""
    level, below, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    siblings[leaf] += [level[i] for i in run if i != own]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [joined(level[i] for i in run) for run in runs]
    return level[0], siblings


def made_up_rows():
    rows = [(i, "busy", f"text {i}\n") for i in range(100)] + [(i, f"host{i}", "") for i in range(100, 112)]
    rows += [(200, None, None), (201, None, "é"), (202, "", "a"), (None, "busy", "no id"), (7, "busy", "again"), (7, "busy", "again")]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.CHILDREN**levels)
    rows, groups = made_up_rows(), {}
    for row in rows:
        leaf = joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    want = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for (known, number, leaf), proof in zip(sorted(groups[name]), proofs):
            want.append((number if known else None, leaf, subroot, root, "".join(proof + rest)))

    table = spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA).repartition(5)
    made = manifest.manifest(table, COLUMNS, "id", "host", keep={"other": manifest.row_digest(["id", "host", F.lit("other")])})
    found = made.withColumn("siblings", manifest.siblings()).withColumn("folded", manifest.root_from("leaf"))
    found = found.withColumn("wrong", manifest.root_from("other")).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in found), key=repr) == sorted(want, key=repr)
    assert all(r.folded == root != r.wrong for r in found)


def test_one_row_and_none(spark):
    one = manifest.manifest(spark.createDataFrame([(1, "a", "b")], "id long, host string, text string"), COLUMNS, "id", "host").first()
    assert one.proof == [] and one.leaf == one.subroot == one.root
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "id", "host").collect() == []
