"""Credentials in texts, told apart from examples by who else has them.

A scan finds candidates by their form. All candidates of the corpus are then
counted by the distinct repositories and owners that hold the same value: a
value that several owners wrote into texts of their own is a documentation example,
one that a single owner has and that looks random is likely in use. A text copied
with its credential, changed a little or not, counts for its first owner only. Values are compared by digest; no
credential leaves the scan.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.jaccard_join import similar_documents
from changeflow.llm.texts import map_texts, saved, sized, strings
from changeflow.sources.tables import read_table

#: Forms of candidates: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (
        re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}

#: Unlabelled values: only those that look random and have few owners are reported.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{24,}")

#: A text without any of these holds no candidate.
MAYBE = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9]|[a-f]{32}"

PLACEHOLDER = re.compile(r"example|sample|dummy|changeme|placeholder|your|xxxx|1234567|test", re.IGNORECASE)

#: Bits for each character that random keys exceed and words or numbers rarely do.
LIVE_BITS = 3.0

#: A value that more owners than this have in texts of their own is a copied example.
MAX_OWNERS = 4

FOUND = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]
        + [("value", pa.binary()), ("live", pa.bool_())]
    )
)


def looks_live(value: str) -> bool:
    """Random enough for a key, and not a placeholder."""
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return bits >= LIVE_BITS and not PLACEHOLDER.search(value)


def candidates(text: str) -> list[dict]:
    """Candidates by start, then kind; leftmost and without overlaps within a kind.

    Unlabelled values need capitals, small letters and digits, and lie outside
    all other candidates.
    """
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end(), m[group]))
    taken = sorted((start, end) for start, _, _, end, _ in found)
    for m in OPAQUE.finditer(text):
        value = m[0]
        mixed = re.search("[A-Z]", value) and re.search("[a-z]", value) and re.search("[0-9]", value)
        if mixed and looks_live(value) and not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((m.start(), len(KINDS), "opaque", m.end(), value))
    return [
        {
            "start": start,
            "rank": rank,
            "kind": kind,
            "end": end,
            "value": blake2b(value.encode(), digest_size=16).digest(),
            "live": looks_live(value),
        }
        for start, rank, kind, end, value in sorted(found)
    ]


def scan(docs: DataFrame, id_col: str, text_col: str, keep: dict[str, str]) -> DataFrame:
    """(doc_id, kept columns, found): the candidates of each whole text; none for NULL."""

    def setup():
        def compute(texts: pa.Array) -> list:
            maybe = pc.match_substring_regex(texts, MAYBE)
            found = iter([candidates(x) for x in strings(texts.filter(maybe))])
            return [pa.array([next(found) if m else [] for m in maybe.to_pylist()], FOUND)]

        return compute

    columns = "found array<struct<start: int, rank: int, kind: string, end: int, value: binary, live: boolean>>"
    return map_texts(docs, setup, columns, id_col, text_col, keep)


def ownership(found: DataFrame) -> DataFrame:
    """(value, n_repos, n_owners) of each candidate value in (value, repo, owner) rows.

    Repeats are dropped before the shuffle, so a value copied into a third of
    the corpus costs one row per task and repository. A missing owner counts as
    one owner, a missing repository as one repository.
    """
    owned = found.select("value", F.struct("repo").alias("repo"), F.struct("owner").alias("owner")).distinct()
    by_owner = owned.groupBy("value", "owner").agg(F.countDistinct("repo").alias("repos"))
    return by_owner.groupBy("value").agg(F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"))


def copied_values(each: DataFrame, docs: DataFrame, max_owners: int) -> DataFrame:
    """(value) of the candidates that more than ``max_owners`` have in texts that aren't copies of each other.

    ``each`` has a row per candidate, ``docs`` the (doc_id, text) of all documents.
    Texts of a few words can't be told to be copies, so each counts by itself.
    """
    shared = saved(ownership(each).where(F.col("n_owners") > max_owners).select("value"))
    held = saved(each.join(sized(shared), "value").select("value", "row", "doc_id", "owner").distinct())
    texts = docs.join(sized(held.select("doc_id").distinct()), "doc_id", "left_semi")
    # Up to five words are a single shingle.
    groups = similar_documents(texts).where("n_shingles > 1").select("doc_id", "component_id")
    text = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("row")).alias("row"))
    first = F.min(F.struct("doc_id", "row", "owner")).getField("owner")
    owners = held.join(groups, "doc_id", "left").groupBy("value", text.alias("text")).agg(F.struct(first.alias("owner")).alias("owner"))
    counted = owners.groupBy("value").agg(F.countDistinct("owner").alias("n_owners"))
    return counted.where(F.col("n_owners") > max_owners).select("value")


def joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)))")


def find_credentials(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "repo",
    owner_col: str = "owner",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """One row per document: ``found`` spans by start, and how many of them look live or are copied.

    Labelled candidates always stay in ``found``; unlabelled ones stay while at
    most ``max_owners`` owners have the value in texts of their own.
    """
    scanned = scan(docs, id_col, text_col, {"repo": repo_col, "owner": owner_col})
    scanned = saved(scanned.withColumn("row", F.monotonically_increasing_id()))
    each = scanned.select("row", "doc_id", "repo", "owner", F.explode("found").alias("x"))
    each = each.select("row", "doc_id", "repo", "owner", "x.*")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    copied = saved(copied_values(each, texts, max_owners)).withColumn("copied", F.lit(True))
    judged = each.join(sized(copied), "value", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    by_row = (
        judged.where((F.col("rank") < len(KINDS)) | ~F.col("copied"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"),
            F.count(F.when(F.col("live") & ~F.col("copied"), 1)).alias("n_live"),
            F.count(F.when(F.col("copied"), 1)).alias("n_copied"),
        )
    )
    none = F.expr("cast(array() as array<struct<start: int, rank: int, kind: string, end: int>>)")
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id",
        F.coalesce("spans", none).alias("found"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential spans of every document. A source is an owner; each of its languages is a repository."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.col("source").alias("owner"), F.struct("source", "lang").alias("repo"))
    found = find_credentials(docs)
    base = f"filter(found, x -> x.rank < {len(KINDS)})"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("found").alias("spans"),
        "n_live",
        "n_copied",
    )
