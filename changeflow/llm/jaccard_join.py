"""Groups of documents whose word shingles overlap by a given share, found exactly.

Two sets with a similarity of at least SIMILARITY share most of any few shingles
taken by one fixed order from both. Each document therefore sends only its first
shingles in the order of their hashes; a document in which too few of them occur
elsewhere has no partner and is done. The others meet in groups around shingles
they share, and each group is searched as a T-occurrence problem (DivideSkip):
the inverted lists of a document's rare shingles are merged on a heap, its long
lists are only probed for the documents that the short ones bring up, and those
that reach the required overlap are linked.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.llm.shingles import shingle_sets
from changeflow.llm.texts import chunks, map_texts, saved, sized
from changeflow.operators.components import link_components
from changeflow.sources.tables import read_table

#: Least size of the intersection for each 100 of the union.
PERCENT = 80

#: Shingles of all documents that are searched in one task. A larger group is cut into blocks.
BLOCK_SHINGLES = 1_000_000


def missing(size: np.ndarray) -> np.ndarray:
    """Shingles of a set of ``size`` that a partner may lack."""
    return size - (size * PERCENT + 99) // 100


def summaries(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, content): equal sets, and only they, have equal content digests."""

    def setup():
        def compute(texts: pa.Array) -> list:
            keys, starts = shingle_sets(texts)
            digests = [xxhash.xxh3_128_digest(keys[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
            return [np.diff(starts), pa.array(digests, pa.binary())]

        return compute

    return map_texts(docs, setup, "n_shingles long, content binary", id_col, text_col)


def first_shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(shingle, doc_id, seen, lacks) rows that tell which documents can have a partner.

    A document sends its first shingles: as many as a partner may lack, and as
    many again and one. With a partner, a known number of them occur elsewhere;
    ``lacks`` is that number less those found within the same chunk. A shingle
    that several documents of a chunk have goes out once, without a document,
    so a passage in every document costs one row a chunk. Each document with
    shingles has a row at least.
    """
    names = ["shingle", "doc_id", "seen", "lacks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 1):
            keys, starts = shingle_sets(piece.column(1))
            size = np.diff(starts)
            owner = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(keys)) - starts[owner]
            sent = place < (2 * missing(size) + 1)[owner]
            keys, owner, place = keys[sent].view(np.int64), owner[sent], place[sent]
            distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            here = counts[which] > 1
            # The smallest possible partner sends fewest, and so shares fewest of those sent.
            lacks = missing((size * PERCENT + 99) // 100) + 1 - np.bincount(owner[here], minlength=len(size))
            own, shared = ~here | (place == 0), distinct[counts > 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys[own], shared])),
                    pa.concat_arrays([piece.column(0).take(pa.array(owner[own])), pa.nulls(len(shared), piece.column(0).type)]),
                    pa.array(np.concatenate([~here[own], np.full(len(shared), 2)]).astype(np.int32)),
                    pa.array(np.concatenate([lacks[owner[own]], np.zeros(len(shared))]).astype(np.int32)),
                ],
                names=names,
            )

    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"shingle long, doc_id {id_type}, seen int, lacks int")


def possible_partners(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id) of all documents of which enough first shingles occur elsewhere."""
    sent = first_shingles(docs, id_col, text_col)
    everywhere = F.sum("seen").over(Window.partitionBy("shingle"))
    elsewhere = sent.withColumn("other", ((F.col("seen") == 1) & (everywhere > 1)).cast("int"))
    found = elsewhere.where("doc_id IS NOT NULL").groupBy("doc_id", "lacks").agg(F.sum("other").alias("found"))
    return found.where("found >= lacks").select("doc_id").distinct()


def similar(overlap: Column, one: Column, other: Column) -> Column:
    return 100 * overlap >= PERCENT * (one + other - overlap)


def search(lists: dict[int, list[int]], sizes: list[int], wanted: list[int], size: int, skip) -> Iterator[int]:
    """Documents that reach the required overlap with a set of ``size`` shingles (DivideSkip).

    ``lists`` has the documents of each shingle in rising order, ``wanted`` the
    set's shingles that have a list. Documents for which ``skip`` holds are not compared.
    """
    least = -(-size * PERCENT // 100)
    if len(wanted) < least:
        return
    found = sorted((lists[s] for s in wanted), key=len)
    # Of the required shingles at most this many can lie in long lists; the rest must be in short ones.
    long = min(least - 1, int(least / (0.01 * len(found[-1]).bit_length() + 1)))
    short, probed = found[: len(found) - long], found[len(found) - long :]
    for doc, hits in groupby(heapq.merge(*short)):
        overlap = sum(1 for _ in hits)
        if overlap >= least - long and not skip(doc):
            for docs in probed:
                at = bisect_left(docs, doc)
                overlap += at < len(docs) and docs[at] == doc
            if 100 * overlap >= PERCENT * (size + sizes[doc] - overlap):
                yield doc


def link_group(group: pa.Table) -> pa.Table:
    """Links (u, v) that connect all similar documents of one group.

    Where all documents search, one already connected to the group's first need
    not: what it could be linked to is either connected too or searches itself.
    """
    group = group.sort_by([("first", "descending"), ("doc_id", "ascending")]).combine_chunks()
    ids = group.column("doc_id").to_pylist()
    indexed, searching = group.column("indexed").to_pylist(), group.column("searching").to_pylist()
    mutual = all(indexed) and all(searching)
    sets = pa.concat_arrays(group.column("shingles").chunks)
    size = sets.value_lengths().to_numpy().astype(np.int64)
    # Only shingles found in several documents matter; lists are made for no others.
    _, codes, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, several = np.repeat(np.arange(len(ids)), size), counts[codes] > 1
    ends = np.searchsorted(owner[several], np.arange(len(ids) + 1)).tolist()
    codes, lists = codes[several].tolist(), defaultdict(list)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        if indexed[i]:
            for s in codes[a:b]:
                lists[s].append(i)
    root, sizes = list(range(len(ids))), size.tolist()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        if searching[i] and not (mutual and i and top(i) == top(0)):
            wanted = [s for s in codes[a:b] if s in lists]
            for j in search(lists, sizes, wanted, sizes[i], lambda j: top(j) == top(i)):
                root[max(top(i), top(j))] = min(top(i), top(j))
                links.append((ids[i], ids[j]))
    u, v = zip(*links) if links else ((), ())
    kind = group.schema.field("doc_id").type
    return pa.table({"u": pa.array(u, kind), "v": pa.array(v, kind)})


def shared_heads(sets: DataFrame) -> DataFrame:
    """(shingle, doc_id, copies): the shingles of which similar documents have one in common at least.

    A set's shingles are ordered by the number of documents that have them,
    rarest first; a partner has one of the first ones. Those that nobody else
    has take up places but find no one.
    """
    size = F.size("shingles")
    every = sets.select("doc_id", "copies", size.alias("size"), F.explode("shingles").alias("shingle"))
    every = every.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("n > 1")
    shared = F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    heads = every.groupBy("doc_id", "copies", "size").agg(shared)
    # What a partner may lack and one more, less those found nowhere else.
    places = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1 - (F.col("size") - F.size("shared"))
    heads = heads.withColumn("places", places.cast("int")).where("places > 0")
    return heads.select("doc_id", "copies", F.explode(F.slice("shared", 1, F.col("places"))).alias("x")).select(
        "doc_id", "copies", "x.shingle"
    )


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (u, v) that connect all similar sets of (doc_id, copies, shingles) rows.

    Documents meet around the best known one (most copies, then smallest id)
    that shares one of their rarest shingles. Groups beyond BLOCK_SHINGLES are
    cut into blocks: members similar to the group's first are linked to it at
    once, and only the others are searched for in every block.
    """
    size = F.size("shingles")
    heads = shared_heads(sets).withColumn("rank", F.struct((-F.col("copies")).alias("copies"), "doc_id"))
    leaders = heads.groupBy("shingle").agg(F.min("rank").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = heads.join(leaders, "shingle").select("doc_id", F.col("leader.doc_id").alias("leader")).distinct()
    members = saved(members.join(sets.select("doc_id", size.alias("size")), "doc_id"))
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")
    groups = members.groupBy("leader").agg(blocks, F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = members.join(groups.select("leader", "blocks"), "leader").join(sets.select("doc_id", "shingles"), "doc_id")
    placed = placed.withColumn("first", F.col("doc_id") == F.col("leader"))

    small = placed.where("blocks = 1").select(
        "leader", F.lit(0).alias("row"), F.lit(0).alias("column"), "doc_id", "first", "shingles",
        F.lit(True).alias("indexed"), F.lit(True).alias("searching"),
    )
    heads = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("others"))
    overlap = F.size(F.array_intersect("shingles", "others"))
    large = placed.where("blocks > 1 AND NOT first").join(heads, "leader")
    large = saved(large.withColumn("linked", similar(overlap, F.size("shingles"), F.size("others"))).drop("others"))
    at, every = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    common = ["doc_id", "first", "shingles"]
    index = large.select("leader", at.alias("row"), every.alias("column"), *common, F.lit(True).alias("indexed"), F.lit(False).alias("searching"))
    query = large.where(~F.col("linked")).select(
        "leader", every.alias("row"), at.alias("column"), *common, F.lit(False).alias("indexed"), F.lit(True).alias("searching")
    )
    kind = sets.schema["doc_id"].dataType.simpleString()
    meetings = small.union(index).union(query).groupBy("leader", "row", "column")
    found = meetings.applyInArrow(link_group, f"u {kind}, v {kind}")
    return found.union(large.where("linked").select("doc_id", "leader"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id it is linked to, directly or not.

    Equal sets are searched for once. Documents without words are linked with
    nothing. Ids must be unique.
    """
    every = saved(summaries(docs, id_col, text_col))
    filled = every.where("n_shingles > 0")
    distinct = filled.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    chosen = distinct.join(possible_partners(docs, id_col, text_col), F.col("first_id") == F.col("doc_id"))
    chosen = saved(chosen.select("doc_id", "copies"))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(sized(chosen), "doc_id")

    def setup():
        def compute(texts: pa.Array) -> list:
            keys, starts = shingle_sets(texts)
            return [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(keys.view(np.int64)))]

        return compute

    sets = saved(map_texts(texts, setup, "shingles array<long>", keep={"copies": "copies"}))
    found = link_components(similar_links(sets)).select(F.col("vertex").alias("first_id"), "component")
    named = distinct.join(found, "first_id", "left").select("content", F.coalesce("component", "first_id").alias("component_id"))
    return (
        filled.join(named, "content")
        .select("doc_id", "n_shingles", "component_id")
        .union(every.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, named by its smallest number."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
