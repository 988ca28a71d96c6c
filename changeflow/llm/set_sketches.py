"""Near-duplicate documents by SetSketch registers: band them, estimate, then verify.

A sketch has REGISTERS numbers. Each is the smallest of exponential hash values
of all shingles of a text, truncated to the powers of BASE, so the registers of
a union are the greater ones of its parts, and two sets agree in a register
about as often as in a shingle. Documents that agree in a band of BAND registers
may be similar. Most are settled by comparing each with the first document of
its bands. The rest is searched group by group: registers of two documents give
the likelihood of every similarity; where it points to a similar pair, the full
shingle sets decide. A pair at the limit misses all bands once in 40 million.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shingles import shingle_sets
from changeflow.llm.texts import map_texts, saved, sized
from changeflow.operators.components import link_components
from changeflow.sources.tables import read_table

#: Words in a shingle, and the least size of the intersection for each 100 of the union.
WORDS, PERCENT = 3, 85

#: Registers of two bytes, and how many of them make a band.
REGISTERS, BAND = 96, 4
BANDS = REGISTERS // BAND

#: Ratio of neighbouring register values, rate of the exponential hash values, and the greatest register.
BASE, RATE, GREATEST = 1.001, 20.0, 65535

#: Similarity from which the estimate calls for a comparison: five standard errors below the limit.
WORTH = 0.65

#: Pairs of documents that one group may compare by registers before it is split by a further band.
GROUP_PAIRS = 20_000_000

#: Bands that documents must share at most to be compared: pairs at the limit share at least three, but for one in 100,000.
SHARED_BANDS = 3

#: Shingles of all documents that are searched in one task. A larger group is cut into blocks.
BLOCK_SHINGLES = 1_000_000

FACTORS = [np.uint64(xxhash.xxh3_64_intdigest(f"register {i}") | 1) for i in range(REGISTERS)]


def sketch(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each set of hashed shingles; ``starts`` as in ``shingle_sets``. Empty sets have zeros."""
    registers = np.zeros((len(starts) - 1, REGISTERS), "<u2")
    filled = np.diff(starts) > 0
    if filled.any():
        for i, factor in enumerate(FACTORS):
            share = (np.minimum.reduceat(keys * factor, starts[:-1][filled]).astype(float) + 0.5) / 2.0**64
            least = -np.log1p(-np.minimum(share, 1 - 2.0**-53)) / RATE
            registers[filled, i] = np.clip(np.floor(1 - np.log(least) / log(BASE)), 0, GREATEST)
    return registers


def worth_comparing(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity of a set with each of the others is WORTH or more.

    The log-likelihood of the numbers of greater, smaller and equal registers is
    concave in the similarity, so the sign of its slope at WORTH tells.
    """
    greater, smaller = (one > others).sum(1), (one < others).sum(1)
    equal = REGISTERS - greater - smaller
    u = size / (size + sizes)
    v, step = 1 - u, (BASE - 1) / BASE
    possible = np.minimum(u, v) > WORTH * np.maximum(u, v)
    x, y = np.where(possible, u - v * WORTH, 0.1), np.where(possible, v - u * WORTH, 0.1)
    # Chances that the one or the other register is greater, and their slopes.
    p, q = -np.log1p(-x * step) / log(BASE), -np.log1p(-y * step) / log(BASE)
    dp, dq = step / log(BASE) / (1 - x * step), step / log(BASE) / (1 - y * step)
    slope = -v * greater * dp / p - u * smaller * dq / q + equal * (v * dp + u * dq) / (1 - p - q)
    return possible & (slope >= 0)


def similar(overlap: Column, one: Column, other: Column) -> Column:
    return 100 * overlap >= PERCENT * (one + other - overlap)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, content, registers): equal sets, and only they, have equal content digests."""

    def setup():
        def compute(texts: pa.Array) -> list:
            keys, starts = shingle_sets(texts, WORDS)
            digests = [xxhash.xxh3_128_digest(keys[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
            rows = [row.tobytes() for row in sketch(keys, starts)]
            return [np.diff(starts), pa.array(digests, pa.binary()), pa.array(rows, pa.binary())]

        return compute

    return map_texts(docs, setup, "n_shingles long, content binary, registers binary", id_col, text_col)


def shingles_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids`` (doc_id)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(sized(ids), "doc_id")

    def setup():
        def compute(texts: pa.Array) -> list:
            keys, starts = shingle_sets(texts, WORDS)
            return [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(keys.view(np.int64)))]

        return compute

    return map_texts(texts, setup, "shingles array<long>")


def band_keys(rows: DataFrame) -> DataFrame:
    """(key, last, doc_id, ...) of ``rows``, once for each band behind ``last``; a key stands for all bands so far."""
    band = F.explode(F.sequence(F.col("last") + 1, F.lit(BANDS - 1))).alias("band")
    rows = rows.where(F.col("last") < BANDS - 1).select("*", band)
    value = F.substring("registers", F.col("band") * (2 * BAND) + 1, F.lit(2 * BAND))
    return rows.withColumn("key", F.xxhash64("key", "band", value)).withColumn("last", F.col("band")).drop("band", "registers")


def mixed(rows: DataFrame, key: str) -> DataFrame:
    """(key, n, strangers, main) of the groups whose members (key, component) are not all connected.

    ``main`` is the component with most members, ``strangers`` the number of members outside it.
    """
    parts = rows.groupBy(key, "component").agg(F.count(F.lit(1)).alias("part"))
    whole = parts.groupBy(key).agg(
        F.sum("part").alias("n"), F.max(F.struct("part", "component")).alias("most"), F.count(F.lit(1)).alias("parts")
    )
    return whole.where("parts > 1").select(key, "n", (F.col("n") - F.col("most.part")).alias("strangers"), F.col("most.component").alias("main"))


def open_groups(shared: DataFrame, found: DataFrame, registers: DataFrame) -> DataFrame:
    """(leader, doc_id, component): documents that share a band with others they are not connected to.

    Groups in which too many pairs are open are split: their members must share
    one band more, and once more if that is not enough.
    """
    names = found.select(F.col("vertex").alias("doc_id"), "component")
    rows = shared.drop("leader").join(names, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    done = None
    for bands in range(1, SHARED_BANDS + 1):
        rows = saved(rows.join(mixed(rows, "key").drop("main"), "key"))
        large = (F.col("n") * F.col("strangers") > GROUP_PAIRS) & F.lit(bands < SHARED_BANDS)
        small = rows.where(~large).select("key", "doc_id", "component")
        done = small if done is None else done.union(small)
        rows = rows.where(large).drop("n", "strangers")
        if rows.isEmpty():
            break
        rows = band_keys(rows.join(registers, "doc_id"))
    leaders = done.groupBy("key").agg(F.min("doc_id").alias("leader"))
    return done.join(leaders, "key").select("leader", "doc_id", "component").distinct()


def search_block(block: pa.Table) -> pa.Table:
    """Links (u, v) that connect all similar documents of a block: those that search with those that are searched."""
    ids = block.column("doc_id").to_pylist()
    names = {c: i for i, c in enumerate(dict.fromkeys(block.column("component").to_pylist()))}
    part = [names[c] for c in block.column("component").to_pylist()]
    searching = np.flatnonzero(block.column("searching").to_numpy())
    indexed = np.flatnonzero(block.column("indexed").to_numpy())
    registers = np.frombuffer(b"".join(block.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    sets = pa.concat_arrays(block.column("shingles").chunks)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts, (values, codes) = np.concatenate([[0], np.cumsum(sizes)]), np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked, root, links = np.zeros(len(values), bool), list(range(len(names))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    others, other_sizes = registers[indexed], sizes[indexed]
    for i in searching.tolist():
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in indexed[worth_comparing(registers[i], int(sizes[i]), others, other_sizes)].tolist():
            if (a := top(part[i])) != (b := top(part[j])):
                overlap = int(np.count_nonzero(marked[codes[starts[j] : starts[j + 1]]]))
                if 100 * overlap >= PERCENT * (int(sizes[i]) + int(sizes[j]) - overlap):
                    root[a] = b
                    links.append((ids[i], ids[j]))
        marked[own] = False
    u, v = zip(*links) if links else ((), ())
    kind = block.schema.field("doc_id").type
    return pa.table({"u": pa.array(u, kind), "v": pa.array(v, kind)})


def search(groups: DataFrame, sets: DataFrame, registers: DataFrame) -> DataFrame:
    """Links (u, v) between similar documents of the same group that are not connected yet.

    Members outside a group's largest component search; all members are
    searched. Both sides are cut into blocks, and every pair of blocks is a task.
    """
    members = saved(groups.join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id"))
    members = members.join(mixed(members, "leader").select("leader", "main"), "leader")
    members = members.withColumn("searching", F.col("component") != F.col("main"))
    blocks = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("searching"), F.col("size"))) / BLOCK_SHINGLES).cast("int").alias("rows"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("columns"),
    )
    placed = members.join(blocks, "leader").join(sets, "doc_id").join(registers, "doc_id")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    common = ["doc_id", "component", "registers", "shingles"]
    single = (F.col("rows") == 1) & (F.col("columns") == 1)
    whole = placed.where(single).select("leader", F.lit(0).alias("row"), F.lit(0).alias("column"), *common, "searching", F.lit(True).alias("indexed"))
    asks = placed.where(~single & F.col("searching"))
    asks = asks.select("leader", own("rows").alias("row"), every("columns").alias("column"), *common, F.lit(True), F.lit(False))
    index = placed.where(~single)
    index = index.select("leader", every("rows").alias("row"), own("columns").alias("column"), *common, F.lit(False), F.lit(True))
    kind = sets.schema["doc_id"].dataType.simpleString()
    return whole.union(asks).union(index).groupBy("leader", "row", "column").applyInArrow(search_block, f"u {kind}, v {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id it is linked to, directly or not.

    Equal sets are sketched on their own but searched for once. NULL texts and
    texts without words are linked with nothing. Ids must be unique.
    """
    every = saved(sketches(docs, id_col, text_col))
    filled = every.where("n_shingles > 0")
    distinct = filled.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    registers = filled.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id").select("doc_id", "registers")

    banded = band_keys(registers.withColumn("key", F.lit(0).cast("long")).withColumn("last", F.lit(-1)))
    leaders = banded.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(banded.join(leaders.drop("n"), "key"))
    sets = saved(shingles_of(docs, shared.select("doc_id").distinct(), id_col, text_col))

    # First each document with the leader of most of its bands.
    votes = shared.where("doc_id <> leader").groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("n"))
    pairs = votes.groupBy("doc_id").agg(F.max(F.struct("n", "leader")).alias("best")).select("doc_id", F.col("best.leader").alias("leader"))
    pairs = pairs.join(sets, "doc_id")
    pairs = pairs.join(sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("others")), "leader")
    overlap = F.size(F.array_intersect("shingles", "others"))
    links = pairs.where(similar(overlap, F.size("shingles"), F.size("others"))).select(F.col("doc_id").alias("u"), F.col("leader").alias("v"))
    found = saved(link_components(links))

    more = search(open_groups(shared, found, registers), sets, registers)
    found = link_components(found.select(F.col("vertex").alias("u"), F.col("component").alias("v")).union(more))
    found = found.select(F.col("vertex").alias("first_id"), "component")
    named = distinct.join(found, "first_id", "left").select("content", F.coalesce("component", "first_id").alias("component_id"))
    return (
        filled.join(named, "content")
        .select("doc_id", "n_shingles", "component_id")
        .union(every.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep of its group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
