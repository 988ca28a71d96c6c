"""Removal of long strings that occurred before, anywhere in the corpus.

Every string of LENGTH bytes is led to all its equals by the least hash of the
short grams inside it; neighbouring strings mostly share that gram and travel
as one segment. Only grams found twice are followed up. Segments that meet at a
gram are sorted by a suffix array, neighbours with LENGTH common bytes are equal
strings, and of equal strings all but the first are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shingles import scrambled
from changeflow.llm.suffix_order import common_prefixes, suffix_array
from changeflow.llm.texts import chunks, saved, sized, strings, text_bytes
from changeflow.sources.tables import read_table

#: Bytes of a string that must not occur again.
LENGTH = 100

#: Bytes of a gram, a power of two.
GRAM = 32

#: Low bits of a gram's hash that are dropped before it travels. Grams that then look alike are
#: told apart when their strings are compared.
DROPPED = np.uint64(0xFFFF)

#: Low bits of a hash that hold a place while the least hash is looked for.
PLACE = np.uint64(127)

#: A gram found more often is split by a second gram of its strings.
COMMON = 10_000

#: Bytes of segments sorted at once.
BLOCK_BYTES = 1 << 18

#: Ranges that a task returns at once.
RANGES = 50_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    return scrambled(hashes)


def leading(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least gram hash inside the string of LENGTH bytes from each place on, and whether it is there twice."""
    found = []
    place = np.arange(len(hashes), dtype=np.uint64) & PLACE
    for mark in (place, PLACE - place):
        least, span, width = (hashes & ~PLACE) | mark, LENGTH - GRAM + 1, 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        found.append(np.minimum(least[: len(least) - (span - width)], least[span - width :]))
    # The low bits tell the places apart, within a string at least.
    return found[0] & ~PLACE, (found[0] & PLACE) + (found[1] & PLACE) != PLACE


def segments(data: np.ndarray, starts: np.ndarray, turn: int = 0) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same leading gram: its hash, the text, the first and last place in ``data``, ``inner``.

    ``starts`` has where each text begins, and the end of the last. Each
    ``turn`` has an order of grams, and so leading ones, of its own. ``inner``
    tells that the gram may be in the run twice, and so a string may be too.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),)
    hashes = gram_hashes(data)
    keys, twice = leading(scrambled(hashes + np.uint64(turn)) if turn else hashes)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(keys)]
    whole = np.arange(len(keys)) + LENGTH <= starts[text + 1]
    edge = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(whole & edge)
    last = np.flatnonzero(whole & np.append((edge | ~whole)[1:], True))
    before = np.concatenate([[0], np.cumsum(twice)])
    inner = (before[last + 1] > before[first]) | (last - first > LENGTH - GRAM)
    return (keys[first] & ~DROPPED).view(np.int64), text[first], first, last, inner


def leading_grams(docs: DataFrame) -> DataFrame:
    """(gram, doc_id, first, strings, inner): the segments of each text, with their place and number of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 1):
            data, starts = text_bytes(piece.column(1))
            keys, text, first, last, inner = segments(data, starts)
            places = [pa.array(x.astype(np.int32)) for x in (first - starts[text], last - first + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), piece.column(0).take(pa.array(text)), *places, pa.array(inner)],
                names=["gram", "doc_id", "first", "strings", "inner"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"gram long, doc_id {id_type}, first int, strings int, inner boolean")


def joined_blocks(rows: list[tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The segments of (gram, doc, first, inner, segment) rows, some at a time: their first row, all bytes, and where each starts."""
    start = 0
    while start < len(rows):
        stop, size = start, 0
        while stop < len(rows) and size < BLOCK_BYTES:
            size += len(rows[stop][4])
            stop += 1
        data = np.frombuffer(b"".join(row[4] for row in rows[start:stop]), np.uint8)
        yield start, data, np.concatenate([[0], np.cumsum([len(row[4]) for row in rows[start:stop]])])
        start = stop


def cut_again(rows: list[tuple]) -> Iterator[tuple]:
    """``rows`` cut further by a second gram of their strings; equal strings agree on it."""
    for start, data, starts in joined_blocks(rows):
        keys, which, first, last, inner = segments(data, starts, turn=1)
        first, last = first - starts[which], last - starts[which] + LENGTH
        for key, i, a, b, twice in zip(*(x.tolist() for x in (keys, which + start, first, last, inner))):
            gram, doc, at, _, segment = rows[i]
            yield gram ^ key, doc, at + a, twice, segment[a:b]


def single_strings(rows: list[tuple]) -> Iterator[tuple]:
    """The strings of ``rows`` whose hash is found twice, as rows of their own in the order of the hashes."""
    hashes, owners, places = [], [], []
    for start, data, starts in joined_blocks(rows):
        short = gram_hashes(data)
        # Four grams, the last of them overlapping, cover a string.
        count, mixed = len(data) - LENGTH + 1, np.uint64(0)
        for at in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
            mixed = scrambled(mixed + short[at : at + count])
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:count]
        inside = np.arange(count) + LENGTH <= starts[owner + 1]
        hashes.append(mixed[inside].view(np.int64))
        owners.append((owner[inside] + start).astype(np.int32))
        places.append((np.arange(count) - starts[owner])[inside].astype(np.int32))
    keys, owner, place = (np.concatenate(x) for x in (hashes, owners, places))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    order = order[np.append(equal, False) | np.append(False, equal)]
    for at in range(0, len(order), RANGES):
        some = order[at : at + RANGES]
        for key, i, first in zip(keys[some].tolist(), owner[some].tolist(), place[some].tolist()):
            _, doc, begin, _, segment = rows[i]
            yield key, doc, begin + first, False, segment[first : first + LENGTH]


def cut_segments(texts: DataFrame) -> DataFrame:
    """(gram, doc_id, first, inner, segment) for the ``grams`` and ``spots`` of each text's segments.

    Segments of a common gram are cut further, so that they meet in several tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 1):
            rows, common = [], []
            every, counts = fast_rows([piece.column(i).flatten() for i in (2, 3)]), piece.column(2).value_lengths().to_pylist()
            for i, (text, n) in enumerate(zip(strings(piece.column(1)), counts)):
                data = text.encode()
                for gram, spot in islice(every, n):
                    first, count = spot >> 32, (spot >> 2) & 0x3FFFFFFF
                    row = gram, i, first, bool(spot & 1), data[first : first + count - 1 + LENGTH]
                    (common if spot & 2 else rows).append(row)
            rows += cut_again(common)
            grams, owners, firsts, inner, parts = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.int64()), piece.column(0).take(pa.array(owners, pa.int64()))]
                + [pa.array(firsts, pa.int32()), pa.array(inner, pa.bool_()), pa.array(parts, pa.binary())],
                names=["gram", "doc_id", "first", "inner", "segment"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"gram long, doc_id {id_type}, first int, inner boolean, segment binary")


def fast_rows(columns: list[pa.Array]) -> Iterator[tuple]:
    """Rows as Python values; much faster than ``to_pylist``."""
    return zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in columns))


def repeated_strings(grams: np.ndarray, parts: list[bytes]) -> list[np.ndarray]:
    """For each segment, which of its strings occur in an earlier one with the same gram, or before in itself.

    Segments stand in the order in which they count as earlier.
    """
    joined = b"".join(parts)
    lengths = np.array([len(p) for p in parts])
    # One mark behind each segment: byte values move up by 1 to make room for it.
    symbols = np.insert(np.frombuffer(joined, np.uint8).astype(np.int16) + 1, np.cumsum(lengths), 0)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    order = suffix_array(symbols, LENGTH)
    equal = common_prefixes(symbols, order, LENGTH) == LENGTH
    group = np.concatenate([[0], np.cumsum(~equal)])
    # Within a group of equal strings and one gram, all but the first place are repeats.
    gram = grams[np.searchsorted(starts, order, side="right") - 1]
    by_place = np.lexsort((order, gram, group))
    g, k = group[by_place], gram[by_place]
    again = np.append(False, (g[1:] == g[:-1]) & (k[1:] == k[:-1]))
    repeated = np.zeros(len(symbols), bool)
    repeated[order[by_place[again]]] = True
    return [repeated[a : a + n - LENGTH + 1] for a, n in zip(starts, lengths)]


def repeats_in(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(doc, start, stop) of bytes to remove, from (gram, doc, first, inner, segment) rows sorted by the first three.

    A segment that equals an earlier one is removed whole and not kept; only
    different ones are held, a block of grams at a time.
    """
    block, seen, size = [], set(), 0
    for row in rows:
        gram, doc, first, _, segment = row
        if size >= BLOCK_BYTES and gram != block[-1][0]:
            yield from repeats_of_block(block, size)
            block, seen, size = [], set(), 0
        if (gram, segment) in seen:
            yield doc, first, first + len(segment)
        else:
            seen.add((gram, segment))
            block.append(row)
            size += len(segment)
    if block:
        yield from repeats_of_block(block, size)


def repeats_of_block(block: list[tuple], size: int) -> Iterator[tuple]:
    """Repeats among different segments. Where one gram has too many to be sorted at once, string by string."""
    counts = Counter(row[0] for row in block)
    block = [row for row in block if row[3] or counts[row[0]] > 1]
    if size > 8 * BLOCK_BYTES and any(len(row[4]) > LENGTH for row in block):
        yield from repeats_in(single_strings(block))
    elif block:
        grams = np.array([row[0] for row in block], np.int64)
        for (_, doc, first, _, _), again in zip(block, repeated_strings(grams, [row[4] for row in block])):
            edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).tolist()
            for a, b in zip(edges[::2], edges[1::2]):
                yield doc, first + a, first + b - 1 + LENGTH


def repeated_ranges(met: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of bytes to remove, from segments sorted by gram, document and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = repeats_in(row for batch in batches for row in fast_rows(batch.columns))
        while some := list(islice(found, RANGES)):
            doc, start, stop = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["doc_id", "start", "stop"]
            )

    id_type = met.schema["doc_id"].dataType
    kind = pa.int64() if id_type.simpleString() == "bigint" else None
    return met.mapInArrow(run, f"doc_id {id_type.simpleString()}, start int, stop int")


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte ranges of each (doc_id, text) that occurred before, overlaps included."""
    sent = leading_grams(docs)
    counts = sent.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # Place, number of strings and both flags in one number: these lists are written as they are.
    flags = F.when(F.col("n") > COMMON, 2).otherwise(0) + F.col("inner").cast("int")
    spot = F.col("first").cast("long") * (1 << 32) + F.col("strings") * F.lit(4).cast("long") + flags
    again = sent.join(counts, "gram").where((F.col("n") > 1) | F.col("inner"))
    again = again.groupBy("doc_id").agg(F.collect_list(F.struct("gram", spot.alias("spot"))).alias("places"))
    again = saved(again.select("doc_id", F.col("places.gram").alias("grams"), F.col("places.spot").alias("spots")))
    texts = docs.join(sized(again.select("doc_id")), "doc_id", "left_semi").join(again, "doc_id")
    met = cut_segments(texts.select("doc_id", "text", "grams", "spots")).repartition("gram")
    return repeated_ranges(met.sortWithinPartitions("gram", "doc_id", "first"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, kept, n_spans): the size of each text, the bytes left of it, and the number of runs removed.

    Of equal strings the one in the document with the smallest id stays, and in
    a document the first. Ids must be unique. NULL texts count as empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Whole copies are settled by their digest.
    long = saved(docs.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("content")))
    first = long.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    copies = sized(saved(long.join(first, "content").where("doc_id > first_id").select("doc_id")))
    rest = docs.join(copies, "doc_id", "left_anti")
    cuts = F.collect_list(F.struct("start", "stop")).alias("cuts")
    found = saved(find_repeats(rest).groupBy("doc_id").agg(cuts))
    touched = sized(found.select("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 2):
            done = [cut(t.encode(), c) for t, c in zip(piece.column(2).to_pylist(), piece.column(3).to_pylist())]
            kept, spans = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:2], pa.array(kept, pa.binary()), pa.array(spans, pa.int64())],
                names=["doc_id", "n_bytes", "kept", "n_spans"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, kept binary, n_spans long"
    size = F.octet_length("text").cast("long").alias("n_bytes")
    changed = rest.join(touched, "doc_id", "left_semi").join(found, "doc_id").select("doc_id", size, "text", "cuts")
    unchanged = rest.join(touched, "doc_id", "left_anti").select("doc_id", size, F.col("text").cast("binary"), F.lit(0))
    removed = docs.join(copies, "doc_id", "left_semi").select("doc_id", size, F.lit(b""), F.lit(1))
    return changed.mapInArrow(run, schema).union(unchanged).union(removed)


def cut(data: bytes, cuts: list[dict]) -> tuple[bytes, int]:
    """What is left of ``data``, and the number of separate runs that the cuts take out."""
    parts, at, runs = [], 0, 0
    for start, stop in sorted((c["start"], c["stop"]) for c in cuts):
        if start > at or not runs:
            parts.append(data[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join(parts) + data[at:], runs


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings make up of every document, and a digest of what is left."""
    done = remove_repeats(read_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
