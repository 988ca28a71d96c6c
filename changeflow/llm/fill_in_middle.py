"""Fill-in-the-middle training texts: the middle of a document moves behind its end.

Texts are cut between words or single other characters, never inside a word.
The places where a cut may fall form a compressed set, as in Roaring bitmaps:
each stretch of 65,536 places is kept as an array, a bitmap or runs, whichever
is smallest, and running totals lead to the stretch that holds the n-th place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import chunks, small_batches, text_bytes
from changeflow.sources.tables import read_table

#: Marks before the prefix, the suffix and the middle. A text that holds one of them is left as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Documents in a hundred that are cut, and those of them in a hundred that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

#: Places in one container.
SPAN = 1 << 16

LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class PlaceSet:
    """The places at which ``bits`` is true, numbered from 0 in rising order."""

    def __init__(self, bits: np.ndarray) -> None:
        self.containers, counts = [], [0]
        for start in range(0, len(bits), SPAN):
            part = bits[start : start + SPAN]
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
            count = int(np.count_nonzero(part))
            # Bytes: four for a run, two for a single place, one for eight bits.
            if 2 * len(edges) <= min(2 * count, SPAN // 8):
                lengths = edges[1::2] - edges[::2]
                self.containers.append(("runs", edges[::2], np.cumsum(lengths) - lengths))
            elif 2 * count <= SPAN // 8:
                self.containers.append(("array", np.flatnonzero(part).astype(np.uint16)))
            else:
                self.containers.append(("bitmap", np.packbits(part)))
            counts.append(count)
        #: Places in all containers before each one.
        self.before = np.cumsum(counts)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The places with the given numbers."""
        which = np.searchsorted(self.before, numbers, side="right") - 1
        found = np.empty(len(numbers), np.int64)
        for c in np.unique(which).tolist():
            asked = which == c
            kind, *data = self.containers[c]
            local = numbers[asked] - self.before[c]
            if kind == "runs":
                first, before = data
                run = np.searchsorted(before, local, side="right") - 1
                inside = first[run] + local - before[run]
            else:
                inside = (data[0] if kind == "array" else np.flatnonzero(np.unpackbits(data[0])))[local]
            found[asked] = c * SPAN + inside.astype(np.int64)
        return found


def unit_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a unit ends at each byte: a word of letters A-Z and a-z, or one other character."""
    letters = LETTERS[data]
    ends = np.ones(len(data), bool)
    ends[:-1] = ~(letters[:-1] & letters[1:]) & ((data[1:] & 0xC0) != 0x80)
    ends[starts[1:][np.diff(starts) > 0] - 1] = True
    return ends


def cut_texts(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of units of each text, and prefix, middle and suffix of all texts in one array.

    ``one`` and ``other`` are any numbers from 0; modulo the possible places they tell where to cut.
    """
    data, starts = text_bytes(texts)
    ends = unit_ends(data, starts)
    counts = np.array([np.count_nonzero(ends[a:b]) for a, b in zip(starts, starts[1:])], np.int64)
    places, before = PlaceSet(ends), np.cumsum(counts) - counts
    offsets = np.empty((len(texts), 3), np.int64)
    offsets[:, 0] = starts[:-1]
    cuts = np.sort(np.stack([one % (counts + 1), other % (counts + 1)]), axis=0)
    for column, units in enumerate(cuts, 1):
        inside = units > 0
        offsets[:, column] = starts[:-1]
        offsets[inside, column] = places.select((before + units - 1)[inside]) + 1
    flat = np.append(offsets.ravel(), starts[-1]).astype(np.int32)
    return counts, pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(flat), pa.py_buffer(data))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of each whole text.

    ``n`` is the number of units. ``form`` is "psm" (prefix, suffix, middle),
    "spm" (suffix first) or "plain" (the text itself, both lengths NULL). Form
    and cuts follow from ``seed`` and the id alone. Empty and NULL texts are
    plain and empty; a NULL id counts as empty text.
    """
    small_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    source = docs.select(F.col(id_col).alias("doc_id"), *draws, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 5):
            texts, draw = piece.column(5), [piece.column(i).to_numpy() for i in range(1, 5)]
            counts, parts = cut_texts(texts, draw[0], draw[1])
            prefix, middle, suffix = (parts.take(pa.array(np.arange(i, len(parts), 3))) for i in range(3))
            plain = pc.or_(pc.equal(texts, ""), pa.array(draw[2] % 100 >= CUT_PERCENT))
            for mark in (PREFIX, SUFFIX, MIDDLE):
                plain = pc.or_(plain, pc.match_substring(texts, mark))
            first = pa.array(draw[3] % 100 < SUFFIX_FIRST_PERCENT)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            lengths = [pc.if_else(plain, None, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
            form = pc.if_else(plain, "plain", pc.if_else(first, "spm", "psm"))
            output = pc.if_else(plain, texts, pc.if_else(first, spm, psm))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts), form, *lengths, output], names=names)

    id_type = source.schema["doc_id"].dataType.simpleString()
    columns = "n long, form string, prefix_chars long, middle_chars long, output string"
    return source.mapInArrow(run, f"doc_id {id_type}, {columns}")


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text, from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths and digests of every document's training text, and of the text rebuilt from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
