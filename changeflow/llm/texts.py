"""Shared steps for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.session import shared_dir

#: Text handled at once inside a task. One longer text forms a piece of its own.
CHUNK_BYTES = 2 << 20


#: Rows of a few numbers that every executor can hold besides its work.
BROADCAST_ROWS = 1_000_000


#: Bytes of rows that Spark hands to a Python worker at once, held on both sides: its own default, and what is set here.
BATCH_SETTING, DEFAULT_BATCH, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", str(4 << 20)


def small_batches(spark: SparkSession) -> None:
    """Let this session hand whole texts to Python workers in small batches, unless the caller has chosen a size."""
    if spark.conf.get(BATCH_SETTING) == DEFAULT_BATCH:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunks(batches: Iterable[pa.RecordBatch], column: int, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of the given column."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Workers wait for their next task beside other work; what they hold is lost to it.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    setup: Callable[[], Callable[[pa.Array], list]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: dict[str, str] | None = None,
) -> DataFrame:
    """One output row per document: ``doc_id`` and what a function computes from its text.

    ``setup()`` runs once in each task and returns the function, which takes an
    array of texts (NULL texts become empty) and returns one array per entry of
    ``columns`` (a schema string). ``keep`` names further columns to pass on,
    as {new name: column}. Other columns are not read, so their names cannot clash.
    """
    small_batches(docs.sparkSession)
    kept = [F.col(id_col).alias("doc_id"), *(F.col(old).alias(new) for new, old in (keep or {}).items())]
    source = docs.select(*kept, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(columns).fields])
    text, names = len(kept), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for piece in chunks(batches, text):
            found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece.column(text))]
            yield pa.RecordBatch.from_arrays([*piece.columns[:text], *found], names=names)

    return source.mapInArrow(run, schema)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the position at which each text's words start.

    Words are runs of characters other than space and the controls 0x09-0x0D.
    The second value has one entry more than there are texts.
    """
    split = pc.ascii_split_whitespace(texts)
    flat, offsets = split.flatten(), split.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return flat.filter(filled), kept[offsets - offsets[0]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins, and the end of the last."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the space before them, and the position at which each text's words start.

    Joined again, the words of a text give the text. Tokenizers merge nothing
    across these cuts. A text in which white space (or the mark that stands for
    it in vocabularies) comes before a space is not cut.
    """
    whole = pc.match_substring_regex(texts, "[\\pZ\\x{2581}\\x{85}\\x09-\\x0D\\x1C-\\x1F] ")
    cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    parts = cut.flatten()
    starts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    first = np.zeros(len(parts), bool)
    first[starts[:-1]] = True
    parts = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), parts, "")
    if pc.any(whole).as_py():
        # An uncut text takes the place of the single empty part left for it.
        uncut = np.zeros(len(parts), bool)
        uncut[starts[:-1][whole.to_numpy(zero_copy_only=False)]] = True
        parts = pc.replace_with_mask(parts, pa.array(uncut), texts.filter(whole))
    return parts, starts


def strings(values: pa.Array) -> list[str]:
    """Python strings; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def codes(values: pa.Array) -> np.ndarray:
    """Equal values get equal numbers, from 0."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each slice ``values[starts[i]:starts[i + 1]]``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def sized(rows: DataFrame) -> DataFrame:
    """Narrow ``rows`` marked for broadcast if they are few enough; else joins shuffle as usual."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder so that later steps reread them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
