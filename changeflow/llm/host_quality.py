"""Quality rules judged per document and per host.

Each document is measured once and checked against a few rules. Rule failures
are then counted by host; a host's failure rate is shrunk towards the rate of
all hosts by a beta prior fitted to the hosts themselves, so that a host with
few documents is not condemned for one bad page. Documents of condemned hosts
are rejected together with those that fail by themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import codes, map_texts, saved, sums, words
from changeflow.sources.tables import read_table

#: Words in a window that counts as a repetition when found twice in a text. A power of two.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: A host is condemned when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5

SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(word_codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, the words inside windows of WINDOW words found twice or more in that text.

    A window's number is built exactly by pairing the numbers of its halves.
    """
    window, width = word_codes, 1
    while width < WINDOW:
        if len(window) <= width:
            return np.zeros(len(starts) - 1, np.int64)
        pairs = window[:-width] * (window.max() + 1) + window[width:]
        window, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = np.flatnonzero(text[: len(window)] == text[WINDOW - 1 :])
    if not len(inside):
        return np.zeros(len(starts) - 1, np.int64)
    keys = text[inside] * (window.max() + 1) + window[inside]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = inside[counts[which] > 1]
    edges = np.bincount(found, minlength=len(word_codes) + 1) - np.bincount(found + WINDOW, minlength=len(word_codes) + 1)
    return sums(np.cumsum(edges)[:-1] > 0, starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines, starts = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    line = codes(lines)
    again = np.ones(len(lines), bool)
    again[np.unique(text * (line.max(initial=0) + 1) + line, return_index=True)[1]] = False
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    return sums(again & filled, starts)


def symbols(texts: pa.Array) -> np.ndarray:
    """For each text, its characters out of SYMBOLS; all of them take one byte in UTF-8."""
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return sums(is_symbol[data], ends - ends[0])


def measure(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, str] | None = None
) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); all 0 for NULL and empty texts."""

    def setup():
        def compute(texts: pa.Array) -> list:
            flat, starts = words(texts)
            chars = sums(pc.utf8_length(flat).to_numpy(zero_copy_only=False), starts)
            repeats = repeated_words(codes(flat), starts)
            return [np.diff(starts), chars, symbols(texts), repeated_lines(texts), repeats]

        return compute

    return map_texts(docs, setup, MEASURES, id_col, text_col, keep)


def base_failed() -> Column:
    """Too short, or too much of it said twice."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_ok) for each host with a name.

    The prior has the hosts' mean rate, and as much weight as their spread
    beyond chance allows (method of moments). Equal hosts pull one another all
    the way to the mean; with a single host there is no prior.
    """
    hosts = (
        judged.where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.count(F.when(F.col(failed_col), 1)).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    # One row, whatever the number of hosts.
    moments = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    ).first()
    mean, weight = moments["mean"] or 0.0, 0.0
    if moments["hosts"] > 1 and 0 < mean < 1:
        binomial = mean * (1 - mean)
        excess = max(moments["spread"] - binomial * moments["noise"], binomial * 1e-6)
        weight = max(binomial / excess - 1, 0.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_ok", F.col("failure_rate") <= MAX_HOST_FAILURES)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its measures, ``base_failed``, its host's ``host_failure_rate``, and ``kept``.

    Documents without a host are judged by themselves. The host rates are a
    small table (one row per host), joined back by host.
    """
    measured = saved(measure(docs, id_col, text_col, {"host": host_col}).withColumn("base_failed", base_failed()))
    rates = host_verdicts(measured, "host", "base_failed").select("host", "failure_rate", "host_ok")
    return measured.join(rates, "host", "left").select(
        *(c for c in measured.columns if c != "host"),
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))).alias("kept"),
    )


def judged_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    return judge(read_table(spark, tables_dir, "documents"))
