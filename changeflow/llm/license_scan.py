"""Licence notices found in texts, with the share of the notice that is there and where.

Notices are cut into runs of SHINGLE words; winnowing keeps the least of every
few neighbouring runs as fingerprints in an inverted index. A document whose
words hit the index is aligned with that notice within a band around the hit,
which tolerates changed, added and missing words, but none in the licence's name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.license_texts import NOTICES
from changeflow.llm.texts import map_texts, words
from changeflow.sources.tables import read_table

SHINGLE = 4

#: One of this many neighbouring runs is kept: a shared passage of SHINGLE + WINDOW - 1 words always hits.
WINDOW = 4

#: Words by which an alignment may drift from the place of its hit, either way.
BAND = 12

#: Part of a notice's words that must be found, in order.
MIN_COVERAGE = 0.75

MARKS = "\"'`.,;:!?()[]{}<>*#/%&$|-_"

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The words of a notice that name the licence and its version.
NAMED = re.compile(r"\{([^}]*)\}")


@dataclass
class Index:
    """Notices as word numbers (0 is any other word) with the phrases that name them, and where each fingerprint stands in them."""

    vocabulary: pa.Array
    notices: list[tuple[str, list[int], list[list[int]]]]
    postings: dict[int, list[tuple[int, int]]]


def plain(found: pa.Array) -> pa.Array:
    """Words without case and surrounding marks."""
    return pc.utf8_trim(pc.ascii_lower(found), MARKS)


def run_keys(numbers: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of SHINGLE words; -1 where a word is unknown."""
    if len(numbers) < SHINGLE:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(numbers, SHINGLE)
    keys = runs[:, 0]
    for i in range(1, SHINGLE):
        keys = keys * (size + 1) + runs[:, i]
    return np.where((runs > 0).all(axis=1), keys, -1)


def winnow(keys: np.ndarray) -> set[int]:
    """Places of the fingerprints: the least scrambled key of each window."""
    scrambled = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
    last = max(1, len(keys) - WINDOW + 1)
    return {i + int(np.argmin(scrambled[i : i + WINDOW])) for i in range(last)} if len(keys) else set()


def build_index(notices: dict[str, list[str]]) -> Index:
    """The inverted index of all notices, about a thousand entries."""
    texts = [(name, text) for name, versions in notices.items() for text in versions]
    vocabulary = pc.unique(plain(pa.array([word for _, text in texts for word in WORD.findall(text)])))

    def numbers_of(text: str) -> np.ndarray:
        return pc.index_in(plain(pa.array(WORD.findall(text))), value_set=vocabulary).to_numpy() + 1

    numbered = [(name, numbers_of(text), [numbers_of(x).tolist() for x in NAMED.findall(text)]) for name, text in texts]
    postings = defaultdict(list)
    for i, (_, numbers, _) in enumerate(numbered):
        keys = run_keys(numbers.astype(np.int64), len(vocabulary))
        for at in sorted(winnow(keys)):
            postings[int(keys[at])].append((i, at))
    return Index(vocabulary, [(name, numbers.tolist(), named) for name, numbers, named in numbered], dict(postings))


def has_phrase(numbers: list[int], phrase: list[int]) -> bool:
    return any(numbers[i : i + len(phrase)] == phrase for i in range(len(numbers) - len(phrase) + 1))


def align(notice: list[int], text: list[int], shift: int, free: int = 0) -> tuple[int, int, int]:
    """Words of ``notice`` found in order in ``text``, and the first and last place of the best match.

    Word i of the notice is looked for within BAND words of place ``i + shift``,
    from place ``free`` on.
    A match adds 2; a changed, added or missing word takes 1.
    """
    # best[j]: (score, matched, first place, last place) of an alignment that ends at place j of the text.
    best: dict[int, tuple[int, int, int, int]] = {}
    top = (0, 0, 0, 0)
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(free, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            score, matched, first, last = best.get(j - 1, (0, 0, j, j))
            if text[j] == word:
                cell = (score + 2, matched + 1, first if matched else j, j)
            else:
                cell = (score - 1, matched, first, last)
            for other in (best.get(j), row.get(j - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > top[0]:  # of equal matches the first, as the next may be a notice of its own
                    top = cell
        best = row
    return top[1:]


def find_notices(text: str, numbers: np.ndarray, keys: np.ndarray, hits: np.ndarray, index: Index) -> list[dict]:
    """Aligned notices of one text; of those that overlap, the one with most words."""
    places = defaultdict(list)
    for at in hits.tolist():
        for notice, place in index.postings[int(keys[at])]:
            places[notice].append((at, at - place))
    numbers, found = numbers.tolist(), []
    for notice, at_shifts in places.items():
        name, wanted, named = index.notices[notice]
        last, free = -1, 0
        for at, shift in at_shifts:
            if at > last:  # else the alignment before covers it
                matched, first, last = align(wanted, numbers, shift, free)
                if matched >= MIN_COVERAGE * len(wanted) and all(has_phrase(numbers[first : last + 1], x) for x in named):
                    free = last + 1
                    found.append((matched, matched / len(wanted), name, first, last))
    if not found:
        return []
    spans, kept = [m.span() for m in WORD.finditer(text)], []
    for _, coverage, name, first, last in sorted(found, reverse=True):
        start, end = spans[first][0], spans[last][1]
        if all(end <= x["start"] or x["end"] <= start for x in kept):
            kept.append({"license": name, "coverage": coverage, "start": start, "end": end})
    return sorted(kept, key=lambda x: x["start"])


FOUND = pa.list_(
    pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, licenses): the notices in each whole text, by place; none for NULL and empty texts."""
    index = build_index(notices)

    def setup():
        fingerprints = np.array(sorted(index.postings), np.int64)

        def compute(texts: pa.Array) -> list:
            flat, starts = words(texts)
            coded = flat.dictionary_encode()
            known = pc.fill_null(pc.index_in(plain(coded.dictionary), value_set=index.vocabulary), -1).to_numpy() + 1
            numbers = known.astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
            keys = run_keys(numbers, len(index.vocabulary))
            hits = np.flatnonzero(np.isin(keys, fingerprints))
            owner = np.searchsorted(starts, hits, side="right") - 1
            inside = hits + SHINGLE <= starts[owner + 1]
            hits, owner = hits[inside], owner[inside]
            found = [[]] * len(texts)
            for i in np.unique(owner).tolist():
                a, b = starts[i], starts[i + 1]
                found[i] = find_notices(texts[i].as_py(), numbers[a:b], keys[a:b], hits[owner == i] - a, index)
            return [pa.array(found, FOUND)]

        return compute

    columns = "licenses array<struct<license: string, coverage: double, start: int, end: int>>"
    return map_texts(docs, setup, columns, id_col, text_col)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document, with coverage and place."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
