"""Word shingles of whole texts as 64-bit numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changeflow.llm.texts import strings, words

#: Words in a shingle.
SIZE = 5

#: Odd multipliers, one for each place in a shingle.
FACTORS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(SIZE)], np.uint64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that their order says nothing."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, words_each: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, one text after the other, and where each text starts.

    Letters A-Z count as small. A shingle has ``words_each`` words, SIZE at most.
    A text of fewer words has one shingle of all of them, one without words has none.
    """
    flat, starts = words(pc.ascii_lower(texts))
    coded = flat.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in strings(coded.dictionary)], np.uint64)
    # Padding lets a shingle begin at each word of a short text; places beyond a text's end are dropped.
    numbers = np.append(hashes[coded.indices.to_numpy(zero_copy_only=False)], np.zeros(SIZE, np.uint64))
    counts = np.diff(starts)
    keys = np.zeros(len(flat), np.uint64)
    for i in range(words_each):
        keys += numbers[i : i + len(flat)] * FACTORS[i]
    for t in np.flatnonzero((counts > 0) & (counts < words_each)).tolist():
        own = numbers[starts[t] : starts[t + 1]]
        keys[starts[t]] = (own * FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    keys = scrambled(keys)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(flat)) - starts[text]
    inside = place < np.maximum(counts[text] - words_each + 1, 1)
    keys, text = keys[inside], text[inside]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[fresh], text[fresh]
    return keys, np.searchsorted(text, np.arange(len(counts) + 1))
