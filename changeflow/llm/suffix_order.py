"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

#: UTF-8 leaves the largest byte values unused, so all values plus 1 and the mark 0 fit in a byte.
SYMBOLS = 256


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of ``symbols`` in the order of their first ``depth`` symbols, at least.

    ``symbols`` holds byte values plus 1, and 0 where a text ends; the last is 0.
    Only suffixes smaller than their successor, the suffix one place on, are
    sorted directly. All others follow from one scan over the buckets of first
    symbols, smallest first: within its bucket, a suffix larger than its
    successor stands in the order of the successors.
    """
    n = len(symbols)
    following = np.append(symbols[1:], -1)
    # A run of equal symbols is as its end: compare with the next different symbol.
    change = np.flatnonzero(symbols != following)
    ends = change[np.searchsorted(change, np.arange(n))]
    rising = symbols < following[ends]
    rising[symbols == 0] = True

    direct = np.flatnonzero(rising)
    direct = direct[np.argsort(_prefixes(symbols, direct, depth), kind="stable")]
    sizes = np.bincount(symbols, minlength=SYMBOLS)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    order = np.empty(n, np.int64)
    # Within a bucket, suffixes larger than their successor come first: c followed by less than c.
    direct_sizes = np.bincount(symbols[direct], minlength=SYMBOLS)
    at = 0
    for c in range(SYMBOLS):
        order[starts[c + 1] - direct_sizes[c] : starts[c + 1]] = direct[at : at + direct_sizes[c]]
        at += direct_sizes[c]

    filled = starts[:-1].copy()
    for c in range(SYMBOLS):
        begin = starts[c]
        # The bucket grows while it is scanned: runs of c bring up further suffixes of c.
        done = begin
        while True:
            stop = filled[c] if done < filled[c] else done
            block = order[done:stop]
            done = stop
            if not len(block):
                break
            _induce(block, symbols, rising, order, filled)
        _induce(order[starts[c + 1] - direct_sizes[c] : starts[c + 1]], symbols, rising, order, filled)
    return order


def _induce(block: np.ndarray, symbols: np.ndarray, rising: np.ndarray, order: np.ndarray, filled: np.ndarray) -> None:
    """Place what precedes the suffixes of ``block``, in their order, at the front of its buckets."""
    before = block[block > 0] - 1
    before = before[~rising[before]]
    if not len(before):
        return
    first = symbols[before]
    by_bucket = np.argsort(first, kind="stable")
    before, first = before[by_bucket], first[by_bucket]
    heads = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    place = np.arange(len(first)) - np.repeat(heads, np.diff(np.append(heads, len(first))))
    order[filled[first] + place] = before
    np.add.at(filled, first, 1)


def _prefixes(symbols: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` symbols at each place as one comparable value."""
    padded = np.concatenate([symbols.astype(np.uint8), np.zeros(depth, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)[places]
    return np.ascontiguousarray(windows).view(f"S{depth}").ravel()


def common_prefixes(symbols: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix but the first, symbols it shares with the one before it: all of ``depth`` or fewer.

    Shared symbols end where a text ends.
    """
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    shared = np.zeros(len(order) - 1, np.int64)
    open_ = np.arange(len(order) - 1)
    for i in range(depth):
        a, b = padded[order[open_] + i], padded[order[open_ + 1] + i]
        open_ = open_[(a == b) & (a > 0)]
        if not len(open_):
            break
        shared[open_] += 1
    return shared
