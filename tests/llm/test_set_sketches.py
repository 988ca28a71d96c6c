"""Near duplicates found by sketches against brute force, on texts made up for the tests."""

import random

import numpy as np
import pytest

from changeflow.llm import set_sketches


def shingles(text):
    words = (text or "").lower().split()
    return frozenset([tuple(words)] if 0 < len(words) < 3 else (tuple(words[i : i + 3]) for i in range(len(words) - 2)))


def made_up_texts():
    """Copies with few and many changes, and texts that have only a long passage in common."""
    dice = random.Random(8)

    def words(n):
        return [f"w{dice.randint(0, 3000)}" for _ in range(n)]

    texts = [None, "", "one", "One", "one two", "one two three", "w " * 30]
    for _ in range(8):
        first = words(dice.randint(40, 200))
        texts += [" ".join(first)] * 2
        for _ in range(14):
            changed = list(first)
            for _ in range(dice.randint(0, len(first) // 20)):
                changed[dice.randrange(len(changed))] = "other"
            texts.append(" ".join(changed))
    passage = words(60)
    return texts + [" ".join(words(25) + passage) for _ in range(60)]


def groups(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("pairs, block", [(set_sketches.GROUP_PAIRS, set_sketches.BLOCK_SHINGLES), (50, 2000)])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, pairs, block):
    monkeypatch.setattr(set_sketches, "GROUP_PAIRS", pairs)
    monkeypatch.setattr(set_sketches, "BLOCK_SHINGLES", block)
    texts = made_up_texts()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_sketches.near_duplicates(documents(texts)).collect()}
    assert found == groups(texts)


def test_empty_table(documents):
    assert set_sketches.near_duplicates(documents([""]).limit(0)).collect() == []


def test_registers_merge_and_tell_the_similarity():
    keys = np.random.default_rng(2).integers(0, 2**64, 3000, np.uint64)
    parts = [keys[:2000], keys[1000:], keys]
    one, other, union = set_sketches.sketch(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
    assert (np.maximum(one, other) == union).all()

    right = 0
    for i in range(200):
        keys = np.random.default_rng(i).integers(0, 2**64, 1000, np.uint64)
        size, common = (925, 850) if i % 2 else (700, 400)  # similarities of 0.85 and 0.4
        pair = set_sketches.sketch(np.concatenate([keys[:size], keys[size - common : 2 * size - common]]), np.array([0, size, 2 * size]))
        right += bool(set_sketches.worth_comparing(pair[0], size, pair[1:], np.array([size]))[0]) == bool(i % 2)
    assert right == 200
