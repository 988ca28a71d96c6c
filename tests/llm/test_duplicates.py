"""Near copies, repeated strings and benchmark leaks against brute force, on texts made up for the tests."""

import random

import pytest

from changeflow.llm import jaccard_join, repeats, template_leaks


def shingles(text):
    words = (text or "").lower().split()
    return frozenset([tuple(words)] if 0 < len(words) < 5 else (tuple(words[i : i + 5]) for i in range(len(words) - 4)))


def copies_with_changes():
    dice = random.Random(4)
    texts = [None, "", "one", "One", "one two three", "w " * 30]
    for _ in range(12):
        words = [f"w{dice.randint(0, 400)}" for _ in range(dice.randint(20, 120))]
        texts += [" ".join(words)] * 2
        for _ in range(6):
            changed = list(words)
            for _ in range(dice.randint(0, 4)):
                changed[dice.randrange(len(changed))] = "other"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 150])
def test_similar_documents_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = copies_with_changes()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def without_repeats(texts):
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            part = data[i : i + repeats.LENGTH]
            if part in seen:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        runs = bytes(gone).split(b"\0")
        left.append((bytes(b for b, g in zip(data, gone) if not g), sum(bool(r) for r in runs)))
    return left


@pytest.mark.parametrize("common, block", [(repeats.COMMON, repeats.BLOCK_BYTES), (2, repeats.BLOCK_BYTES), (repeats.COMMON, 300), (2, 1)])
def test_repeats_equal_brute_force(documents, monkeypatch, common, block):
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    dice = random.Random(5)
    passages = ["".join(dice.choices("abcdé \n", k=400)) for _ in range(4)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 150, "ab" * 200]
    for p in passages * 5:
        texts.append(p[dice.randint(0, 200) :][: dice.randint(80, 300)] + dice.choice(passages)[dice.randint(0, 300) :])
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(documents(texts)).collect()}
    assert found == dict(enumerate(without_repeats(texts)))


def test_a_passage_in_very_many_texts_is_sorted_in_small_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1 << 17)
    dice, sorted_at_once = random.Random(7), []
    passage = bytes(dice.choices(range(97, 123), k=400))
    texts = [bytes(dice.choices(range(97, 123), k=60)) + passage for _ in range(6000)]
    rows = [(0, i, 0, False, text) for i, text in enumerate(texts)]
    whole = repeats.repeated_strings

    def noted(grams, parts):
        sorted_at_once.append(sum(map(len, parts)))
        return whole(grams, parts)

    monkeypatch.setattr(repeats, "repeated_strings", noted)
    removed = {}
    for doc, start, stop in repeats.repeats_in(rows):
        removed.setdefault(doc, set()).update(range(start, stop))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        # Letters before the passage go too where chance made them equal to those of an earlier text.
        ends = [text[k:60] for k in range(61)]
        if i:
            want[i] = set(range(next(k for k in range(61) if ends[k] in seen), 460))
        seen.update(ends)
    assert removed == want
    assert max(sorted_at_once, default=0) <= 9 * repeats.BLOCK_BYTES


def test_leaks_also_with_other_values(spark, documents):
    item = "In the market Tom buys 12 kg of apples for his sister, then Tom gives away 5 of them and goes home again."
    plain = "A question without any names or numbers in it. It is found in capitals as well as in small letters."
    texts = [
        None,
        "",
        f"Some words before it. {item} And some words behind it.",
        "we read that " + item.replace("Tom", "Ann").replace("12", "70").replace("5", "31"),
        item.replace("Tom gives", "Ben gives"),  # one name became two
        "In the market nobody buys anything, and the evening is as quiet as it was in all the other years.",
        plain.upper(),
    ]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, plain)], "item_id long, text string")
    found = template_leaks.find_leaks(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (3, 1), (6, 4)]
    assert template_leaks.find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_leaks_with_a_number_in_two_roles(spark, documents):
    item = (
        "A baker puts 12 loaves on the upper shelf and 12 rolls on the lower one before the shop opens, "
        "and by noon half of all that was on both shelves is sold. How much is left for the afternoon?"
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = template_leaks.find_leaks(documents([item, item.replace("12 rolls", "20 rolls")]), benchmark).collect()
    coverage = {r.doc_id: r.coverage for r in found}
    assert coverage[0] == 1 and 0.8 < coverage[1] < 1


def test_leaks_with_other_names_at_sentence_starts(spark, documents):
    item = (
        "Anna has 5 red apples. Ben has 7 green apples. Anna gives Ben 2 apples. Ben eats 3 of them at once. "
        "How many apples does Ben have left in the end?"
    )
    short = "Anna has 5 red apples. Ben has 7 green apples. Anna sold 2 small apples. Ben ate 3 green apples."
    texts = [x.replace("Anna", "Clara").replace("Ben", "David") for x in (item, short)]
    texts += [item.lower(), item.upper(), "How many people live in the town? Nobody has counted them since the last war."]
    rows = [(1, item), (2, short), (3, "anna has 5 red apples. ben has 7 green apples.")]
    found = template_leaks.find_leaks(documents(texts), spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert {(0, 1), (1, 2), (2, 1), (3, 1), (0, 3)} <= {(r.doc_id, r.item_id) for r in found}
    assert all(r.doc_id != 4 for r in found)
