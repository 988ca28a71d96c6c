"""Training texts with a moved middle against plain slicing, on texts made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from changeflow.llm import fill_in_middle
from changeflow.llm.fill_in_middle import PlaceSet


@pytest.mark.parametrize("share", [0, 0.001, 0.02, 0.5, 0.999, 1])
def test_places_in_every_kind_of_container(share):
    bits = np.random.default_rng(1).random(200_000) < share
    places = np.flatnonzero(bits)
    assert PlaceSet(bits).select(np.arange(len(places))).tolist() == places.tolist()


def expected(number, text, seed=1):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{seed}:{number}".encode()).hexdigest()
    one, two, cut, first = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return len(units), "plain", None, None, text
    if first % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_slicing_and_can_be_restored(documents):
    dice = random.Random(6)
    texts = [None, "", "a", "é", "\n", "a<P>b", "<M>", "<S", "word " * 40_000, "w" * 300_000, "漢字" * 50_000]
    texts += ["".join(dice.choices("ab Zé\n漢🎉<>PSM", k=dice.randint(0, 60))) for _ in range(400)]
    made = fill_in_middle.fill_in_middle(documents(texts)).withColumn("restored", fill_in_middle.restored())
    found = {r.doc_id: tuple(r)[1:] for r in made.collect()}
    assert found == {i: (*expected(i, t or ""), t or "") for i, t in enumerate(texts)}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(documents([""]).limit(0)).collect() == []
