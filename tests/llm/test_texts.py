"""Quality, credentials, personal data, licences and text scores, on texts and values made up for the tests."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import credentials, host_quality, lattice_lm, license_scan, pseudonyms

PROSE = "every word of this short text is said only one time here so that nobody can call it repeated at all today friend"


def test_quality_measures_and_host_verdicts(spark):
    said_twice = "a b c d e f g h " * 4
    rows = [(0, None, None), (1, "", "x"), (2, PROSE, None), (3, said_twice, "x"), (4, "line #1\n \nline #1\nend", "x"), (5, PROSE, "good")]
    rows += [(10 + i, "too short", "bad") for i in range(200)] + [(500, PROSE, "bad")]
    rows += [(1000 + i, PROSE, "good") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in host_quality.judge(docs).collect()}
    assert len(found) == len(rows)
    assert (found[3].n_words, found[3].n_repeat_words, found[3].base_failed) == (32, 32, True)
    assert (found[4].n_symbols, found[4].n_dup_lines, found[4].word_chars) == (2, 1, 15)
    assert found[0].n_words == 0 and not found[0].kept
    assert found[2].kept and found[5].kept
    assert not found[500].base_failed and not found[500].kept  # its host mostly fails


def test_credentials_told_apart_by_owner(spark):
    own, copied = "Zk3vQ9xT7mLp2RwY8sBd4NfH", "Qp7LmX2vTz9RkWc4YhJd8NsG"
    rows = [
        (0, None, "r0", "o0"),
        (1, f"see {own} and password: 'hunter22x'", "r1", "o1"),
        (2, f"see {copied}", "r2", "o2"),
        (3, f"see {copied}", "r3", "o3"),
        (4, "token=ab TOKEN = abcdefgh1 " + "0123456789abcdef" * 2, "r4", None),
        (5, "AKIA" + "ABCDEFGHIJKL and AKIASHORT", "r4", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in credentials.find_credentials(docs, max_owners=1).collect()}
    assert found == {
        0: [],
        1: [("opaque", 4, 28), ("assign", 33, 53)],
        2: [],
        3: [],
        4: [("assign", 9, 26), ("hex", 27, 59)],
        5: [("access", 0, 16)],
    }


def test_credentials_in_copied_documents_stay(spark):
    # Values made up for the test.
    own, example = "Zk3vQ9xT7mLp2RwY8sBd4NfH", "Qp7LmX2vTz9RkWc4YhJd8NsG"
    rows = [
        (0, f"{PROSE} {own} token = k9Q2mZx7Lw4T", "r0", "o0"),
        (1, f"{PROSE} {own} token = k9Q2mZx7Lw4T", "r1", "o1"),
        (2, f"{PROSE} {own} token = k9Q2mZx7Lw4T indeed", "r2", "o2"),
        (3, f"the manual of our first tool shows {example} as a key", "r0", "o0"),
        (4, f"somebody else writes about keys in general and takes {example} too", "r1", "o1"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    found = {r.doc_id: ([x.kind for x in r.found], r.n_live, r.n_copied) for r in credentials.find_credentials(docs, max_owners=1).collect()}
    assert found == {i: (["opaque", "assign"], 2, 0) if i < 3 else ([], 0, 0) for i in range(5)}


def test_pseudonyms_keep_format_and_links(documents):
    card = "4539 1488 0343 6467"
    texts = [None, "", f"card {card}, born 1980-02-29, mail ann.b7@mail.example.org.", f"again {card}", "number 4539148803436468"]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise_documents(documents(texts), b"a key for tests").collect()}
    cards = [re.search(r"\d{4} \d{4} \d{4} \d{4}", found[i].text)[0] for i in (2, 3)]
    assert cards[0] == cards[1] != card
    digits = cards[0].replace(" ", "")
    assert pseudonyms.checksum(digits[:-1]) == int(digits[-1])
    assert sorted(x.kind for x in found[2].replaced) == ["card", "date", "mail"]
    assert "1980-02-29" not in found[2].text and "ann.b7@" not in found[2].text
    assert found[4].text == texts[4] and found[0].text == found[1].text == ""


def test_phones_stay_linked_and_social_numbers_valid():
    # Numbers made up for the test.
    key = b"a key for tests"
    phones = ["+1 212 555 0100", "+12125550100", "+1 (212) 555-0100", "(212) 555-0100"]
    fresh = [pseudonyms.replace_phone(p, key) for p in phones]
    assert len({re.sub(r"[^0-9]", "", p)[-10:] for p in fresh}) == 1 and fresh[0] != phones[0]
    assert [re.sub("[0-9]", "0", p) for p in fresh] == [re.sub("[0-9]", "0", p) for p in phones]
    assert pseudonyms.replace_phone("+44 20 7946 0100", key).startswith("+44 ")
    assert pseudonyms.replace_phone("+358401234567", key).startswith("+358")
    social = [pseudonyms.replace_social(f"{area:03}-{area % 90 + 1:02}-{area * 7 + 1:04}", key) for area in range(1, 660)]
    assert all(map(pseudonyms.valid_social, social)) and len(set(social)) == len(social)
    assert pseudonyms.replace_social("000-12-3456", key) is None


def test_permutations_reach_every_value_once():
    for size in (2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, b"key", "x") for i in range(size)) == list(range(size))


def test_licences_with_changed_words(documents):
    notice = license_scan.NOTICES["MIT"][0]
    changed = notice.replace("free of charge", "at no charge").replace("merge, ", "")
    texts = [None, "", f"Before it. {changed} After it.", "released under the MIT License. " * 2, PROSE]
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(documents(texts)).collect()}
    assert [x.license for x in found[2]] == ["MIT"] and 0.9 < found[2][0].coverage < 1
    assert texts[2][found[2][0].start :].startswith("Permission")
    assert [x.license for x in found[3]] == ["MIT", "MIT"]
    assert found[0] == found[1] == found[4] == []


def test_commonest_words_come_from_a_histogram(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "COMMON_WORDS", 5)
    scored = spark.createDataFrame([(f"w{i}", -float(i // 2)) for i in range(20)], "word string, base double")
    assert sorted(r.word for r in lattice_lm.commonest(scored).collect()) == ["w0", "w1", "w2", "w3"]
    assert lattice_lm.commonest(scored.withColumn("base", F.lit(-1.0))).count() == 0


def test_every_notice_names_its_licence_and_near_misses_none(documents):
    notices = [(name, text.replace("{", "").replace("}", "")) for name, texts in license_scan.NOTICES.items() for text in texts]
    near = [
        "This work is licensed under the GNU Imaginary General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 4.",
        "This work is licensed under a Creative Commons Attribution 1.0 International License.",
        "This work is licensed under a Creative Commons Attribution-Something 4.0 International License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    texts = [f"Some words before it. {text} Some words after it." for _, text in notices] + near
    found = {r.doc_id: [(x.license, x.coverage) for x in r.licenses] for r in license_scan.scan_licenses(documents(texts)).collect()}
    assert found == {i: [(notices[i][0], 1.0)] if i < len(notices) else [] for i in range(len(texts))}


PIECES = [" ", " a", " ab", "a", "b", "ab", "ba", "aba"]
MADE_UP_WORDS = ["ab", "", "abab", "b", "aébab", "ba" * 40, "a\u2581b", "\U0001f600"]


def all_cuts(word):
    """Every way to cut a word with its space into PIECES, or bytes (None) for other characters."""
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in all_cuts(word[len(piece) :]))
    if word and word[0] not in PIECES:
        yield from ([*[None] * len(word[0].encode()), *rest] for rest in all_cuts(word[1:]))


def test_word_probabilities_and_expected_use_sum_over_all_cuts():
    vocabulary = lattice_lm.Vocabulary.of(PIECES)
    scores = lattice_lm.Scores.of(vocabulary, np.arange(1.0, 9.0), 2.0, 5.0)
    by_piece = {**dict(zip(PIECES, scores.pieces)), None: scores.byte}
    for begins in (True, False):
        rest = 0 if begins else 256 * math.exp(scores.byte) + math.exp(scores.stop)
        assert math.isclose(np.exp(scores.pieces[vocabulary.begins_word == begins]).sum() + rest, 1)
    short = [w for w in MADE_UP_WORDS if len(w) < 10]
    want, used = [], dict.fromkeys(by_piece, 0.0)
    for word in short:
        cuts = [(cut, math.exp(sum(by_piece[p] for p in cut) + scores.stop)) for cut in all_cuts(" " + word)]
        want.append(sum(chance for _, chance in cuts))
        for cut, chance in cuts:
            for piece in cut:
                used[piece] += chance / want[-1]
    lattice = lattice_lm.Lattice(vocabulary, short)
    assert np.allclose(np.exp(lattice.log_probabilities(scores)), want, rtol=1e-9)
    pieces, in_bytes = lattice.expected_use(scores)
    assert np.allclose([*pieces, in_bytes], [*used.values()])
    # The other words in a batch make no difference.
    together = lattice_lm.Lattice(vocabulary, MADE_UP_WORDS).log_probabilities(scores)
    alone = [lattice_lm.Lattice(vocabulary, [w]).log_probabilities(scores)[0] for w in MADE_UP_WORDS]
    assert np.allclose(together, alone) and np.isfinite(together).all()


def test_each_pass_makes_the_training_words_likelier(spark):
    vocabulary = lattice_lm.Vocabulary.of(PIECES)
    made_up = ["ab", "abab", "ababab", "abba", "bab"]
    counts = spark.createDataFrame([(w, 1) for w in [*made_up, lattice_lm.END]] + [("aaaa", 0)], "word string, n long")
    ranks = -np.arange(1.0, 9.0)
    totals = [
        lattice_lm.Lattice(vocabulary, made_up).log_probabilities(lattice_lm.learn_scores(counts, vocabulary, ranks, n)).sum()
        for n in (0, 1, 4)
    ]
    assert totals == sorted(totals) and totals[2] > totals[0]
    assert np.isfinite(lattice_lm.learn_scores(counts.limit(0), vocabulary, ranks).pieces).all()


def test_text_scores(spark, tokenizer_dir):
    with open(f"{tokenizer_dir}/{lattice_lm.MODEL_FILE}", "rb") as file:
        model = file.read()
    texts = [None, "", "The cat", "the dog the cat", "der Hund", "the zebra", "zzqqxxjj"] + ["the cat and the dog"] * 20
    rows = [(i, t, "de" if i == 4 else "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in lattice_lm.train_and_score(docs, F.col("doc_id").isin(5, 6), model).collect()}
    tokens = [w for i, t in enumerate(texts) if i not in (5, 6) for w in [*(t or "").lower().split(), None]]
    base = sum(math.log10((tokens.count(w) + 1) / (len(tokens) + len(set(tokens)) + 1)) for w in ["the", "zebra", None])
    assert math.isclose(found[5].base_score, base)
    assert (found[5].n_tokens, found[5].n_known, found[5].train_tokens) == (3, 2, len(tokens))
    assert found[0].score == found[1].score < 0
    assert found[3].score > found[5].score and found[2].n_known == 3
