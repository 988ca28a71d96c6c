"""Probability of whole texts under a unigram model that sums over all ways to cut a word into pieces.

The pieces come with an existing tokenizer, whose order of merges gives each its
first score. Forward-backward passes over the training words then turn the
scores into log probabilities. Every word of the training documents is one
more piece, so the vocabulary grows with the corpus. A forward recursion over
the lattice of pieces adds up all cuts of a word in log space: a word never
seen before is likely if its parts are common. Discounts on the counts of whole words
pay for the other cuts, which keeps the whole a probability distribution.
Documents come in groups that use words differently, such as languages; a
text's probability is the sum over all groups it may belong to.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import chunks, map_texts, saved, small_batches, strings, sums, words
from changeflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

#: Stands for the end of a text among the words. No word is empty.
END = ""

#: The commonest words, a few MB, go to every task; only rarer ones are joined by a shuffle.
COMMON_WORDS = 200_000

#: Pieces that the training words do not use count as this often.
UNSEEN_PIECE = 0.5

#: Forward-backward passes over the training words; further ones change held-out scores by less than a hundredth.
PASSES = 3

#: Characters of words whose lattices a task holds at once.
LATTICE_BYTES = 1 << 18

SPACE = ord(" ")

LOG10 = math.log(10)


@dataclass
class Vocabulary:
    """Pieces as a tree of characters: ``moves`` holds node and character of each branch, in order, and ``nodes`` its end.

    ``pieces`` tells which piece ends at a node, or -1. A piece that begins a
    word has a space in front, as every word in a lattice has.
    """

    moves: np.ndarray
    nodes: np.ndarray
    pieces: np.ndarray
    begins_word: np.ndarray

    @classmethod
    def of(cls, pieces: list[str]) -> Vocabulary:
        branches: dict[int, int] = {}
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for character in piece:
                node = branches.setdefault(node << 21 | ord(character), len(branches) + 1)
            ends[node] = number
        moves = np.array(sorted(branches), np.int64)
        nodes = np.array([branches[m] for m in moves.tolist()], np.int64)
        found = np.array([ends.get(node, -1) for node in range(len(branches) + 1)], np.int64)
        return cls(moves, nodes, found, np.array([p.startswith(" ") for p in pieces]))

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every piece at every place of a text."""
        start, node, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(start):
            move = node << 21 | codes[start + length]
            place = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
            goes_on = self.moves[place] == move
            start, node, length = start[goes_on], self.nodes[place[goes_on]], length + 1
            piece = self.pieces[node]
            ends = piece >= 0
            found.append((start[ends], np.full(ends.sum(), length), piece[ends]))
            inside = start + length < len(codes)
            start, node = start[inside], node[inside]
        return tuple(map(np.concatenate, zip(*found)))


@dataclass
class Scores:
    """Log probabilities: of each piece, among those that begin a word or those further on; of a byte; of a word's end."""

    pieces: np.ndarray
    byte: float
    stop: float

    @classmethod
    def of(cls, vocabulary: Vocabulary, used: np.ndarray, in_bytes: float, ends: float) -> Scores:
        """Scores in proportion to how often each piece, all bytes and the end are used."""
        used, in_bytes = used + UNSEEN_PIECE, in_bytes + 256 * UNSEEN_PIECE
        further = used[~vocabulary.begins_word].sum() + in_bytes + ends + UNSEEN_PIECE
        total = np.where(vocabulary.begins_word, used[vocabulary.begins_word].sum(), further)
        return cls(np.log(used / total), math.log(in_bytes / 256 / further), math.log((ends + UNSEEN_PIECE) / further))


class Lattice:
    """All ways to cut each of some words into pieces.

    A word has a node before its space, one before each character and one at
    its end; a piece leads from one node to a later one. A character that is
    no piece is spelled in bytes.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]) -> None:
        codes = np.frombuffer("".join([" " + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        start, length, piece = vocabulary.occurrences(codes)
        known = codes == SPACE
        known[start[(length == 1)]] = True
        unknown = np.flatnonzero(~known)
        in_bytes = 1 + sum((codes[unknown] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        start = np.concatenate([start, unknown])
        word = (np.cumsum(codes == SPACE) - 1)[start]
        self.piece = piece
        self.bytes = in_bytes
        self.source = start + word
        self.target = self.source + np.concatenate([length, np.ones(len(unknown), np.int64)])
        self.size = len(codes) + len(words)
        self.first = np.flatnonzero(codes == SPACE) + np.arange(len(words))
        self.last = np.append(self.first[1:], self.size) - 1
        self.word = word

    def weights(self, scores: Scores) -> np.ndarray:
        return np.concatenate([scores.pieces[self.piece], scores.byte * self.bytes])

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways from a word's start to each node."""
        return self._reach(self.first, self.source, self.target, self.target - self.first[self.word], weights)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """The same from each node to the word's end."""
        return self._reach(self.last, self.target, self.source, self.last[self.word] - self.source, weights)

    def _reach(self, roots, source, target, distance, weights) -> np.ndarray:
        # Nodes at the same distance from their roots are settled together, for all words at once.
        reached = np.full(self.size, -np.inf)
        reached[roots] = 0.0
        order = np.lexsort((target, distance))
        source, target, distance, weights = source[order], target[order], distance[order], weights[order]
        groups = np.flatnonzero(np.diff(target, prepend=-1))
        steps = np.flatnonzero(np.diff(distance[groups], prepend=0))
        limits = np.append(groups, len(target))
        for i, j in pairwise([*steps.tolist(), len(groups)]):
            a, b = limits[i], limits[j]
            reached[target[groups[i:j]]] = np.logaddexp.reduceat(reached[source[a:b]] + weights[a:b], groups[i:j] - a)
        return reached

    def log_probabilities(self, scores: Scores) -> np.ndarray:
        """Natural log of each word's probability, over all its cuts."""
        return self.forward(self.weights(scores))[self.last] + scores.stop

    def expected_use(self, scores: Scores) -> tuple[np.ndarray, float]:
        """How often each piece, and all bytes, are used by the words' cuts, each cut counted by its probability."""
        weights = self.weights(scores)
        there, on = self.forward(weights), self.backward(weights)
        share = np.exp(there[self.source] + weights + on[self.target] - there[self.last][self.word])
        n = len(self.piece)
        return np.bincount(self.piece, share[:n], len(scores.pieces)), float(share[n:] @ self.bytes)


def word_counts(docs: DataFrame, groups: int) -> DataFrame:
    """(word, n, n0, n1, ...): every word of ``text`` with its count in all rows not ``held_out`` and by ``part``.

    ``part`` is the number of a row's group. Words found only in held-out rows
    count 0. Each training text also counts one END. Pieces of the input are
    counted before the shuffle, so a word in every document costs one row a task.
    """
    names = ["word", "n", *(f"n{g}" for g in range(groups))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, 0, 16 << 20):
            train = ~piece.column(1).to_numpy(zero_copy_only=False).astype(bool)
            part = piece.column(2).to_numpy(zero_copy_only=False)
            flat, starts = words(piece.column(0))
            coded = flat.dictionary_encode()
            index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            lengths = np.diff(starts)
            cells = (index * groups + np.repeat(part, lengths))[np.repeat(train, lengths)]
            counts = np.bincount(cells, minlength=len(coded.dictionary) * groups).reshape(-1, groups)
            counts = np.vstack([counts, np.bincount(part[train], minlength=groups)])
            found = pa.concat_arrays([coded.dictionary, pa.array([END])])
            yield pa.RecordBatch.from_arrays([found, pa.array(counts.sum(axis=1)), *map(pa.array, counts.T)], names=names)

    schema = "word string, " + ", ".join(f"{n} long" for n in names[1:])
    counted = docs.select("text", "held_out", "part").mapInArrow(run, schema)
    return counted.groupBy("word").agg(*(F.sum(n).alias(n) for n in names[1:]))


def read_vocabulary(model: bytes) -> tuple[Vocabulary, np.ndarray]:
    """The text pieces of a sentencepiece model, and the scores that it gives them."""
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    special = {i for i in range(encoder.get_piece_size()) if encoder.is_byte(i) or encoder.is_control(i) or encoder.is_unknown(i)}
    pieces = {i: encoder.id_to_piece(i) for i in range(encoder.get_piece_size()) if i not in special}
    # Words hold no spaces, so a piece has one in front at most.
    pieces = {i: piece.replace("▁", " ") for i, piece in pieces.items() if "▁" not in piece[1:]}
    return Vocabulary.of([*pieces.values()]), np.array([encoder.get_score(i) for i in pieces])


def learn_scores(counts: DataFrame, vocabulary: Vocabulary, scores: np.ndarray, passes: int = PASSES) -> Scores:
    """Log probabilities of the pieces, learned from the training words by forward-backward passes.

    ``scores`` are negative ranks; the first pass takes a piece's frequency to
    fall with its rank. Each distinct word counts once: the pieces are for
    words not seen before, which resemble rare words more than common ones.
    In each pass a task sends at most one number a piece; their sums, one for
    each vocabulary entry, come to the driver.
    """
    seen = counts.where((F.col("n") > 0) & (F.col("word") != END)).select("word")
    n_words = seen.count()
    guess = 1 / (scores.max() - scores + 10)
    learned = Scores.of(vocabulary, guess / guess.sum() * n_words, 0, n_words / 4)

    def expect(learned: Scores):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(learned.pieces) + 1)
            for batch in chunks(batches, 0, LATTICE_BYTES):
                pieces, in_bytes = Lattice(vocabulary, strings(batch.column(0))).expected_use(learned)
                used += np.append(pieces, in_bytes)
            piece = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(used[piece])], names=["piece", "used"])

        return run

    for _ in range(passes if n_words else 0):
        found = seen.mapInArrow(expect(learned), "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
        used = np.zeros(len(scores) + 1)
        used[found.column("piece").to_numpy()] = found.column("used").to_numpy()
        learned = Scores.of(vocabulary, used[:-1], used[-1], n_words)
    return learned


def score_words(
    counts: DataFrame, vocabulary: Vocabulary, learned: Scores, groups: int
) -> tuple[DataFrame, int, list[float]]:
    """(word, known, base, s0, s1, ...) in log10 for every word and END; the training tokens; each group's share.

    ``base`` is the add-one estimate from counts alone, ``s0`` the score in group 0.
    """
    columns = ["n", *(f"n{g}" for g in range(groups))]
    is_word, seen = F.col("word") != END, [F.col(c) > 0 for c in columns]
    row = counts.agg(
        F.count(F.when(is_word & (F.col("n") == 1), 1)).alias("once"),
        F.count(F.when(is_word & (F.col("n") == 2), 1)).alias("twice"),
        *(F.coalesce(F.sum(F.when(is_word, F.col(c))), F.lit(0)).alias(f"total_{c}") for c in columns),
        *(F.coalesce(F.sum(F.when(~is_word, F.col(c))), F.lit(0)).alias(f"ends_{c}") for c in columns),
        *(F.count(F.when(is_word & s, 1)).alias(f"types_{c}") for s, c in zip(seen, columns)),
    ).first()
    total, ends, types = (np.array([row[f"{k}_{c}"] for c in columns], float) for k in ("total", "ends", "types"))
    tokens = int(total[0] + ends[0])
    distinct = types[0] + (ends[0] > 0)
    discount = (row["once"] + 1) / (row["once"] + 2 * row["twice"] + 2)
    # What whole words give up goes to the same word in all groups, then to its other cuts.
    given_up = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
    end = (ends + 1) / (total + ends + 2)
    names = ["word", "known", "base", *(f"s{g}" for g in range(groups))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 0, LATTICE_BYTES):
            n = [c.to_numpy() for c in batch.columns[1:]]
            own = [np.maximum(x - discount, 0) / max(t, 1) for x, t in zip(n, total)]
            logs = Lattice(vocabulary, strings(batch.column(0))).log_probabilities(learned)
            is_end = pc.equal(batch.column(0), END).to_numpy(zero_copy_only=False)
            with np.errstate(divide="ignore"):
                general = np.logaddexp(np.log(own[0]), logs + math.log(given_up[0]))
                scores = [
                    np.where(is_end, math.log(e), np.logaddexp(np.log(x), general + math.log(g)) + math.log(1 - e)) / LOG10
                    for x, g, e in zip(own[1:], given_up[1:], end[1:])
                ]
            base = np.log10((n[0] + 1) / (tokens + distinct + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((n[0] > 0).astype(float)), pa.array(base), *map(pa.array, scores)], names=names
            )

    schema = "word string, " + ", ".join(f"{n} double" for n in names[1:])
    shares = (ends[1:] + 1) / (ends[0] + groups)
    return counts.select("word", *columns).mapInArrow(run, schema), tokens, shares.tolist()


def sum_scores(docs: DataFrame, scored: DataFrame, common: pa.Table) -> DataFrame:
    """(doc_id, held_out, n_tokens, and the sum of each score of ``scored``) for each whole text.

    Common words are summed where the text is; each text's other words are
    joined by the word, then summed by text.
    """
    names = common.column("word").combine_chunks()
    sums_of = common.column_names[1:]
    values = [np.append(common.column(c).to_numpy(), 0.0) for c in sums_of]
    last = strings(names).index(END) if END in strings(names) else len(names)

    def setup():
        def compute(texts: pa.Array) -> list:
            flat, starts = words(texts)
            coded = flat.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, value_set=names), len(names)).to_numpy()
            place = place[coded.indices.to_numpy(zero_copy_only=False)]
            totals = [np.concatenate([[0.0], np.cumsum(v[place])]) for v in values]
            found = [t[starts[1:]] - t[starts[:-1]] + v[last] for t, v in zip(totals, values)]
            rare = place == len(names)
            rare_starts = np.concatenate([[0], np.cumsum(sums(rare, starts))]).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(rare_starts), flat.filter(pa.array(rare)))
            return [np.diff(starts) + 1, *found, others]

        return compute

    columns = ", ".join(f"{c} double" for c in sums_of)
    parts = map_texts(docs, setup, f"n_tokens long, {columns}, others array<string>", keep={"held_out": "held_out"})
    parts = parts.withColumn("row", F.monotonically_increasing_id())
    # A text without rare words keeps one row, under a key of its own that is no word. The sums of
    # common words ride on each text's first row.
    alone = F.array(F.concat(F.lit(" "), F.col("row").cast("string")))
    others = F.when(F.size("others") > 0, F.col("others")).otherwise(alone)
    each = parts.select("row", "doc_id", "held_out", "n_tokens", *sums_of, F.posexplode(others).alias("place", "word"))
    each = each.select(
        "row", "doc_id", "held_out", "n_tokens", "word", *(F.when(F.col("place") == 0, F.col(c)).alias(f"own_{c}") for c in sums_of)
    )
    both = each.join(scored, "word", "left")
    return both.groupBy("row", "doc_id", "held_out", "n_tokens").agg(
        *((F.sum(f"own_{c}") + F.coalesce(F.sum(c), F.lit(0.0))).alias(c) for c in sums_of)
    )


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "lang",
    max_groups: int = 15,
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of each whole text.

    The model learns from the documents that are not held out. A text's own
    group is not used for its score. NULL and empty texts consist of their end alone.
    The ``max_groups`` largest groups have word counts of their own; all others,
    and texts without a group, share one set.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(
        F.col(id_col).alias("doc_id"),
        # Letters A-Z only; other capitals stay.
        F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(group_col).cast("string").alias("part"),
    )
    sizes = docs.where(~F.col("held_out") & F.col("part").isNotNull()).groupBy("part").count()
    largest = [r.part for r in sizes.orderBy(F.desc("count"), "part").limit(max_groups).collect()]
    places = F.array(*map(F.lit, largest)).cast("array<string>")
    docs = docs.withColumn("part", F.coalesce(F.array_position(places, F.col("part")), F.lit(0)))
    groups = len(largest) + 1

    counts = saved(word_counts(docs, groups))
    vocabulary, ranks = read_vocabulary(model)
    scored, tokens, shares = score_words(counts, vocabulary, learn_scores(counts, vocabulary, ranks), groups)
    scored = saved(scored)
    common = commonest(scored).toArrow()
    summed = sum_scores(docs, scored, common)
    each = [F.col(f"s{g}") + math.log10(share) for g, share in enumerate(shares)]
    top = F.array_max(F.array(*each))
    return summed.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (top + F.log10(sum(F.pow(F.lit(10.0), x - top) for x in each))).alias("score"),
    )


def commonest(scored: DataFrame) -> DataFrame:
    """The words with the highest ``base``, about COMMON_WORDS at most, found from a histogram of a few thousand rows."""
    level = F.round("base", 3)
    bins = scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total = accumulate(r["count"] for r in bins)
    least = [r.level for r, n in zip(bins, total) if n <= COMMON_WORDS]
    return scored.where(level >= least[-1]) if least else scored.limit(0)


def text_scores_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document; one in seven, by the checksum of its number, is held out from training."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return train_and_score(read_table(spark, tables_dir, "documents"), held_out, model)
