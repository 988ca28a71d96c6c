"""Token counts by byte-pair merging over a linked list, without producing tokens.

A text starts as a list of characters. A heap holds the adjacent pairs that the
vocabulary can merge; the best-ranked pair (the leftmost among equals) is merged
first, and its new neighbours enter the heap. Each merge removes one symbol, so
the count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, spaced_words, strings, sums
from changeflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

#: Longest text, in tokens, that a model with a 4,096-token context takes whole.
TOKEN_LIMIT = 4096

#: Words whose counts a task remembers from one piece of its input to the next. A full memory starts anew.
REMEMBERED_WORDS = 1_000_000

SPACE = "\u2581"


#: Heap entries hold a rank above these bits and a place in the word in them.
PLACE = (1 << 40) - 1


def read_pieces(path: str) -> dict[str, int]:
    """Rank of each ordinary piece of a sentencepiece BPE model, from 1, times PLACE + 1. The lowest merges first.

    The counting below relies on a model that leaves texts as they are but for
    a space in front, and spells unknown characters in bytes.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    norm = model.normalizer_spec
    kinds = proto.ModelProto.SentencePiece
    pieces = {p.piece: (int(-p.score) + 1) * (PLACE + 1) for p in model.pieces if p.type == kinds.NORMAL}
    if (
        model.trainer_spec.model_type != proto.TrainerSpec.BPE
        or not model.trainer_spec.byte_fallback
        or norm.precompiled_charsmap
        or norm.remove_extra_whitespaces
        or not norm.add_dummy_prefix
        or any(p.type == kinds.USER_DEFINED for p in model.pieces)
        or any(SPACE in p.lstrip(SPACE) for p in pieces)
    ):
        raise ValueError(f"{path}: not a byte-fallback BPE model without normalisation")
    return pieces


def count_symbols(word: str, ranks: dict[str, int]) -> int:
    """Symbols left of ``word`` after all merges; a character outside the vocabulary counts its bytes."""
    n = len(word)
    rank = ranks.get
    symbol = list(word)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    # due[i]: heap entry of the pair that starts at i, its rank before its place; 0 if it can't merge.
    due = [(r := rank(word[i : i + 2], 0)) and r + i for i in range(n - 1)]
    due.append(0)
    heap = [entry for entry in due if entry]
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        i = entry & PLACE
        if due[i] != entry:  # one of the two symbols has since merged with another
            continue
        merges += 1
        j = right[i]
        pair = symbol[i] = symbol[i] + symbol[j]
        symbol[j] = ""
        due[i] = due[j] = 0
        k = right[i] = right[j]
        if k < n:
            left[k] = i
            if r := rank(pair + symbol[k], 0):
                due[i] = r + i
                heappush(heap, r + i)
        h = left[i]
        if h >= 0:
            if r := rank(symbol[h] + pair, 0):
                due[h] = r + h
                heappush(heap, r + h)
            else:
                due[h] = 0
    count = n - merges
    for s in symbol:
        if len(s) == 1 and s not in ranks:
            count += len(s.encode()) - 1
    return count


def token_counts(
    docs: DataFrame, ranks: dict[str, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each whole text; NULL and empty texts have 0 of both.

    No piece holds a space mark behind another character, so no merge crosses
    the start of a word, and each distinct word of a piece of the input is
    merged once.
    """

    def setup() -> Callable[[pa.Array], list]:
        known: dict[str, int] = {}

        def compute(texts: pa.Array) -> list:
            # A space comes first in every text that isn't empty.
            parts, starts = spaced_words(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
            coded = parts.dictionary_encode()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            counts = []
            for word in strings(coded.dictionary):
                if (n := known.get(word)) is None:
                    n = known[word] = count_symbols(word.replace(" ", SPACE), ranks)
                counts.append(n)
            each = np.array(counts, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
            return [pc.binary_length(texts).cast(pa.int64()), sums(each, starts)]

        return compute

    return map_texts(docs, setup, "n_bytes long, n_tokens long", id_col, text_col)


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context of a model."""
    ranks = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    counted = token_counts(read_table(spark, tables_dir, "documents"), ranks)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
