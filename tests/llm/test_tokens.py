"""Tokenizer operators against the public libraries, on texts made up for the tests."""

import os
import random

import sentencepiece
import tiktoken

from changeflow.llm import byte_bpe, token_counts

ODD = [None, "", " ", "  two  spaces ", "line\nend \n", "▁ mark▁ ▁", "x" * 20_000, " " * 500, "a\x00b \x85 c", "<s> <|endoftext|>"]


def some_texts():
    dice = random.Random(3)
    letters = list(" \n\t\rabstre'0129.!éß漢字🎉▁")
    return [*ODD, *("".join(dice.choices(letters, k=dice.randint(0, 60))) for _ in range(300)), "same text", "same text"]


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(documents, tokenizer_dir):
    vocabulary = byte_bpe.read_ranks(byte_bpe.rank_file(tokenizer_dir))
    ranks = {piece: rank for rank, piece in enumerate(vocabulary)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = some_texts()
    rows = byte_bpe.decode(byte_bpe.encode(documents(texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.decoded for r in rows} == {
        r.doc_id: r.decoded for r in byte_bpe.encode(documents(texts), vocabulary, decoded=True, exact=True).collect()
    }
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_sentencepiece(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = some_texts()
    rows = token_counts.token_counts(documents(texts), token_counts.read_pieces(path)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)
    }


def test_empty_table(documents, tokenizer_dir):
    vocabulary = byte_bpe.read_ranks(byte_bpe.rank_file(tokenizer_dir))
    assert byte_bpe.decode(byte_bpe.encode(documents([""]).limit(0), vocabulary), vocabulary).collect() == []
