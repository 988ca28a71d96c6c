"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists each vocabulary entry (bytes) with its merge rank. Every byte
is mapped to one character, an entry becomes a piece whose score is its negated
rank, and the normaliser changes nothing; sentencepiece then merges in the same
order as a byte-level encoder. Piece numbers equal ranks, so identifiers need no
translation. Decoding looks up the bytes of each identifier.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from changeflow.llm.texts import map_texts, spaced_words, strings
from changeflow.sources.tables import read_table

#: Cuts a text into pre-tokens; merges never cross their borders.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

IDS = pa.list_(pa.int32())

#: Rows decoded at once.
DECODED_ROWS = 500

#: Byte b is written as the character with number 256 + b: one letter each, no white space.
_BYTE_CHARS = {b: 256 + b for b in range(256)}


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, in rank order. Ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [piece for _, piece in ranked]


def byte_text(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_CHARS)


def build_model(vocabulary: list[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model with one piece per vocabulary entry."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, data in enumerate(vocabulary):
        model.pieces.add(piece=byte_text(data), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    # The format requires an unknown piece; at the end it shifts no number.
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def encode(
    docs: DataFrame,
    vocabulary: list[bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: dict[str, str] | None = None,
    decoded: bool = False,
    exact: bool = False,
) -> DataFrame:
    """(doc_id, kept columns, ids): the identifiers of each whole text; NULL and empty texts give an empty array.

    With ``decoded``, a binary column of that name has the bytes that the
    identifiers stand for. With ``exact``, the job fails if they are not the text's.

    The model (under 1 MB for 50,000 entries) travels with the task. A pre-token
    never goes on from a visible character to a space, so texts are cut there
    and each distinct word of a piece of the input is encoded once.
    """
    model = build_model(vocabulary)

    def setup():
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        split = regex.compile(SPLIT_PATTERN).findall
        pieces = pa.array(vocabulary if decoded or exact else [], pa.binary())

        def compute(texts: pa.Array) -> list:
            parts, starts = spaced_words(texts)
            seen = parts.dictionary_encode()
            pre_tokens: list[str] = []
            ends = [0]
            for word in strings(seen.dictionary):
                pre_tokens += split(word)
                ends.append(len(pre_tokens))
            ids = pa.array(encoder.encode([byte_text(x.encode()) for x in pre_tokens], num_threads=1), IDS)
            by_word = pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values).take(seen.indices)
            found = [pa.ListArray.from_arrays(by_word.offsets.take(pa.array(starts)), by_word.values)]
            if decoded or exact:
                data = decoded_bytes(found[0], pieces)
                if exact and not data.equals(texts.cast(pa.binary())):
                    raise ValueError("decoding does not give the text")
                found += [data] * decoded
            return found

        return compute

    return map_texts(docs, setup, "ids array<int>" + ", decoded binary" * decoded, id_col, text_col, keep)


def decoded_bytes(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes that each list of identifiers stands for."""
    flat = pieces.take(ids.flatten())
    counts = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1)[counts.astype(np.int64)]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(ends)), flat.buffers()[2]])


def decode(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ``ids`` stand for; NULL ids give no bytes."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    position = encoded.columns.index("ids")

    def run(batches):
        pieces = pa.array(vocabulary, pa.binary())
        for batch in (b.slice(i, DECODED_ROWS) for b in batches for i in range(0, b.num_rows, DECODED_ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded_bytes(batch.column(position), pieces)], names=schema.names)

    return encoded.mapInArrow(run, schema)


def encoded_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return lengths and digests of both."""
    vocabulary = read_ranks(rank_file(tokenizer_dir))
    coded = encode(read_table(spark, tables_dir, "documents"), vocabulary, decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
