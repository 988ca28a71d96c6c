"""From raw documents to training tokens, one written table after another.

Low-quality documents go first, then near copies, then documents that give away
benchmark items; personal data is replaced in the rest, which is then encoded.
Every stage takes and returns the columns of ``documents`` (the last one returns
token ids), works on all rows that the stage before it kept, and is written as
Parquet, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import byte_bpe, host_quality, jaccard_join, pseudonyms, template_leaks
from changeflow.llm.texts import saved, sized
from changeflow.session import run_dir
from changeflow.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``ids``; only the ids travel while they are few."""
    return docs.join(sized(saved(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that mostly does."""
    return without(docs, host_quality.judge(docs).where("NOT kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, jaccard_join.similar_documents(docs).where("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names and numbers."""
    return without(docs, template_leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    keep = {c: c for c in docs.columns if c not in ("doc_id", "text")}
    done = pseudonyms.pseudonymise_documents(docs, pseudonyms.session_key(spark), keep=keep)
    fresh = done.drop("replaced").withColumn("n_chars", F.length("text").cast("long"))
    return fresh.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids): the documents as tokens, checked by decoding them."""
    vocabulary = byte_bpe.read_ranks(byte_bpe.rank_file())
    coded = byte_bpe.encode(docs, vocabulary, keep={"lang": "lang", "source": "source"}, exact=True)
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
