"""Corpus preparation: from raw documents to encoded training texts.

Stages run in order, and each works on all that the one before it kept: texts in no known
language go, one document of each group of near duplicates stays, documents that hold passages of
the benchmark go, and the rest is encoded. Every stage's result is written and read again, so a
failure costs no more than the stage it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bizlens.llm import language, pieces, simhash, suffix
from bizlens.llm.queries import read, tokenizer_file
from bizlens.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised by a model trained on the labelled ones among them."""
    return language.known_language(docs, language.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id, or any if several or none have it.

    Ids may be missing or repeated, so every row gets a key of its own, stored so that it stays the same.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = stored(docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")), "keyed")
    groups = simhash.near_duplicates(keyed.select("key", "doc.text"), "key")
    copies = stored(groups.where("key.row != component_id.row").select("key.row"), "copies")
    return keyed.join(copies, F.col("key.row") == F.col("row"), "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return suffix.without_test_passages(docs, read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its SentencePiece ids and the text that they decode to."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id", "lang", "source"]) \
        .select("doc.*", "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
