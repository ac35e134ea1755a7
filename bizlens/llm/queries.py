"""Ready-made runs of the corpus operators over a folder of Parquet tables.

Each function reads ``documents``, ``benchmark``, ``pages`` or ``embeddings`` below ``base_dir``, applies one
operator to the whole table and returns a flat result, one row per document, page or vector. The
tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bizlens.llm import alignment, chat, kneser_ney, language, manifest, pieces, simhash, suffix, tokens, vectors, warc
from bizlens.llm.storage import stored


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read(spark, base_dir, "documents")
    model = language.train(docs.where(fold(5) != 0))
    return language.identify(docs.select("doc_id", "text"), model, keep=["doc_id"]) \
        .select("doc.doc_id", "lang_pred", "score") \
        .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands verbatim in benchmark items, and in which."""
    found = suffix.test_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    return found.withColumn("items", items).select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "matches")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them; ``held_out`` marks the rest."""
    docs = read(spark, base_dir, "documents")
    model = kneser_ney.train(docs.where(fold(7) != 2))
    return kneser_ney.score(docs, model, keep=["doc_id"]).select("doc.*", "n_tokens", "n_known", "base_score", "score") \
        .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    return tokens.read_token_files(spark, tokens.write_token_files(
        read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2))


def token_length_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every encoded length, how many documents and tokens a context of that length keeps."""
    return tokens.context_totals(tokens.token_lengths(
        read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    return warc.read_warc(spark, warc.write_warc(read(spark, base_dir, "pages")))


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings that share a label."""
    return vectors.near_duplicates(read(spark, base_dir, "embeddings"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    return pieces.encode(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"]) \
        .select("doc.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "decoded")


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model cut every document, and how usual the links between their tokens are."""
    aligned = alignment.align(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    kept = stored(aligned.select("doc.doc_id", "n_a", "n_b", F.size("links_a").cast("long").alias("n_groups"),
                                 F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
                                 "links_a", "links_b"), "alignments")
    return alignment.usual_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256")


def format_turns(turns: DataFrame) -> DataFrame:
    """Format chat ``turns`` for training and sum up each conversation as its transcript reads back."""
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.transcripts(turns).select("conv_id", chat.transcript(F.col("segments")).alias("whole"),
                                          chat.learned_text(F.col("segments")).alias("said")) \
        .withColumn("turns", chat.turns_of(F.col("whole"))).select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
            F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
            F.length("whole").cast("long").alias("formatted_chars"))


def check_documents(docs: DataFrame, current: Column) -> DataFrame:
    """Manifest of ``docs``, and whether each row's ``current`` text still belongs to it."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    now = manifest.leaf_digest(*(current if c == "text" else F.col(c) for c in columns))
    proven = manifest.manifest(docs.select(*columns, now.alias("now")), columns, keep=["doc_id", "now"])
    return proven.select("doc.doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
                         manifest.folded_root(F.col("doc.now"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
