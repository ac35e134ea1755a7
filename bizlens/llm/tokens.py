"""Encoding texts with a public tokenizer: flat token files for training, and length statistics.

Token files hold the ids of all documents one after the other, as unsigned 16-bit or
32-bit integers in little-endian order, in one file per part of the documents in
ascending id order. Beside each lie 64-bit offsets of its documents and their ids.
``parts.json`` gives the number of tokens before each part, so that a trainer can map the
files and address any token of the corpus.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bizlens.llm.storage import new_mounted_folder, write_whole

#: White space as the tokenizers define it, then a word; or white space that ends the text.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Pieces whose ids a worker remembers; it begins afresh beyond that.
REMEMBERED = 1 << 20
#: Stands for a null document id in the file of ids.
NO_ID = -(1 << 63)


class Encoder(dict):
    """Ids of texts under a tokenizer file, as packed integers.

    A byte-level tokenizer that splits texts at white space before it merges gives a word the
    same ids wherever it stands. So texts are cut before white space and each distinct
    piece is encoded once; this dictionary maps pieces to their ids. Other tokenizers get
    whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        before = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and before.get("type") == "ByteLevel"
                         and before.get("use_regex", True) and not before.get("add_prefix_space", True)
                         and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec["added_tokens"]))
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array(self.kind, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the whole ``text``; null is an empty text."""
        if len(self) > REMEMBERED:
            self.clear()
        pieces = PIECE.findall(text or "") if self.by_piece else [text] if text else []
        ids = b"".join(map(self.__getitem__, pieces))
        if not self.by_piece:
            self.clear()
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it lasts from task to task."""
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> str:
    """Encode every row of ``docs`` in ascending id order; returns the folder of the files.

    ``end_id`` follows each document. A null or empty text is that id alone. Rows with a null
    id come first; rows that share an id follow each other in the order of their texts.
    Further columns are not read. Without rows there are no parts.
    """
    folder = new_mounted_folder(docs.sparkSession, "tokens")
    ordered = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(tokenizer), TaskContext.get().partitionId()
        width = array(own.kind).itemsize
        end, path = array(own.kind, [end_id]).tobytes(), f"{folder}/{part:06d}"
        draft, ids, sizes = f"{path}.{uuid.uuid4().hex}", [], []
        with open(draft, "wb") as out:
            for batch in batches:
                ids += (i if (i := x.as_py()) is not None else NO_ID for x in batch.column(0))
                for text in batch.column(1):
                    sizes.append(out.write(own.encode(text.as_py()) + end) // width)
        if not sizes:
            os.remove(draft)
            return
        os.replace(draft, f"{path}.tokens")
        write_whole(f"{path}.offsets", np.concatenate([[0], np.cumsum(sizes)]).astype("<u8"))
        write_whole(f"{path}.documents", np.array(ids, "<i8"))
        yield pa.record_batch({"part": [part], "tokens": [sum(sizes)], "width": [width]})

    parts = sorted(ordered.mapInArrow(write, "part long, tokens long, width long").collect())
    starts = accumulate((p.tokens for p in parts), initial=0)
    write_whole(f"{folder}/parts.json", json.dumps(
        [{"file": f"{p.part:06d}", "start": start, "tokens": p.tokens, "bytes_per_id": p.width}
         for p, start in zip(parts, starts)]).encode())
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``, each part mapped by one task.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` with the end
    id, and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    with open(f"{folder}/parts.json", "rb") as file:
        parts = json.load(file)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i.as_py()] for batch in batches for i in batch.column(0)):
            path = f"{folder}/{part['file']}"
            tokens = np.memmap(f"{path}.tokens", f"<u{part['bytes_per_id']}", "r")
            offsets = np.fromfile(f"{path}.offsets", "<u8").astype(np.int64)
            ids = np.fromfile(f"{path}.documents", "<i8")
            sums = [zlib.crc32(tokens[lo:hi].astype("<u4").tobytes()) for lo, hi in zip(offsets, offsets[1:])]
            yield pa.record_batch([pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + part["start"]),
                                   pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Number of documents of every encoded length: ``length, n_docs``. Null and empty texts have length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        width = array(own.kind).itemsize
        for batch in batches:
            yield pa.record_batch({"length": [len(own.encode(t.as_py())) // width for t in batch.column(0)]})

    return docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "length long") \
        .groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def context_totals(lengths: DataFrame) -> DataFrame:
    """What every context limit keeps, exactly, from a length histogram.

    For each ``length`` that occurs: ``n_docs`` of that length, ``docs_at_least`` and
    ``tokens_at_least`` (documents no shorter, and their tokens), ``quantile`` (share of documents no
    longer) and ``truncated_total``, the tokens left when documents are cut to that length.
    These are suffix sums over the histogram, which has at most one row per distinct length.
    """
    later = Window.orderBy(F.desc("length"))
    every = Window.partitionBy()
    tokens = F.col("length") * F.col("n_docs")
    return (lengths.withColumn("docs_at_least", F.sum("n_docs").over(later))
            .withColumn("tokens_at_least", F.sum(tokens).over(later))
            .withColumn("quantile", 1 - (F.col("docs_at_least") - F.col("n_docs")) / F.nullif(F.sum("n_docs").over(every), F.lit(0)))
            .withColumn("truncated_total", F.sum(tokens).over(every) - F.col("tokens_at_least")
                        + F.col("length") * F.col("docs_at_least")))


def limit_totals(lengths: DataFrame, limits: DataFrame, limit_col: str = "length") -> DataFrame:
    """The row of :func:`context_totals` for each distinct context limit, whether or not a document has that length.

    A limit joins the histogram as a length of no documents, so its sums are those of the next longer
    length. Null limits have no row; without documents, ``quantile`` is null.
    """
    asked = limits.select(F.col(f"`{limit_col}`").cast("long").alias("length")).where("length is not null").distinct()
    every = lengths.unionByName(asked.withColumn("n_docs", F.lit(0).cast("long"))) \
        .groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    return context_totals(every).join(asked, "length", "left_semi")
