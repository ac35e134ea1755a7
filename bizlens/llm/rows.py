"""Passing texts to Arrow functions beside the columns that stay with their row."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Bytes of rows that pass to a worker at a time. Each batch is held several times over, in Spark and in the worker.
BATCH_BYTES = 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on passes rows to Arrow functions ``BATCH_BYTES`` at a time."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")
    return docs


def release_memory() -> None:
    """Give memory of past batches back to the system, as a worker stays alive between its tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the C library keeps what numpy has freed
        trim(0)


def gathered(texts: Iterable[str | None], characters: int) -> Iterator[list[str | None]]:
    """Texts in lists of about ``characters`` together; a longer text is the last of its list."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "") + 1
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def beside(docs: DataFrame, text_col: str, keep: Sequence[str] | None,
           judge: Callable[[Iterable[str | None]], Iterator[tuple[int, list]]], columns: str) -> DataFrame:
    """Rows ``doc`` (a struct of the ``keep`` columns, or of all) with further ``columns`` from ``judge``.

    ``judge`` gets a task's texts one after the other and yields, for one or more texts at a
    time, how many it is done with and an array of each column for them. Columns of
    ``docs`` can have any names, as they stay inside ``doc``.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))).alias("doc")
    rows = in_small_batches(docs).select(kept, F.col(f"`{text_col}`").alias("text"))
    names = ["doc", *(c.split()[0] for c in _split(columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []

        def texts():
            for batch in batches:
                waiting.append(batch.column(0))
                yield from (t.as_py() for t in batch.column(1))

        for n, arrays in judge(texts()):
            taken = []
            while n:
                taken.append(waiting[0][:n])
                n -= len(taken[-1])
                waiting[:1] = [rest] if len(rest := waiting[0][len(taken[-1]):]) else []
            yield pa.record_batch([pa.concat_arrays(taken), *map(pa.array, arrays)], names)
        release_memory()

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, {columns}")


def _split(columns: str) -> list[str]:
    """Column declarations of a schema text, apart from commas inside a nested type."""
    depth, parts = 0, [""]
    for c in columns:
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            parts.append("")
        else:
            parts[-1] += c
    return [p.strip() for p in parts]
