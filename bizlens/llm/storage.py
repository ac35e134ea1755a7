"""Intermediate tables and model files in the folder that driver and executors share.

Everything lands below ``spark.checkpoint.dir``. A stored table cuts lineage the
way a reliable checkpoint does: a lost executor costs a re-read, not a re-run.
Files that workers memory-map need that folder mounted as a file system on every
machine; :func:`mounted` turns its address into such a path or says why not.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a fresh, not yet existing folder in the shared storage."""
    return f"{shared_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each query as soon as it has ended.

    For queries that run once and leave what they found in the shared folder.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mounted(address: str) -> str:
    """File-system path of ``address``; only ``file:`` addresses and plain paths have one."""
    parts = urlparse(address)
    if parts.scheme not in ("", "file"):
        raise ValueError(
            f"{address} cannot be memory-mapped: spark.checkpoint.dir must be a folder that is "
            "mounted on the driver and on every executor")
    return unquote(parts.path) if parts.scheme else address


def new_mounted_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder, created, that every worker can open by path."""
    path = mounted(new_folder(spark, name))
    os.makedirs(path)
    return path


def write_whole(path: str, data) -> None:
    """Write ``data`` (bytes or an array) to ``path`` in one step.

    A repeated or speculative task replaces the file by an equal one, so readers
    never see a part of it.
    """
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as out:
        out.write(memoryview(data).cast("B") if len(data) else b"")
    os.replace(draft, path)
