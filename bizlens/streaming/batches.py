"""Shared plumbing for the streaming jobs: sources, checkpoints and batch partitions."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.session import shared_dir
from bizlens.sources.tables import SCHEMAS, table_file


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` below ``base_dir`` as a file stream with its declared schema.

    A table stored as one Parquet file is watched through its folder with a
    file-name filter; a table stored as a folder of files is watched directly.
    """
    path = table_file(base_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[name])
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source: its checkpoint and its tables."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "bizlens_streams", f"{job}-{tag}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into partition ``batch_id`` (replacing it on a replay)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 up_to: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` (optionally only batches ``<= up_to``).

    Before the first batch has been written the result is empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as error:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], full)
    return df.where(F.col("batch_id") <= up_to) if up_to is not None else df


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def start_continuous(stream: DataFrame, handler, checkpoint: str, every: str = "1 minute"):
    """Run ``handler`` on a micro-batch every ``every`` until stopped; returns the query.

    Uses the same checkpoint and state tables as :func:`run_to_end`, so a
    job can switch between scheduled and continuous runs.
    """
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
