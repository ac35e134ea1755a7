"""Writing result tables.

Outputs are Parquet datasets below the shared folder (``spark.checkpoint.dir``)
registered in the session catalog, so later questions can read them by name.
Each write lands in a fresh version folder and the name is then pointed at
it, so a rerun replaces the table without duplicates, a failed run never
leaves a half-written table behind the name, and no earlier files are
deleted (old versions can be removed by whoever manages the storage).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import table_path


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                database: str | None = None) -> DataFrame:
    """Write ``df`` as named table ``[database.]name`` and return it read back.

    The data lands in the shared folder, so every executor and later sessions
    see the same files; the returned DataFrame reads those files, which also
    cuts the lineage of whatever produced ``df``.
    """
    spark = df.sparkSession
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    path = version_path(spark, qualified)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)
    return spark.table(qualified)


def add_periods(df: DataFrame, name: str, period: str) -> DataFrame:
    """Add ``df`` to the growing table ``name``, in place of what it held for the same periods.

    Every call stores its rows as a load of its own, and the session view ``name`` shows each
    ``period`` as of its latest load. So no stored file is changed, and a failed run leaves
    the table as it was. Returns the rows just stored.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    load = f"t{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/load={load}")
    stored = spark.read.parquet(path)
    latest = stored.groupBy(period).agg(F.max("load").alias("load"))
    stored.join(latest, [period, "load"], "left_semi").select(*df.columns).createOrReplaceTempView(name)
    return stored.where(F.col("load") == load).select(*df.columns)


def version_path(spark: SparkSession, qualified: str) -> str:
    """A new, unused folder for one version of table ``qualified``."""
    return f"{table_path(spark, qualified.replace('.', '/'))}/{uuid.uuid4().hex}"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view ``name`` for SQL users; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def stored_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder once and read it back.

    Later steps read it instead of computing it again, a lost executor costs a re-read, and the planner
    knows its size.
    """
    spark = df.sparkSession
    path = version_path(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
