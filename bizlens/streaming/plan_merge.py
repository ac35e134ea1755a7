"""Current plan per customer, kept up to date by merging batches of plan changes.

History and current tables are bucketed by customer (``customer_id mod
BUCKETS``). A batch adds its distinct rows to the history under its own
batch id, then recomputes the current rows of only the buckets it touched
and overwrites those bucket partitions. Re-sent rows change nothing (the
current row and the distinct-row count are functions of the set of rows),
an older late row never replaces a newer state, and a replayed batch
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.lifecycle import state_as_of
from bizlens.sources.tables import SCHEMAS
from bizlens.streaming.batches import (
    job_dir, read_batches, run_to_end, start_continuous, stream_table,
)

BUCKETS = 16
CURRENT = T.StructType([T.StructField("customer_id", T.LongType()),
                        T.StructField("plan_id", T.IntegerType()),
                        T.StructField("start_date", T.DateType()),
                        T.StructField("n_changes", T.LongType())])

CURRENT_PLAN_SQL = """
WITH r AS (SELECT DISTINCT * FROM plan_changes
           WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL)
SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id,
       max(start_date) AS start_date, count(*) AS n_changes
FROM r GROUP BY customer_id
"""


class PlanMerger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = os.path.join(root, "history")
        self.current = os.path.join(root, "current")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw plan-change rows (replay-safe)."""
        rows = (batch.dropna(how="any").dropDuplicates()
                .withColumn("bucket", (F.col("customer_id") % BUCKETS).cast("int")))
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(self.history))
        hist_schema = T.StructType(list(SCHEMAS["plan_changes"].fields)
                                   + [T.StructField("bucket", T.IntegerType())])
        touched = rows.select("bucket").distinct()
        hist = (read_batches(self.spark, self.history, hist_schema, batch_id)
                .join(touched, "bucket", "left_semi").drop("batch_id").dropDuplicates())
        last = state_as_of(hist, "customer_id", ["start_date", "plan_id"], [])
        counts = hist.groupBy("customer_id").agg(F.count("*").alias("n_changes"))
        current = last.join(counts, "customer_id").withColumn(
            "bucket", (F.col("customer_id") % BUCKETS).cast("int"))
        (current.select("customer_id", "plan_id", "start_date", "n_changes", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.current))

    def table(self) -> DataFrame:
        schema = T.StructType(list(CURRENT.fields) + [T.StructField("bucket", T.IntegerType())])
        try:
            df = self.spark.read.schema(schema).parquet(self.current)
        except Exception as error:  # nothing merged yet
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
            return self.spark.createDataFrame([], CURRENT)
        return df.select(*[f.name for f in CURRENT.fields])


def current_plan_merge(changes: DataFrame, root: str) -> DataFrame:
    """Merge every batch available now, stop, and return the current-plan table."""
    merger = PlanMerger(changes.sparkSession, root)
    run_to_end(changes, merger.merge, os.path.join(root, "checkpoint"))
    return merger.table()


def start_current_plan_merge(changes: DataFrame, root: str, every: str = "1 minute"):
    """Merge arriving batches continuously; returns (query, merger)."""
    merger = PlanMerger(changes.sparkSession, root)
    return start_continuous(changes, merger.merge, os.path.join(root, "checkpoint"), every), merger


def run_current_plan_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "subs_current_plan", base_dir)
    return current_plan_merge(stream_table(spark, base_dir, "plan_changes"), root)
