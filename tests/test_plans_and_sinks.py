"""Plan shape of every batch query, and the table writers."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from bizlens.plans import click, delivery
from bizlens.sources import write_table
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = click.run_purchase_rate(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "ReadSchema: struct<visit_id:string,event_type:int>" in plan
    assert "PushedFilters: [IsNotNull(visit_id)]" in plan


def test_write_table_rerun_replaces(spark):
    df = spark.range(5).withColumn("d", F.lit("2020-01-01").cast("date"))
    write_table(df, "sink_check", partition_by=["d"])
    again = write_table(df, "sink_check", partition_by=["d"])
    assert again.count() == 5
    assert spark.table("sink_check").count() == 5


def test_ratings_insert_by_name(spark):
    rows = spark.createDataFrame([(1, 20, 7, 3)], "runner_rating int, duration_min int, "
                                                   "runner_id int, order_id long")
    first = delivery.store_ratings(spark, rows).collect()
    assert [(r.order_id, r.runner_id, r.duration_min, r.runner_rating) for r in first] == [
        (3, 7, 20, 1)]
    second = delivery.store_ratings(spark, rows).collect()
    assert len(second) == 1
    assert os.path.basename(spark.conf.get("spark.checkpoint.dir")).startswith("bizlens-test")
