"""Streaming jobs: equal to the batch answer, exact across batches, replays and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from bizlens.sources.tables import SCHEMAS
from bizlens.streaming import hourly_traffic, plan_merge


def _catalog(spark):
    return spark.createDataFrame([(3, "Leaf", "Tea", 1), (4, "Bean", "Coffee", 2)],
                                 SCHEMAS["page_catalog"])


def test_plan_merge_replay_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="plans-")
    merger = plan_merge.PlanMerger(spark, root)
    d = dt.date

    def batch(rows):
        return spark.createDataFrame(rows, SCHEMAS["plan_changes"])

    merger.merge(batch([(1, 0, d(2020, 1, 1)), (1, 1, d(2020, 1, 8)), (2, 0, d(2020, 3, 1))]), 0)
    merger.merge(batch([(1, 3, d(2020, 6, 1)), (2, None, d(2020, 3, 9))]), 1)
    merger.merge(batch([(1, 3, d(2020, 6, 1)), (1, 2, d(2020, 2, 1))]), 2)  # re-sent + late
    merger.merge(batch([(1, 3, d(2020, 6, 1)), (1, 2, d(2020, 2, 1))]), 2)  # replayed batch
    got = {r.customer_id: (r.plan_id, r.start_date, r.n_changes) for r in merger.table().collect()}
    assert got == {1: (3, d(2020, 6, 1), 4), 2: (0, d(2020, 3, 1), 1)}


def test_continuous_hourly_traffic_and_plan_merge(spark):
    work = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(work, "events")
    t = dt.datetime(2020, 2, 1, 9, 15)
    spark.createDataFrame([("v1", "c1", 3, 1, 1, t), ("v1", "c1", 3, 1, 1, t),
                           ("v2", "c2", 3, 1, 1, t + dt.timedelta(hours=1))],
                          SCHEMAS["page_events"]).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["page_events"]).parquet(src)
    query, result = hourly_traffic.start_hourly_traffic(stream, os.path.join(work, "h"), "1 second")
    query.processAllAvailable()
    query.stop()
    assert sorted((r.window_start.hour, r.n_events, r.n_visits) for r in result().collect()) == [
        (9, 1, 1), (10, 1, 1)]
    plans = os.path.join(work, "plans")
    spark.createDataFrame([(1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8))],
                          SCHEMAS["plan_changes"]).write.parquet(plans)
    changes = spark.readStream.schema(SCHEMAS["plan_changes"]).parquet(plans)
    query, merger = plan_merge.start_current_plan_merge(changes, os.path.join(work, "m"),
                                                        "1 second")
    query.processAllAvailable()
    query.stop()
    assert [(r.customer_id, r.plan_id, r.n_changes) for r in merger.table().collect()] == [
        (1, 1, 2)]
