"""Events per clock hour and event type from the page-event stream.

Late rows count in their own hour: there is no watermark, and the stream's
de-duplication state remembers every event key so copies arriving in later
batches are dropped. Each batch appends per (hour, type, visit) counts of
its new events to a batch-partitioned table; the result sums them and
counts distinct visits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.streaming.batches import (
    job_dir, read_batches, run_to_end, start_continuous, stream_table, write_batch,
)

PARTIALS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                         T.StructField("event_type", T.IntegerType()),
                         T.StructField("visit_id", T.StringType()),
                         T.StructField("n", T.LongType())])

HOURLY_TRAFFIC_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS n_events,
       count(DISTINCT visit_id) AS n_visits
FROM (SELECT DISTINCT * FROM page_events) WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""


def _prepared(events: DataFrame, root: str):
    partials = os.path.join(root, "partials")

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz")
                               .alias("window_start"), "event_type", "visit_id").agg(
            F.count("*").alias("n"))
        write_batch(counts, partials, batch_id)

    def result() -> DataFrame:
        spark = events.sparkSession
        return read_batches(spark, partials, PARTIALS).groupBy("window_start", "event_type").agg(
            F.sum("n").cast("long").alias("n_events"),
            F.count_distinct("visit_id").alias("n_visits"))

    distinct = (events.where(F.col("event_time").isNotNull())
                .dropDuplicates()
                .select("visit_id", "sequence_number", "event_type", "event_time"))
    return distinct, apply, result


def hourly_traffic(events: DataFrame, root: str) -> DataFrame:
    """Process everything available now, stop, and return the hourly counts."""
    distinct, apply, result = _prepared(events, root)
    run_to_end(distinct, apply, os.path.join(root, "checkpoint"))
    return result()


def start_hourly_traffic(events: DataFrame, root: str, every: str = "1 minute"):
    """Keep the hourly counts current continuously; returns (query, result function)."""
    distinct, apply, result = _prepared(events, root)
    return start_continuous(distinct, apply, os.path.join(root, "checkpoint"), every), result


def run_hourly_traffic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "click_hourly", base_dir)
    return hourly_traffic(stream_table(spark, base_dir, "page_events"), root)
