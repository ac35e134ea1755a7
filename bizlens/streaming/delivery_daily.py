"""Daily delivered lines and revenue from the order-line stream joined to trips.

The trips are a cleaned static table (complete before results are read);
each micro-batch of lines is inner-joined to the delivered orders and its
per-date totals are written to a batch-partitioned table. Identical lines
are real items, so nothing is de-duplicated; a late line counts on its own
order date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.plans.delivery import clean_trips, price_of
from bizlens.sources import read_table
from bizlens.streaming.batches import (
    job_dir, read_batches, run_to_end, start_continuous, stream_table, write_batch,
)

PARTIALS = T.StructType([T.StructField("order_date", T.DateType()),
                         T.StructField("n", T.LongType()),
                         T.StructField("revenue", T.DecimalType(28, 2))])

DELIVERY_DAILY_SQL = """
WITH raw AS (SELECT DISTINCT * FROM courier_trips),
t AS (SELECT order_id,
        CASE WHEN pickup_time IS NULL OR lower(trim(pickup_time, ' \t\n\r')) IN ('', 'null') THEN NULL
             ELSE trim(pickup_time, ' \t\n\r') END AS p,
        CASE WHEN cancellation IS NULL OR lower(trim(cancellation, ' \t\n\r')) IN ('', 'null')
             THEN NULL ELSE 1 END AS c,
        CASE WHEN distance IS NULL OR lower(trim(distance, ' \t\n\r')) IN ('', 'null') THEN NULL
             ELSE regexp_replace(lower(distance), '\\s+', '', 'g') END AS d,
        CASE WHEN duration IS NULL OR lower(trim(duration, ' \t\n\r')) IN ('', 'null') THEN NULL
             ELSE regexp_replace(lower(duration), '\\s+', '', 'g') END AS u
      FROM raw),
ok AS (SELECT order_id FROM t
       WHERE c IS NULL AND p IS NOT NULL
         AND try_strptime(p, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         AND regexp_matches(p, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         AND (d IS NULL OR regexp_matches(d, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)(km)?$'))
         AND (u IS NULL OR regexp_matches(u, '^[+-]?[0-9]+(minutes|minute|mins|min)?$')))
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS n_delivered_lines,
       CAST(sum(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 ELSE 0 END) AS DECIMAL(18,2)) AS revenue
FROM pizza_lines WHERE order_id IN (SELECT order_id FROM ok) AND order_time IS NOT NULL
GROUP BY 1
"""


def _prepared(lines: DataFrame, trips: DataFrame, root: str):
    spark = lines.sparkSession
    partials = os.path.join(root, "partials")
    delivered = clean_trips(trips).where("delivered").select("order_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = batch.join(delivered, "order_id", "left_semi").where(
            F.col("order_time").isNotNull())
        daily = done.groupBy(F.to_date("order_time").alias("order_date")).agg(
            F.count("*").alias("n"), F.sum(price_of("pizza_id")).cast("decimal(28,2)")
            .alias("revenue"))
        write_batch(daily.coalesce(1), partials, batch_id)

    def result() -> DataFrame:
        return read_batches(spark, partials, PARTIALS).groupBy("order_date").agg(
            F.sum("n").cast("long").alias("n_delivered_lines"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"))

    return apply, result


def delivery_daily(lines: DataFrame, trips: DataFrame, root: str) -> DataFrame:
    """Process every line available now, stop, and return the daily totals."""
    apply, result = _prepared(lines, trips, root)
    run_to_end(lines, apply, os.path.join(root, "checkpoint"))
    return result()


def start_delivery_daily(lines: DataFrame, trips: DataFrame, root: str,
                         every: str = "1 minute"):
    """Keep the daily totals current continuously; returns (query, result function)."""
    apply, result = _prepared(lines, trips, root)
    return start_continuous(lines, apply, os.path.join(root, "checkpoint"), every), result


def run_delivery_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "delivery_daily", base_dir)
    return delivery_daily(stream_table(spark, base_dir, "pizza_lines"),
                          read_table(spark, base_dir, "courier_trips"), root)
