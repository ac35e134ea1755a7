"""Visits that ended with an unpaid cart, kept current from the page-event stream.

Each batch adds what it says about its visits: the latest time, whether anything was bought, and the products
added. These merge in any order and any number of times (a maximum, an "or" and a set), so copies, late events,
replayed batches and restarts change nothing in the end, and no batch reads what earlier ones wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.plans.click import ADD_TO_CART, PURCHASE, product_pages
from bizlens.sources import read_table, write_table
from bizlens.streaming.batches import job_dir, read_batches, run_to_end, start_continuous, stream_table, write_batch

PARTIALS = T.StructType([T.StructField("visit_id", T.StringType()), T.StructField("cookie_id", T.StringType()),
                         T.StructField("last_event_time", T.TimestampNTZType()), T.StructField("bought", T.BooleanType()),
                         T.StructField("product_ids", T.ArrayType(T.IntegerType()))])

CART_REMINDERS_SQL = """
WITH v AS (SELECT DISTINCT user_id, cookie_id FROM visitors WHERE user_id IS NOT NULL)
SELECT user_id, visit_id, max(event_time) AS last_event_time,
       list_sort(list(DISTINCT product_id) FILTER (event_type = 2 AND product_id IS NOT NULL)) AS product_ids
FROM page_events JOIN v USING (cookie_id) LEFT JOIN page_catalog USING (page_id)
GROUP BY user_id, visit_id
HAVING count(*) FILTER (event_type = 3) = 0 AND count(*) FILTER (event_type = 2 AND product_id IS NOT NULL) > 0
"""


class CartReminders:
    """What the stream has said so far about every visit, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, visitors: DataFrame, catalog: DataFrame):
        self.spark, self.partials, self.visitors = spark, os.path.join(root, "partials"), visitors
        self.pages = product_pages(catalog).select("page_id", "product_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch says about its visits."""
        kind = F.col("event_type")
        said = batch.where("visit_id is not null").join(self.pages, "page_id", "left").groupBy("visit_id", "cookie_id").agg(
            F.max("event_time").alias("last_event_time"), F.coalesce(F.bool_or(kind == PURCHASE), F.lit(False)).alias("bought"),
            F.collect_set(F.when(kind == ADD_TO_CART, F.col("product_id"))).alias("product_ids"))
        write_batch(said, self.partials, batch_id)

    def reminders(self) -> DataFrame:
        """Users and their visits with a cart that nobody paid for, as of now."""
        owners = self.visitors.where("user_id is not null and cookie_id is not null").select("user_id", "cookie_id").distinct()
        visits = read_batches(self.spark, self.partials, PARTIALS).join(owners, "cookie_id").groupBy("user_id", "visit_id").agg(
            F.max("last_event_time").alias("last_event_time"), F.bool_or("bought").alias("bought"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("product_ids")))).alias("product_ids"))
        return visits.where(~F.col("bought") & (F.size("product_ids") > 0)).drop("bought")


def cart_reminders(events: DataFrame, visitors: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Process everything available now, stop, and return the reminders; a later call goes on from there."""
    state = CartReminders(events.sparkSession, root, visitors, catalog)
    run_to_end(events, state.apply, os.path.join(root, "checkpoint"))
    return state.reminders()


def start_cart_reminders(events: DataFrame, visitors: DataFrame, catalog: DataFrame, root: str, every: str = "1 minute"):
    """Keep the reminders current continuously; returns (query, state), where ``state.reminders()`` reads them."""
    state = CartReminders(events.sparkSession, root, visitors, catalog)
    return start_continuous(events, state.apply, os.path.join(root, "checkpoint"), every), state


def run_cart_reminders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the table ``click_cart_reminders`` up to date."""
    found = cart_reminders(stream_table(spark, base_dir, "page_events"), read_table(spark, base_dir, "visitors"),
                           read_table(spark, base_dir, "page_catalog"), job_dir(spark, "click_cart_reminders", base_dir))
    return write_table(found, "click_cart_reminders")
