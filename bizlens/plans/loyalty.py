"""Loyalty programme: spend, visits, favourites, join-date neighbours and points.

Domain tables (built by the caller from whatever order system feeds them):

* ``sales``   - ``customer_id, order_date, product_id``; one row per item sold,
  repeated rows are separate sales.
* ``menu``    - ``product_id, product_name, price (decimal), bonus (boolean)``;
  ``bonus`` marks the product that earns double points.
* ``members`` - ``customer_id, join_date``.

Scale notes: sales meet the menu in a join on product id (Spark broadcasts
the menu when its size allows; otherwise a shuffle join). Rankings by date
are built from per-(customer, date) counts, so a customer with very many
sales contributes one row per distinct date to any window, never one row
per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions import points
from bizlens.operators.lifecycle import tag_since
from bizlens.operators.metrics import keep_max, top_n

POINTS_PER_UNIT = 10          # points per unit of price
BONUS_MULTIPLIER = 2          # bonus product, and any product in the first week after joining
FIRST_WEEK_DAYS = 6           # days 0..6 after joining earn the multiplier
PROMO_CUTOFF = dt.date(1999, 2, 1)   # promotion counts sales strictly before this date


def priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with product name, price and bonus flag (inner join on product)."""
    return sales.join(menu.select("product_id", "product_name", "price", "bonus"), "product_id")


def _points(doubled: Column) -> Column:
    return points("price", POINTS_PER_UNIT, [(doubled, BONUS_MULTIPLIER)]).cast("decimal(20,2)")


def customer_summary(sales: DataFrame, menu: DataFrame) -> DataFrame:
    s = priced(sales, menu)
    return s.groupBy("customer_id").agg(
        F.sum("price").cast("decimal(18,2)").alias("spend"),
        F.count_distinct("order_date").alias("visit_days"),
        F.sum(_points(F.col("bonus"))).cast("decimal(20,2)").alias("points"))


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    s = priced(sales, menu)
    firsts = s.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    on_first = s.join(firsts, ["customer_id"]).where(F.col("order_date") == F.col("first_date"))
    return on_first.select("customer_id", "first_date", "product_id", "product_name").distinct()


def top_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = priced(sales, menu).groupBy("product_id", "product_name").agg(
        F.count("*").alias("n_sales"))
    best = top_n(counts, [F.col("n_sales").desc(), F.col("product_name").asc_nulls_last(),
                          F.col("product_id").asc()], 1, "__rank")
    return best.select("product_id", "product_name", "n_sales")


def favourites(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = priced(sales, menu).groupBy("customer_id", "product_id", "product_name").agg(
        F.count("*").alias("n_sales"))
    return keep_max(counts, "n_sales", by=["customer_id"]).select(
        "customer_id", "product_id", "product_name", "n_sales")


def join_neighbours(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Products bought on the last date before and the first date after joining."""
    s = priced(sales, menu).join(members.select("customer_id", "join_date"), "customer_id")
    dates = s.groupBy("customer_id").agg(
        F.max(F.when(F.col("order_date") < F.col("join_date"), F.col("order_date"))).alias("b"),
        F.min(F.when(F.col("order_date") > F.col("join_date"), F.col("order_date"))).alias("a"))
    sides = dates.select("customer_id", F.expr(
        "stack(2, 'before', b, 'after', a) AS (side, order_date)")).where(
        F.col("order_date").isNotNull())
    return (s.join(sides, ["customer_id", "order_date"])
            .select("customer_id", "side", "order_date", "product_id", "product_name").distinct())


def member_rank(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with a Y/N member flag and the date rank among the customer's member sales."""
    tagged = tag_since(priced(sales, menu), members, "customer_id", "order_date", "join_date", "is_member", "ranking")
    return tagged.select("customer_id", "order_date", "product_name", F.col("price").cast("decimal(18,2)").alias("price"),
                         F.when(F.col("is_member"), "Y").otherwise("N").alias("member"), "ranking")


def pre_join_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    s = priced(sales, menu).join(members.select("customer_id", "join_date"), "customer_id")
    before = s.where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.count("*").alias("n_items"), F.sum("price").cast("decimal(18,2)").alias("spend"))


def promo_points(sales: DataFrame, menu: DataFrame, members: DataFrame,
                 cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """Members' points before ``cutoff``: double in days 0..6 after joining or for the bonus
    product; the multipliers do not stack."""
    s = priced(sales, menu).join(members.select("customer_id", "join_date"), "customer_id")
    s = s.where(F.col("order_date") < F.lit(cutoff))
    d = F.datediff("order_date", "join_date")
    first_week = (d >= 0) & (d <= FIRST_WEEK_DAYS)
    return s.groupBy("customer_id").agg(F.sum(_points(first_week | F.col("bonus"))).cast("decimal(20,2)").alias("points"))


def program_effect(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Visits and spending of members before and after joining, beside customers who never joined.

    A visit is a customer's day with sales. Days between visits add up to the time from a
    customer's first to last visit, so their mean needs no ordering of visits.
    """
    days = priced(sales, menu).where("customer_id is not null and order_date is not null") \
        .groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("price", F.lit(0))).alias("spend"))
    phase = F.when(F.col("join_date").isNull(), "never") \
        .when(F.col("order_date") < F.col("join_date"), "before").otherwise("member")
    per = days.join(members.select("customer_id", "join_date"), "customer_id", "left") \
        .groupBy(phase.alias("phase"), "customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("n").alias("n"), F.sum("spend").alias("spend"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("days"))
    out = per.groupBy("phase").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("visits").alias("n_visits"), F.sum("n").alias("n_items"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"), F.sum("days").alias("days"))
    gaps = F.col("n_visits") - F.col("n_customers")
    return out.select(
        "phase", "n_customers", "n_visits", "n_items", "spend",
        (F.col("n_items") / F.col("n_visits")).alias("items_per_visit"),
        (F.col("spend").cast("double") / F.col("n_visits")).alias("spend_per_visit"),
        F.when(gaps > 0, F.col("days") / gaps).alias("avg_days_between"))
