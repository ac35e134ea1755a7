"""Retail baskets: totals, members, product hierarchy shares, penetration and item sets.

Raw input is ``basket_lines`` (one row per product line of a transaction;
repeated scans and re-sent copies occur) and the fixed ``product_catalog``
(18 products in segments and categories).

Scale notes: every question reduces lines to products or transactions with
map-side-combined aggregates before anything else; the catalogue is joined
after that reduction (the planner broadcasts it by size). Shares use scalar
subqueries for grand totals. Exact percentiles keep one counter per
distinct transaction value (integer money, so bounded by its range), and
an approximate variant uses mergeable sketches.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import pct, round_ratio_half_up
from bizlens.operators.baskets import basket_sets, commonest_sets, frequent_itemsets, sets_held_often
from bizlens.operators.cleaning import task_count
from bizlens.operators.metrics import (
    approx_quantiles, entity_summary, histogram_between, keep_max, quantiles, top_n, with_share,
)
from bizlens.operators.metrics import penetration as share_of_entities
from bizlens.sources import read_table, write_table
from bizlens.sources.sinks import add_periods, stored_step

MIN_SUPPORT = 0.01
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")

INGEST_COLUMNS = ["txn_id", "prod_id", "product_name", "segment_name", "category_name", "qty",
                  "price", "discount", "member", "start_txn_time", "gross", "discount_value"]


def _gross():
    return (F.col("qty").cast("bigint") * F.col("price"))


def _discount_value():
    """qty * price * discount / 100 as an exact decimal."""
    return (_gross().cast("decimal(20,0)") * F.col("discount") / 100).cast("decimal(20,4)")


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("product_id").alias("prod_id"), "product_name", "segment_name",
                          "category_name")


# ---------------------------------------------------------------------------
# ingest

def split_lines(lines: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines with catalogue fields and money, invalid raw lines).

    Valid: transaction and product present, product in the catalogue,
    qty > 0, price >= 0 and discount within 0..100. Repeats are kept.
    """
    cat = _catalog(catalog).withColumn("__known", F.lit(True))
    joined = lines.join(cat, "prod_id", "left")
    ok = (F.col("txn_id").isNotNull() & F.col("prod_id").isNotNull()
          & F.coalesce(F.col("__known"), F.lit(False)) & (F.col("qty") > 0)
          & (F.col("price") >= 0) & F.col("discount").between(0, 100))
    flagged = joined.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    gross = _gross().cast("decimal(18,2)")
    valid = flagged.where("__ok").select(
        "txn_id", "prod_id", "product_name", "segment_name", "category_name", "qty", "price",
        "discount", "member", "start_txn_time", gross.alias("gross"),
        (gross * F.col("discount") / 100).cast("decimal(18,4)").alias("discount_value"))
    invalid = flagged.where(~F.col("__ok")).select(*lines.columns)
    return valid, invalid


# ---------------------------------------------------------------------------
# whole-table and per-transaction figures

def totals(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum(_gross()).cast("decimal(18,2)").alias("gross_revenue"),
        F.sum(_discount_value()).cast("decimal(20,4)").alias("total_discount"),
        F.count_distinct("txn_id").alias("n_txns"))


def monthly_report(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, transactions and member share per month for the shop and each category, segment and product.

    Transactions are counted from lines that lie side by side: a line counts for a group if the line before it in the
    same transaction is of another one. So no task keeps a table of transactions. Lines are first added up per
    transaction, day and product, so that an id that very many lines share is a few rows when its lines come together.
    """
    names = ["category_name", "segment_name", "prod_id"]
    levels = ["all", "category", "segment", "product"]
    n_tasks = task_count(lines)
    valid = split_lines(lines, catalog)[0].withColumn("day", F.to_date("start_txn_time")).where("day is not null")
    bought = valid.repartition(n_tasks, "txn_id", "day").groupBy("txn_id", "day", *names).agg(
        F.sum("qty").alias("qty"), F.sum("gross").alias("gross"), F.sum("discount_value").alias("discount"),
        F.bool_or("member").alias("member"))
    txns = bought.withColumn("month", F.trunc("day", "month")).drop("day").repartition(n_tasks, "month", "txn_id")
    in_order = Window.partitionBy("month", "txn_id").orderBy(*names)
    group = F.struct(*names)
    lined_up = txns.withColumns({
        "__last": F.lag(group).over(in_order),
        "__last_member": F.last(F.when(F.col("member"), group), ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1))})

    def is_first(last, n):
        """Whether the first ``n`` names differ from those of the ``last`` line, if there is one."""
        return reduce(or_, [~F.col(c).eqNullSafe(F.col(last)[c]) for c in names[:n]], F.col(last).isNull())

    products = lined_up.groupBy("month", *names).agg(
        *[F.sum(c).alias(c) for c in ("qty", "gross", "discount")],
        *[F.count_if(is_first("__last", n)).alias(f"{level}_txns") for n, level in enumerate(levels)],
        *[F.count_if(F.col("member") & is_first("__last_member", n)).alias(f"{level}_members")
          for n, level in enumerate(levels)])
    sums = products.groupingSets([["month", *names[:n]] for n in range(4)], "month", *names).agg(
        F.grouping_id().alias("__without"), *[F.sum(c).alias(c) for c in products.columns if c not in ("month", *names)])

    def of_level(value):
        """One bit of ``__without`` stands for each of the three names that a level leaves out."""
        return F.when(F.col("__without") == 7, value("all")).when(F.col("__without") == 3, value("category")) \
            .when(F.col("__without") == 1, value("segment")).otherwise(value("product"))

    per = sums.select(
        "month", of_level(F.lit).alias("level"), *names, F.col("qty").alias("total_qty"),
        F.col("gross").cast("decimal(18,2)").alias("gross_revenue"),
        F.col("discount").cast("decimal(20,4)").alias("total_discount"),
        of_level(lambda level: F.col(f"{level}_txns")).alias("n_txns"),
        of_level(lambda level: F.col(f"{level}_members")).alias("__members"))
    shop = Window.partitionBy("month")  # one row per product and group above it

    def of_shop(c):
        return pct(c, F.max(F.when(F.col("level") == "all", F.col(c))).over(shop))

    return per.select(
        "month", "level", *names, "total_qty", "gross_revenue", "total_discount", "n_txns",
        (F.col("gross_revenue").cast("double") / F.col("n_txns")).alias("avg_txn_revenue"),
        pct("__members", "n_txns").alias("member_pct"), of_shop("gross_revenue").alias("revenue_pct"),
        of_shop("n_txns").alias("penetration_pct"))


def basket_size(lines: DataFrame) -> DataFrame:
    agg = entity_summary(lines.where(F.col("txn_id").isNotNull() & F.col("prod_id").isNotNull()), ["txn_id"],
                         {"n": F.count_distinct("prod_id")}, {"n_txns": F.count("*"), "__s": F.sum("n")})
    return agg.select("n_txns", (F.col("__s") / F.col("n_txns")).cast("double").alias(
        "avg_products"), round_ratio_half_up("__s", "n_txns").alias("avg_products_rounded"))


def _txn_gross(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(F.sum(_gross()).alias("gross")))


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    return quantiles(_txn_gross(lines), "gross", QUARTILES, QUARTILE_NAMES)


def revenue_histogram(lines: DataFrame, low: int = 0, high: int = 1000, bins: int = 20) -> DataFrame:
    """Transactions by gross revenue in ``bins`` equal bins, with one bin below ``low`` and one from ``high`` on.

    Empty bins are listed. ``high - low`` has to be a multiple of ``bins``.
    """
    counts = histogram_between(_txn_gross(lines), "gross", low, high, bins)
    up_to = Window.orderBy("bin")  # over the bins, whose number is given
    return counts.select(
        "bin", F.col("lower").alias("from_gross"), F.col("upper").alias("to_gross"), F.col("n").alias("n_txns"),
        pct("n", F.sum("n").over(Window.partitionBy())).alias("pct"),
        pct(F.sum("n").over(up_to), F.sum("n").over(Window.partitionBy())).alias("cumulative_pct"))


def quartiles_approx(lines: DataFrame) -> DataFrame:
    return approx_quantiles(_txn_gross(lines), "gross", QUARTILES, QUARTILE_NAMES)


def discount_per_txn(lines: DataFrame) -> DataFrame:
    per = (lines.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
           .agg(F.sum(_discount_value()).alias("d")))
    return per.agg(F.count("*").alias("n_txns"), F.avg("d").cast("double").alias("avg_discount"))


def member_split(lines: DataFrame) -> DataFrame:
    rows = lines.where(F.col("txn_id").isNotNull())
    total = rows.select(F.count_distinct("txn_id")).scalar()
    per = rows.groupBy("member").agg(F.count_distinct("txn_id").alias("n_txns"),
                                     F.count("*").alias("n_lines"))
    return per.select("member", "n_txns", pct(F.col("n_txns"), total).alias("pct"), "n_lines")


def member_revenue(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("txn_id", "member").agg(F.sum(_gross()).alias("g"))
    return per.groupBy("member").agg(F.count("*").alias("n_txns"),
                                     F.avg("g").cast("double").alias("avg_gross"))


# ---------------------------------------------------------------------------
# product hierarchy

def _product_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("prod_id").agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum(_gross()).cast("bigint").alias("gross_revenue"),
        F.sum(_discount_value()).alias("total_discount"))


def _known_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return _product_totals(lines).join(_catalog(catalog), "prod_id")


def top_products(lines: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    per = _product_totals(lines).where(F.col("prod_id").isNotNull())
    best = top_n(per, [F.col("gross_revenue").desc(), F.col("prod_id").asc()], n, "revenue_rank")
    names = _catalog(catalog).select("prod_id", "product_name")
    return best.join(names, "prod_id", "left").select("revenue_rank", "prod_id", "product_name",
                                                      "gross_revenue")


def level_totals(lines: DataFrame, catalog: DataFrame, *levels: str) -> DataFrame:
    per = _known_products(lines, catalog)
    return per.groupBy(*levels).agg(
        F.sum("total_qty").cast("bigint").alias("total_qty"),
        F.sum("gross_revenue").cast("bigint").alias("gross_revenue"),
        F.sum("total_discount").cast("decimal(20,4)").alias("total_discount"))


def leaders(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    per = _known_products(lines, catalog)
    best = keep_max(per, "total_qty", by=[level])
    return best.select(level, "prod_id", "product_name", "total_qty")


def product_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    per = _known_products(lines, catalog).select("prod_id", "product_name", "segment_name",
                                                 "gross_revenue")
    out = with_share(with_share(per, "gross_revenue", "segment_pct", within=["segment_name"],
                                bounded=True), "gross_revenue", "overall_pct", bounded=True)
    return out.select("prod_id", "product_name", "segment_name", "gross_revenue", "segment_pct",
                      "overall_pct")


def segment_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    per = level_totals(lines, catalog, "category_name", "segment_name").select(
        "category_name", "segment_name", "gross_revenue")
    out = with_share(with_share(per, "gross_revenue", "category_pct", within=["category_name"],
                                bounded=True), "gross_revenue", "overall_pct", bounded=True)
    return out.select("category_name", "segment_name", "gross_revenue", "category_pct",
                      "overall_pct")


def category_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    per = level_totals(lines, catalog, "category_name").select("category_name", "gross_revenue")
    return with_share(per, "gross_revenue", "overall_pct", bounded=True)


def penetration(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Transactions that bought each product, and their percent of all transactions, whatever those hold."""
    per = share_of_entities(lines.where("txn_id is not null"), "txn_id", "prod_id",
                            where=F.col("prod_id").isNotNull() & (F.col("qty") >= 1))
    names = _catalog(catalog).select("prod_id", "product_name")
    return per.join(names, "prod_id", "left").select(
        "prod_id", "product_name", "n_txns", "penetration_pct")


# ---------------------------------------------------------------------------
# item sets

def _baskets(lines: DataFrame) -> DataFrame:
    return basket_sets(lines.where(F.col("qty") >= 1), "txn_id", "prod_id")


def cross_sell(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules from the products in a basket to one more, for all sets of products in enough baskets.

    ``confidence`` is the share of baskets with the first products that also hold the offered one, and ``lift`` how
    many times that is the offered product's share of all baskets.
    """
    baskets = stored_step(_baskets(lines))
    n_baskets = baskets.count()
    sets = stored_step(sets_held_often(baskets, min_support * n_baskets))
    rules = sets.where(F.size("items") > 1).select("items", "n_txns", F.explode("items").alias("offer")).select(
        F.array_remove("items", F.col("offer")).alias("basket_items"), "offer", "n_txns")
    held = sets.select(F.col("items").alias("basket_items"), F.col("n_txns").alias("n_held"))
    offered = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("offer"), F.col("n_txns").alias("n_offer"))
    confidence = F.col("n_txns") / F.col("n_held")
    return rules.join(held, "basket_items").join(offered, "offer").select(
        "basket_items", "offer", "n_txns", (F.col("n_txns") / F.lit(n_baskets)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_offer") / F.lit(n_baskets))).alias("lift"))


def top_triples(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    best = commonest_sets(_baskets(lines), "txn_id", 3).withColumnRenamed("items", "itemset")
    names = _catalog(catalog).select("prod_id", "product_name")
    out = best.select(*[F.col("itemset")[i].alias(f"prod_{i + 1}") for i in range(3)], "n_txns")
    for i in (1, 2, 3):
        named = names.select(F.col("prod_id").alias(f"prod_{i}"),
                             F.col("product_name").alias(f"name_{i}"))
        out = out.join(named, f"prod_{i}", "left")
    return out.select("prod_1", "prod_2", "prod_3", "name_1", "name_2", "name_3", "n_txns")


def exact_triples(lines: DataFrame) -> DataFrame:
    b = _baskets(lines).where(F.size("items") == 3)
    counts = b.groupBy("items").agg(F.count("*").alias("n_txns"))
    best = keep_max(counts, "n_txns")
    return best.select(*[F.col("items")[i].alias(f"prod_{i + 1}") for i in range(3)], "n_txns")


def frequent_sets(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    return frequent_itemsets(_baskets(lines), "txn_id", min_support, 3)


# ---------------------------------------------------------------------------
# (spark, base_dir) entry points

def _lines(spark, base_dir):
    return read_table(spark, base_dir, "basket_lines")


def _cat(spark, base_dir):
    return read_table(spark, base_dir, "product_catalog")


def run_ingest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid lines partitioned by transaction date, and the quarantine."""
    valid, invalid = split_lines(_lines(spark, base_dir), _cat(spark, base_dir))
    write_table(invalid, "basket_lines_quarantine")
    # Contiguous time ranges per task: few files per date, busy dates split by transaction.
    dated = (valid.repartitionByRange("start_txn_time", "txn_id")
             .withColumn("txn_date", F.to_date("start_txn_time")))
    return write_table(dated, "basket_lines_clean", partition_by=["txn_date"]).select(
        *INGEST_COLUMNS)


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals(_lines(spark, base_dir))


def run_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the months of these lines to the stored report ``retail_monthly_report``; returns their rows."""
    return add_periods(monthly_report(_lines(spark, base_dir), _cat(spark, base_dir)),
                       "retail_monthly_report", "month")


def run_basket_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_size(_lines(spark, base_dir))


def run_revenue_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_quartiles(_lines(spark, base_dir))


def run_revenue_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_histogram(_lines(spark, base_dir))


def run_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return quartiles_approx(_lines(spark, base_dir))


def run_discount_per_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return discount_per_txn(_lines(spark, base_dir))


def run_member_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_split(_lines(spark, base_dir))


def run_member_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_revenue(_lines(spark, base_dir))


def run_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(_lines(spark, base_dir), _cat(spark, base_dir))


def run_segment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return level_totals(_lines(spark, base_dir), _cat(spark, base_dir), "category_name",
                        "segment_name")


def run_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return level_totals(_lines(spark, base_dir), _cat(spark, base_dir), "category_name")


def run_segment_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaders(_lines(spark, base_dir), _cat(spark, base_dir), "segment_name")


def run_category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaders(_lines(spark, base_dir), _cat(spark, base_dir), "category_name")


def run_product_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_share(_lines(spark, base_dir), _cat(spark, base_dir))


def run_segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_share(_lines(spark, base_dir), _cat(spark, base_dir))


def run_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_share(_lines(spark, base_dir), _cat(spark, base_dir))


def run_penetration(spark: SparkSession, base_dir: str) -> DataFrame:
    return penetration(_lines(spark, base_dir), _cat(spark, base_dir))


def run_top_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_triples(_lines(spark, base_dir), _cat(spark, base_dir))


def run_exact_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_triples(_lines(spark, base_dir))


def run_frequent_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_sets(_lines(spark, base_dir))


def run_cross_sell(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_sell(_lines(spark, base_dir))
