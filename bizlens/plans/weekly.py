"""Weekly sales: clean pre-aggregated slices, shares, sizes and before/after impact.

Raw input is ``weekly_raw``: sales slices per week (Monday as ``d/M/yy``
text), region, platform, segment code and customer type; several slices may
share a week and dimensions, so every row counts.

Scale notes: parsing and enrichment are one narrow projection. Every report
is a single grouped aggregate (combined map-side) whose output is small.
Before/after comparisons first reduce the rows to one total per week date,
so their range logic runs over a few hundred rows however large the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import decode, round_ratio_half_up, weekday_name
from bizlens.functions.dates import day_block_week, parse_day_month_yy
from bizlens.functions.text import clean_text
from bizlens.operators.metrics import pivot_share, ratio_summary, with_share
from bizlens.operators.periods import (
    before_after, before_after_by_year, iso_week_monday, missing_periods,
)
from bizlens.sources import read_table, write_table

BASELINE = dt.date(2020, 6, 15)      # the change date the comparisons are built around
WINDOWS = (4, 12)                    # weeks compared on each side
# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"

CLEAN_COLUMNS = ["week_date", "iso_week", "day_block_week", "month_number", "calendar_year",
                 "region", "platform", "segment", "age_band", "demographic", "customer_type",
                 "transactions", "sales", "avg_transaction"]
RAW_COLUMNS = ["week_date", "region", "platform", "segment", "customer_type", "transactions",
               "sales"]


def split_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean enriched rows, quarantined raw rows whose week date does not parse)."""
    parsed = raw.select(*RAW_COLUMNS, parse_day_month_yy("week_date").alias("__d"))
    bad = parsed.where(F.col("__d").isNull()).select(*RAW_COLUMNS)
    good = parsed.where(F.col("__d").isNotNull())
    segment = F.coalesce(clean_text("segment"), F.lit(UNKNOWN))
    clean = good.select(
        F.col("__d").alias("week_date"),
        F.weekofyear("__d").alias("iso_week"),
        day_block_week("__d").alias("day_block_week"),
        F.month("__d").alias("month_number"),
        F.year("__d").alias("calendar_year"),
        "region", "platform", segment.alias("segment"),
        decode(F.substring(segment, -1, 1), AGE_BANDS, UNKNOWN).alias("age_band"),
        decode(F.substring(segment, 1, 1), DEMOGRAPHICS, UNKNOWN).alias("demographic"),
        "customer_type", "transactions", "sales",
        round_ratio_half_up("sales", "transactions", 2).alias("avg_transaction"))
    return clean, bad


def clean(raw: DataFrame) -> DataFrame:
    return split_clean(raw)[0]


def weekday(c: DataFrame) -> DataFrame:
    return c.groupBy(weekday_name("week_date").alias("weekday_name")).agg(
        F.count("*").alias("n_rows"))


def missing_weeks(c: DataFrame) -> DataFrame:
    return missing_periods(c, "iso_week", 1, 52, "week_number")


def txns_by_year(c: DataFrame) -> DataFrame:
    return c.groupBy("calendar_year").agg(
        F.sum("transactions").cast("bigint").alias("total_transactions"),
        F.sum("sales").cast("bigint").alias("total_sales"), F.count("*").alias("n_rows"))


def region_month(c: DataFrame) -> DataFrame:
    return c.groupBy("region", "calendar_year", "month_number").agg(
        F.sum("sales").cast("bigint").alias("total_sales"))


def platform_totals(c: DataFrame) -> DataFrame:
    """Rows, transactions and sales per platform (the count asked for beside the row count)."""
    return c.groupBy("platform").agg(
        F.count("*").alias("n_rows"),
        F.sum("transactions").cast("bigint").alias("total_transactions"),
        F.sum("sales").cast("bigint").alias("total_sales"))


def platform_share(c: DataFrame) -> DataFrame:
    return pivot_share(c, ["calendar_year", "month_number"], "platform", ["Retail", "Shopify"],
                       "sales", ["retail_pct", "shopify_pct"])


def demographic_share(c: DataFrame) -> DataFrame:
    return pivot_share(c, ["calendar_year"], "demographic", ["Couples", "Families", UNKNOWN],
                       "sales", ["couples_pct", "families_pct", "unknown_pct"])


def contribution(c: DataFrame) -> DataFrame:
    retail = c.where(F.col("platform") == "Retail").groupBy("age_band", "demographic").agg(
        F.sum("sales").cast("bigint").alias("retail_sales"))
    return with_share(retail, "retail_sales", "contrib_pct", bounded=True)


def txn_size(c: DataFrame) -> DataFrame:
    return ratio_summary(c, "sales", "transactions", ["calendar_year", "platform"],
                         names=("mean_of_row_avgs", "ratio_of_sums"))


def week_totals(raw: DataFrame) -> DataFrame:
    """Sales per parsed week date.

    Raw slices are first summed per date text (combined map-side), so the
    date parsing runs once per distinct text instead of once per row, and
    everything downstream works on a few hundred rows. Texts that do not
    parse are left out, as in the clean table.
    """
    by_text = raw.groupBy("week_date").agg(F.sum("sales").alias("sales"))
    parsed = by_text.select(parse_day_month_yy("week_date").alias("week_date"), "sales")
    return parsed.groupBy("week_date").agg(F.sum("sales").alias("sales"))


def impact(raw: DataFrame, baseline: dt.date = BASELINE, windows=WINDOWS) -> DataFrame:
    """Sales in the n weeks before and from ``baseline`` (the baseline week is after)."""
    return before_after(week_totals(raw), "week_date", "sales", baseline, windows)


def impact_by_year(raw: DataFrame, baseline: dt.date = BASELINE, windows=WINDOWS) -> DataFrame:
    """The same comparison around the Monday of the baseline's ISO week in every year."""
    week = baseline.isocalendar()[1]
    out = before_after_by_year(week_totals(raw), "week_date", "sales",
                               lambda year: iso_week_monday(year, week), windows)
    return out.select("calendar_year", "weeks", "sales_before", "sales_after", "change",
                      "change_pct")


def impact_areas(raw: DataFrame, baseline: dt.date = BASELINE, weeks: int = 12) -> DataFrame:
    """The change of sales around ``baseline`` per platform, region, segment and customer type.

    Within each of these areas, rank 1 is the value with the heaviest loss in percent.
    """
    areas = ["platform", "region", "segment", "customer_type"]
    offset = F.datediff("week_date", F.lit(baseline))
    near = clean(raw).where((offset >= -7 * weeks) & (offset < 7 * weeks))
    slices = near.groupBy("week_date", *areas).agg(F.sum("sales").alias("sales"))
    pairs = ", ".join(f"'{a}', {a}" for a in areas)
    long = slices.select("week_date", "sales", F.expr(f"stack({len(areas)}, {pairs}) AS (area, value)"))
    out = before_after(long, "week_date", "sales", baseline, [weeks], by=["area", "value"]).drop("weeks")
    rank = F.rank().over(Window.partitionBy("area").orderBy(F.col("change_pct").asc_nulls_last()))
    return out.withColumn("impact_rank", F.when(F.col("change_pct").isNotNull(), rank))


# ---------------------------------------------------------------------------
# (spark, base_dir) entry points

def _clean(spark, base_dir):
    return clean(read_table(spark, base_dir, "weekly_raw"))


def run_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table partitioned by calendar_year, and the quarantine."""
    good, bad = split_clean(read_table(spark, base_dir, "weekly_raw"))
    write_table(bad, "weekly_quarantine")
    # Contiguous week ranges per task: few files per year, a busy year split by region.
    laid_out = good.repartitionByRange("week_date", "region", "platform")
    return write_table(laid_out, "weekly_sales_clean", partition_by=["calendar_year"]).select(
        *CLEAN_COLUMNS)


def run_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday(_clean(spark, base_dir))


def run_missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_weeks(_clean(spark, base_dir))


def run_txns_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns_by_year(_clean(spark, base_dir))


def run_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_month(_clean(spark, base_dir))


def run_platform_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_totals(_clean(spark, base_dir))


def run_platform_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_share(_clean(spark, base_dir))


def run_demographic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return demographic_share(_clean(spark, base_dir))


def run_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return contribution(_clean(spark, base_dir))


def run_txn_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return txn_size(_clean(spark, base_dir))


def run_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact(read_table(spark, base_dir, "weekly_raw"))


def run_impact_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_by_year(read_table(spark, base_dir, "weekly_raw"))


def run_impact_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_areas(read_table(spark, base_dir, "weekly_raw"))
