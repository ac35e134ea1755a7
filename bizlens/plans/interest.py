"""Interest metrics: clean monthly audience metrics, audit keys, measure coverage.

Raw input is ``interest_raw`` (monthly metrics per interest, months written
``MM-yyyy`` or ``MM-yy``, ids as text, some rows without id or month) and
``interest_map`` (the interest catalogue).

Scale notes: cleaning is a narrow projection. Key audits reduce both sides
to distinct ids before joining. Coverage is a per-interest aggregate
followed by a histogram over month counts (at most one row per month in the
data), so the running share runs over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_month_year
from bizlens.functions.text import clean_text, is_missing_text
from bizlens.operators.ordered import with_dense_rank
from bizlens.operators.periods import coverage_cutoff, period_coverage
from bizlens.operators.quality import dated_before, reconcile_keys
from bizlens.sources import read_table, write_table

THRESHOLD_PCT = 90.0
#: Only null and blank text counts as absent here; any other text has to parse.
BLANK = ("",)
METRICS = ["composition", "index_value", "ranking", "percentile_ranking"]
CLEAN_COLUMNS = ["month", "interest_id", *METRICS]


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw rows with ``month`` (null when missing or unparseable), ``__id`` and parse flags."""
    id_text = clean_text("interest_id", BLANK)
    id_value = F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint"))
    no_month = is_missing_text("month_year", BLANK)
    month = parse_month_year("month_year")
    return raw.select(
        "*", F.when(~no_month, month).alias("month"),
        id_value.alias("__id"), id_text.isNull().alias("__no_id"),
        ((~no_month & month.isNull())
         | (id_text.isNotNull() & id_value.isNull())).alias("__bad"))


def split_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined raw rows). Rows without an id are removed, not quarantined."""
    p = _parsed(raw).where(~F.col("__no_id"))
    good = p.where(~F.col("__bad")).select("month", F.col("__id").alias("interest_id"), *METRICS)
    bad = p.where(F.col("__bad")).select(*raw.columns)
    return good, bad


def clean(raw: DataFrame) -> DataFrame:
    return split_clean(raw)[0]


def row_counts(raw: DataFrame) -> DataFrame:
    """Rows before and after removing rows without an interest id (one row)."""
    p = _parsed(raw)
    return p.agg(F.count("*").alias("n_rows_before"),
                 F.count_if(~F.col("__no_id")).alias("n_rows_after"))


def rows_by_month(raw: DataFrame) -> DataFrame:
    return _parsed(raw).groupBy("month").agg(F.count("*").alias("n_rows"))


def null_months(raw: DataFrame) -> DataFrame:
    p = _parsed(raw)
    return p.agg(
        F.count_if(F.col("month").isNull()).alias("null_month_before"),
        F.count_if(F.col("month").isNull() & ~F.col("__no_id")).alias("null_month_after"),
        F.count("*").alias("n_rows_before"),
        F.count_if(~F.col("__no_id")).alias("n_rows_after"))


def key_audit(raw: DataFrame, imap: DataFrame) -> DataFrame:
    keys = reconcile_keys(clean(raw), "interest_id", imap, "id")
    rows = imap.select(F.count("*")).scalar()
    return keys.select(F.col("n_left").alias("n_metric_ids"), F.col("n_right").alias("n_map_ids"),
                       "n_both", F.col("n_left_only").alias("n_metrics_only"),
                       F.col("n_right_only").alias("n_map_only"), rows.alias("n_map_rows"))


def joined(raw: DataFrame, imap: DataFrame) -> DataFrame:
    c = clean(raw).where(F.col("month").isNotNull())
    m = imap.select(F.col("id").alias("interest_id"), "interest_name", "interest_summary",
                    "created_at", "last_modified")
    return c.join(m, "interest_id").select(
        "month", "interest_id", "interest_name", "interest_summary", "created_at",
        "last_modified", *METRICS)


def lookup(raw: DataFrame, imap: DataFrame, interest_id: int | None = None) -> DataFrame:
    """All dated metrics of one interest with its details; of the smallest id if none is given."""
    rows = joined(raw, imap)
    wanted = F.lit(interest_id) if interest_id is not None else rows.select(F.min("interest_id")).scalar()
    return rows.where(F.col("interest_id") == wanted)


def top_by_month(raw: DataFrame, imap: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` interests of highest composition in each month, and in how many months each is among them.

    An interest's composition in a month is the highest of its rows there. Equal ones share a rank and leave no
    gap, so a month can have more than ``n`` rows.
    """
    per = joined(raw, imap).groupBy("month", "interest_id", "interest_name").agg(
        F.max("composition").alias("composition"))
    best = with_dense_rank(per, ["month"], "composition", "composition_rank").where(F.col("composition_rank") <= n)
    return best.withColumn("n_top_months", F.count(F.lit(1)).over(Window.partitionBy("interest_id")))


def created_audit(raw: DataFrame, imap: DataFrame) -> DataFrame:
    return dated_before(joined(raw, imap), "month", "created_at")


def _dated(raw: DataFrame) -> DataFrame:
    return clean(raw).where(F.col("month").isNotNull())


def coverage(raw: DataFrame) -> DataFrame:
    return period_coverage(_dated(raw), "interest_id", "month")


def cumulative(raw: DataFrame, threshold: float = THRESHOLD_PCT) -> DataFrame:
    out = coverage_cutoff(coverage(raw), "n_months", threshold)
    return out.select("n_months", "n_interests", "cumulative_pct", "is_threshold")


def removal(raw: DataFrame, threshold: float = THRESHOLD_PCT) -> DataFrame:
    t = cumulative(raw, threshold).where("is_threshold").select(F.max("n_months")).scalar()
    cov = coverage(raw)
    per_rows = _dated(raw).groupBy("interest_id").agg(F.count("*").alias("n_rows"))
    below = cov.join(per_rows, "interest_id").where(F.col("n_months") < t)
    return below.agg(F.count("*").alias("n_interests_removed"),
                     F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows_removed")
                     ).select(t.cast("bigint").alias("threshold"), "n_interests_removed",
                              "n_rows_removed")


# ---------------------------------------------------------------------------
# (spark, base_dir) entry points

def _raw(spark, base_dir):
    return read_table(spark, base_dir, "interest_raw")


def _map(spark, base_dir):
    return read_table(spark, base_dir, "interest_map")


def run_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table, its quarantine and the before/after row counts."""
    raw = _raw(spark, base_dir)
    good, bad = split_clean(raw)
    write_table(row_counts(raw), "interest_clean_counts")
    write_table(bad, "interest_quarantine")
    return write_table(good, "interest_clean")


def run_rows_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_by_month(_raw(spark, base_dir))


def run_null_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_months(_raw(spark, base_dir))


def run_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_audit(_raw(spark, base_dir), _map(spark, base_dir))


def run_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return joined(_raw(spark, base_dir), _map(spark, base_dir))


def run_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup(_raw(spark, base_dir), _map(spark, base_dir))


def run_top_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by_month(_raw(spark, base_dir), _map(spark, base_dir))


def run_created_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return created_audit(_raw(spark, base_dir), _map(spark, base_dir))


def run_full_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage(_raw(spark, base_dir))


def run_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative(_raw(spark, base_dir))


def run_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    return removal(_raw(spark, base_dir))
