"""Data-quality audits: key reconciliation and facts dated before their dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_keys(left: DataFrame, lkey: str, right: DataFrame, rkey: str) -> DataFrame:
    """Distinct non-null keys per side, in both, and on one side only (one row).

    Each side is reduced to its distinct keys before the full outer join, so
    the join moves one row per key, not per fact row.
    """
    lk = left.where(F.col(lkey).isNotNull()).select(F.col(lkey).alias("__k")).distinct() \
        .withColumn("__l", F.lit(True))
    rk = right.where(F.col(rkey).isNotNull()).select(F.col(rkey).alias("__k")).distinct() \
        .withColumn("__r", F.lit(True))
    both = lk.join(rk, "__k", "full")
    return both.agg(
        F.count_if(F.col("__l").isNotNull()).alias("n_left"),
        F.count_if(F.col("__r").isNotNull()).alias("n_right"),
        F.count_if(F.col("__l").isNotNull() & F.col("__r").isNotNull()).alias("n_both"),
        F.count_if(F.col("__l").isNotNull() & F.col("__r").isNull()).alias("n_left_only"),
        F.count_if(F.col("__l").isNull() & F.col("__r").isNotNull()).alias("n_right_only"))


def dated_before(facts: DataFrame, ts: str, created: str) -> DataFrame:
    """Facts whose ``ts`` precedes ``created``, split by same or earlier calendar month."""
    early = F.col(ts).cast("timestamp_ntz") < F.col(created)
    same = (F.year(ts) == F.year(created)) & (F.month(ts) == F.month(created))
    return facts.agg(F.count_if(early).alias("n_early"),
                     F.count_if(early & same).alias("n_same_month"),
                     F.count_if(early & ~same).alias("n_earlier_month"))
