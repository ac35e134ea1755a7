"""Session (visit) analytics: funnels, drop-off and per-visit summaries.

A session's outcome (did it convert?) is a distinct list of converting
sessions built by a map-side-combined aggregate. It is joined to per-session,
per-item counts that are themselves aggregated before the join, so a very
long session (a crawler) shrinks to one row per item before any shuffle by
session and never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def converting_sessions(events: DataFrame, session: str, kind: str, convert_code: int) -> DataFrame:
    """Distinct non-null sessions with at least one ``convert_code`` event."""
    return (events.where((F.col(kind) == convert_code) & F.col(session).isNotNull())
            .select(session).distinct())


def funnel(events: DataFrame, items: DataFrame, session: str, item: str, kind: str,
           view_code: int = 1, add_code: int = 2, convert_code: int = 3) -> DataFrame:
    """Views, adds, abandoned and purchased adds per item.

    ``events`` are de-duplicated item events (kind in view/add) plus any
    converting events; ``items`` lists every item to report (zeros kept).
    An add is purchased when its session has a converting event anywhere;
    adds without a session are never purchased.
    Law: n_abandoned + n_purchased = n_cart_adds.
    """
    converted = converting_sessions(events, session, kind, convert_code).withColumn(
        "__converted", F.lit(True))
    per_session = (events.where(F.col(kind).isin(view_code, add_code))
                   .groupBy(session, item)
                   .agg(F.count_if(F.col(kind) == view_code).alias("n_views"),
                        F.count_if(F.col(kind) == add_code).alias("n_cart_adds")))
    flagged = per_session.join(converted, session, "left")
    per_item = (flagged.groupBy(item)
                .agg(F.sum("n_views").alias("n_views"),
                     F.sum("n_cart_adds").alias("n_cart_adds"),
                     F.sum(F.when(F.col("__converted"), F.col("n_cart_adds")).otherwise(0))
                     .alias("n_purchased")))
    out = items.join(per_item, item, "left")
    zero = F.lit(0).cast("bigint")
    return (out.withColumn("n_views", F.coalesce("n_views", zero))
            .withColumn("n_cart_adds", F.coalesce("n_cart_adds", zero))
            .withColumn("n_purchased", F.coalesce("n_purchased", zero))
            .withColumn("n_abandoned", F.col("n_cart_adds") - F.col("n_purchased")))


def step_dropoff(events: DataFrame, session: str, step: Column, goal: Column) -> DataFrame:
    """Sessions reaching ``step``, those of them never reaching ``goal``, and the percent.

    Both flags are ``bool_or`` per session (partial aggregation first).
    """
    per_session = (events.where(F.col(session).isNotNull()).groupBy(session)
                   .agg(F.bool_or(step).alias("__step"), F.bool_or(goal).alias("__goal")))
    totals = per_session.agg(
        F.count_if("__step").alias("n_step"),
        F.count_if(F.col("__step") & ~F.col("__goal")).alias("n_step_no_goal"))
    return totals.withColumn(
        "dropoff_pct",
        F.when(F.col("n_step") != 0, F.col("n_step_no_goal") * 100.0 / F.col("n_step")))


def session_summary(events: DataFrame, by: Sequence[str], ts: str, counts: Mapping[str, Column], item: Column,
                    order: Sequence[str]) -> DataFrame:
    """One row per session: when it ``started``, how many events meet each condition of ``counts``, and its items.

    ``items`` is an array of structs with the ``order`` columns and ``item``, in that order; events whose ``item`` is
    null are not listed. Sessions recorded in parts can be put together by :func:`merge_sessions`.
    """
    entry = F.when(item.isNotNull(), F.struct(*order, item.alias("item")))
    return events.groupBy(*by).agg(
        F.min(ts).alias("started"), *[F.count_if(c).alias(name) for name, c in counts.items()],
        F.array_sort(F.collect_list(entry)).alias("items"))


def merge_sessions(parts: DataFrame, by: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Summaries of :func:`session_summary` that share ``by``, as one row with all their events."""
    return parts.groupBy(*by).agg(
        F.min("started").alias("started"), *[F.sum(c).alias(c) for c in counts],
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))
