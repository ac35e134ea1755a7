"""Running totals, dense ranks and as-of lookups over rows in order, however many of them share a key.

Rows are range-partitioned by key and order, so a key with a large share of them is split over many tasks. Each
task works within its slice of a key, and a slice that continues one of an earlier partition takes over what was
reached there. What is carried over is one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.sinks import stored_step


def running(df: DataFrame, by: Sequence[str], order: Sequence[Column], sums: Mapping[str, Column] = {},
            latest: Mapping[str, Column] = {}) -> DataFrame:
    """Add running values up to and including each row within ``by``, in ``order``.

    ``sums`` adds up numbers (null counts as 0), and ``latest`` keeps the last value that isn't null. Rows equal in
    ``order`` follow each other in any order, but all columns agree on it. Null keys form a group like others.
    """
    keys = F.struct(*(F.col(c) for c in by)) if by else F.struct(F.lit(0).alias("all"))
    first = [F.col(c).asc_nulls_first() for c in by]
    ranged = df.repartitionByRange(*first, *order).withColumn("__part", F.spark_partition_id())
    slices = Window.partitionBy("__part", *by).orderBy(*order)
    so_far = slices.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored_step(ranged.withColumns(
        {"__place": F.row_number().over(slices)}
        | {name: F.coalesce(F.sum(value).over(so_far), F.lit(0)) for name, value in sums.items()}
        | {name: F.last(value, ignorenulls=True).over(so_far) for name, value in latest.items()}))

    # A slice that continues is the first of its partition, and what it continues is the last of an earlier one.
    reached = [*sums, *latest]
    ends = local.groupBy("__part").agg(F.max_by(F.struct(keys.alias("__key"), *reached), F.struct(keys, "__place")).alias("last"),
                                       F.min(keys).alias("first"))
    last = ends.select("__part", F.lit(1).alias("__side"), "last.*")
    opening = ends.select("__part", F.lit(0).alias("__side"), F.col("first").alias("__key"))
    before = Window.partitionBy("__key").orderBy("__part", "__side").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.unionByName(opening, allowMissingColumns=True).select(
        "__part", "__side", "__key", *[F.sum(name).over(before).alias(f"__before_{name}") for name in sums],
        *[F.last(name, ignorenulls=True).over(before).alias(f"__before_{name}") for name in latest]).where("__side = 0")
    same = F.col("__key").eqNullSafe(keys)
    return local.join(F.broadcast(carried), "__part").select(
        *df.columns,
        *[(F.col(name) + F.when(same & F.col(f"__before_{name}").isNotNull(), F.col(f"__before_{name}")).otherwise(0)).alias(name)
          for name in sums],
        *[F.coalesce(name, F.when(same, F.col(f"__before_{name}"))).alias(name) for name in latest])


def with_dense_rank(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Rank rows within ``by`` from the highest ``value``; equal ones share a rank and the next takes the next number.

    Only distinct values are counted and put in order; the rows look up their rank. Nulls come last.
    """
    ranked = running(df.select(*by, value).distinct(), by, [F.col(value).desc_nulls_last()], {out: F.lit(1)})
    ranked = ranked.select(*[F.col(c).alias(f"__{c}") for c in (*by, value)], F.col(out).cast("int").alias(out))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*by, value)]
    return df.join(ranked, same).select(*df.columns, out)


def nearest_events(events: DataFrame, anchors: DataFrame, by: Sequence[str], ts: str, anchor: str,
                   after: bool = False, inclusive: bool = True) -> DataFrame:
    """The events closest before (or ``after``) each anchor within ``by``: their columns and ``anchor``.

    ``anchors`` can have any number of rows per key. Events of equal time are all kept; with ``inclusive``, those at
    the anchor itself count. Anchors without such an event, and rows with a null key or time, are left out.
    """
    times = events.where(F.col(ts).isNotNull()).select(*by, F.col(ts).alias("__at")).distinct()
    wanted = anchors.where(F.col(anchor).isNotNull()).select(*by, F.col(anchor).alias("__at")).distinct()
    line = times.withColumn("__event", F.col("__at")).unionByName(wanted, allowMissingColumns=True)
    at, is_anchor = F.col("__at"), F.col("__event").isNull()
    found = running(line, by, [at.desc() if after else at.asc(), is_anchor.asc() if inclusive else is_anchor.desc()],
                    latest={"__near": F.col("__event")})
    near = found.where(is_anchor & F.col("__near").isNotNull()).select(
        *by, F.col("__near").alias(ts), F.col("__at").alias(anchor))
    return events.join(near, [*by, ts]).select(*events.columns, anchor)


def as_of(df: DataFrame, states: DataFrame, by: Sequence[str], at: str, since: str, values: Sequence[str],
          order: Sequence[str] = (), sums: Mapping[str, str] = {}) -> DataFrame:
    """Each row of ``df`` with the ``values`` of the latest state that began at or before its time ``at``.

    ``states`` has any number of rows per key; of those that begin together the highest values count, and those
    without a time never hold. Rows before the first state, or without a time, get nulls. On the way, ``sums``
    adds up columns of ``df`` (by the names of their running totals), with rows of equal time in the given ``order``.
    """
    begun = states.where(F.col(since).isNotNull()).groupBy(*by, F.col(since).alias("__at")).agg(
        F.max(F.struct(*values)).alias("__state"))
    rows = df.select(*by, F.col(at).alias("__at"), F.struct(*df.columns).alias("__row"))
    line = [F.col("__at").asc_nulls_first(), F.col("__row").isNotNull().asc(),
            *[F.col("__row")[c].asc_nulls_first() for c in order]]
    found = running(rows.unionByName(begun, allowMissingColumns=True), by, line,
                    {name: F.col("__row")[c] for name, c in sums.items()}, {"__held": F.col("__state")})
    return found.where("__row is not null").select("__row.*", *sums, *[F.col("__held")[v].alias(v) for v in values])
