"""State logs and entity lifecycles.

A state log holds one row per change; a row holds until the entity's next
row. ``transitions`` attaches the next row in the entity's journey order
from a range-partitioned lookup, not a window over all of the entity's rows. ``state_as_of`` takes the last row at a cutoff with
``max(struct(order..., value...))``, an aggregate that combines map-side, so
a hot entity never gathers its rows into one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def transitions(df: DataFrame, key: str, order: Sequence[str], state: str | Sequence[str], ts: str,
                prefix: str = "next_", merged: bool = False) -> DataFrame:
    """Add the next row's state and time, and whole days until it (null at the end).

    With ``merged``, rows that repeat the state before them are dropped first, so that each row is a whole stay in
    a state. The next row comes from :func:`with_next`, so an entity with a very long
    history does not sort in one task.
    """
    states = [state] if isinstance(state, str) else list(state)
    rows = collapse(df, key, order, states) if merged else df
    nxt = with_next(rows, key, order, list(dict.fromkeys([*states, ts])), prefix)
    return nxt.withColumn("days_held", F.datediff(F.col(f"{prefix}{ts}"), F.col(ts)))


def state_as_of(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                cutoff: Column | None = None, first: bool = False) -> DataFrame:
    """Each entity's last (or ``first``) row in ``order``, optionally among rows passing ``cutoff``."""
    rows = df.where(cutoff) if cutoff is not None else df
    pick = F.min if first else F.max
    last = pick(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
    agg = rows.groupBy(key).agg(last.alias("__last"))
    return agg.select(key, *[F.col(f"__last.{c}").alias(c)
                             for c in list(dict.fromkeys(list(order) + list(values)))])


def first_after(anchors: DataFrame, events: DataFrame, key: str, anchor: str, ts: str,
                out: str, inclusive: bool = True) -> DataFrame:
    """Per entity, the earliest event time at (or strictly after) its anchor time.

    Anchors hold one row per entity; entities without a qualifying event drop.
    """
    cond = F.col(ts) >= F.col(anchor) if inclusive else F.col(ts) > F.col(anchor)
    return (anchors.join(events.select(key, ts), key).where(cond)
            .groupBy(key, anchor).agg(F.min(ts).alias(out)))


def tag_since(events: DataFrame, anchors: DataFrame, key: str, ts: str, anchor: str, flag: str, rank: str) -> DataFrame:
    """Say which events are at or after the anchor of their ``key``, and rank only those by time.

    ``flag`` is false before the anchor and for keys without one. Events of equal time share a ``rank`` and leave a
    gap after it; events before the anchor have none. Ranks come from counts per ``ts``, which should therefore repeat,
    as dates do. ``anchors`` holds one row per key.
    """
    tagged = events.join(anchors.select(key, anchor), key, "left") \
        .withColumn(flag, F.coalesce(F.col(ts) >= F.col(anchor), F.lit(False))).drop(anchor)
    counts = tagged.where(flag).groupBy(key, ts).agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(key, ts, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + 1).cast("int").alias("__rank"))
    return tagged.join(ranks, [key, ts], "left").withColumn(rank, F.when(F.col(flag), F.col("__rank"))).drop("__rank")


def ordered_index(df: DataFrame, key: str, order: Sequence[str], out: str = "__idx") -> DataFrame:
    """Number each row 1, 2, ... within its ``key`` in ``order``, safely for hot keys.

    Rows are range-partitioned by (key, order), so one key holding a large
    share of the rows is split over many tasks. Each task numbers its slice
    of a key; the slice is then shifted by the row count of the same key in
    earlier partitions, taken with a window over one row per (key,
    partition). No task ever holds more than its range partition. Rows equal
    in key and order get distinct, arbitrary consecutive numbers.

    The numbered slices are checkpointed (reliably, to the shared
    ``spark.checkpoint.dir``) because both the slice sizes and the rows read
    them: without the cut, each reader would recompute the whole input and
    its range shuffle, and nested uses would multiply that work.
    """
    from bizlens.session import shared_dir

    shared_dir(df.sparkSession)
    cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(F.col(key).asc_nulls_first(), *cols).withColumn(
        "__part", F.spark_partition_id())
    local = ranged.withColumn("__local", F.row_number().over(
        Window.partitionBy("__part", key).orderBy(*cols))).checkpoint()
    sizes = local.groupBy(key, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(key).alias("__k"), F.col("__part").alias("__p"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    cond = [local[key].eqNullSafe(offsets["__k"]), local["__part"] == offsets["__p"]]
    joined = local.join(offsets, cond).drop("__k", "__p")
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__part", "__local", "__offset")


def with_neighbour(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                   prefix: str = "next_", step: int = 1) -> DataFrame:
    """Attach ``values`` of the next row in ``order`` within ``key`` (of the previous one if ``step`` is -1).

    Rows are range-partitioned by (key, order), so a hot key spreads over many
    tasks, and each task looks within its slice of a key. Only the outermost
    row of a slice can have its neighbour in the partition beside it, where
    that is the outermost row again; these rows, one per partition, are
    broadcast. Among rows equal in ``order``, any one can be the neighbour.
    Rows without a neighbour get nulls. Starts a job that checkpoints the rows.
    """
    from bizlens.session import shared_dir

    shared_dir(df.sparkSession)
    near, outermost = (F.lead, F.min_by) if step == 1 else (F.lag, F.max_by)
    cols = [F.col(c).asc_nulls_first() for c in order]
    held = F.struct(*[F.col(v) for v in values])
    ranged = df.repartitionByRange(F.col(key).asc_nulls_first(), *cols).withColumn(
        "__part", F.spark_partition_id())
    local = ranged.withColumn(
        "__near", near(held).over(Window.partitionBy("__part", key).orderBy(*cols))).checkpoint()
    edges = local.groupBy("__part").agg(outermost(
        F.struct(F.col(key).alias("key"), held.alias("held")), F.struct(key, *order)).alias("__edge"))
    beside = edges.select("__part", near("__edge").over(Window.orderBy("__part")).alias("__edge"))
    across = F.when(F.col("__edge.key").eqNullSafe(F.col(key)), F.col("__edge.held"))
    found = local.join(F.broadcast(beside), "__part").withColumn("__near", F.coalesce("__near", across))
    return found.select(*df.columns, *[F.col("__near")[v].alias(f"{prefix}{v}") for v in values])


def with_next(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
              prefix: str = "next_") -> DataFrame:
    """Attach the next row's ``values`` within ``key`` in ``order`` (null on the last row)."""
    return with_neighbour(df, key, order, values, prefix, 1)


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``values`` within ``key`` in ``order`` (null on the first)."""
    return with_neighbour(df, key, order, values, prefix, -1)


def collapse(df: DataFrame, key: str, order: Sequence[str], state: Sequence[str]) -> DataFrame:
    """Keep the rows that begin a new state: those that differ in ``state`` from the row before, and the first.

    Null states are states like others.
    """
    held = df.withColumn("__held", F.struct(*state))
    marked = with_previous(held, key, order, ["__held"])
    return marked.where(F.col("prev___held").isNull() | ~F.col("prev___held").eqNullSafe(F.col("__held"))).select(*df.columns)
