"""Exact percentiles of any number of distinct values, by counting instead of sorting.

Values are counted in equal ranges between the lowest and the highest, and only the range that holds the wanted rank
is counted again, more finely. Every pass combines map-side to a few thousand counts per group, so neither a hot group
nor many distinct values gather in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.sinks import stored_step

#: Ranges that a range is divided into.
RANGES = 4096
#: Values of a range that are sorted in place instead of being divided further.
FEW = 10_000


def selected_quantiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                       by: Sequence[str] = (), few: int = FEW) -> DataFrame:
    """Number of rows and exact continuous percentiles per ``by`` group: ``n`` and ``names``.

    Interpolates linearly at position ``p * (n - 1)``. Values are finite numbers, taken as doubles; rows without one
    don't count, and a group without any has no row.
    """
    key = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    rows = stored_step(df.where(F.col(value).isNotNull()).select(key.alias("g"), F.col(value).cast("double").alias("v")))
    whole = stored_step(rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")))
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in ps]
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in places for f in (F.floor, F.ceil)]))
    wanted = whole.select("g", "lo", "hi", "n", F.lit(0).cast("long").alias("below"), F.explode(ranks).alias("rank"))
    wide = (F.col("n") > few) & (F.col("lo") < F.col("hi"))
    while not (wanted := stored_step(wanted)).where(wide).isEmpty():
        spans = wanted.where(wide).select("g", "lo", "hi").distinct()
        part = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * RANGES), F.lit(RANGES - 1))
        counts = rows.join(spans, "g").where("v between lo and hi").groupBy("g", "lo", "hi", part.alias("part")).agg(
            F.count(F.lit(1)).alias("held"), F.min("v").alias("from"), F.max("v").alias("to"))
        before = F.sum("held").over(Window.partitionBy("g", "lo", "hi").orderBy("part")) - F.col("held")
        finer = wanted.where(wide).join(counts.withColumn("before", before), ["g", "lo", "hi"]) \
            .where("rank - below >= before and rank - below < before + held") \
            .select("g", F.col("from").alias("lo"), F.col("to").alias("hi"), F.col("held").alias("n"),
                    (F.col("below") + F.col("before")).alias("below"), "rank")
        wanted = wanted.where(~wide).unionByName(finer)

    spans = wanted.where("lo < hi").select("g", "lo", "hi").distinct()
    sorted_few = rows.join(spans, "g").where("v between lo and hi").groupBy("g", "lo", "hi").agg(
        F.sort_array(F.collect_list("v")).alias("few"))
    value_at = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(
        F.col("few")[(F.col("rank") - F.col("below")).cast("int")])
    found = wanted.join(sorted_few, ["g", "lo", "hi"], "left").groupBy("g").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", value_at.alias("value")))).alias("at"))

    def between(place):
        low, high = (F.col("at")[f(place).cast("long")] for f in (F.floor, F.ceil))
        return low + (high - low) * (place - F.floor(place))

    return whole.join(found, "g").select(*[F.col("g")[c].alias(c) for c in by], "n",
                                         *[between(p).alias(name) for p, name in zip(places, names)])
