"""Market baskets: distinct item sets per basket and co-occurring item sets.

Baskets with equal items are counted together. Sets are found as rows and grow by one item at a time, so a basket can
be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.metrics import keep_max
from bizlens.sources.sinks import stored_step


def basket_sets(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket: ``items``, its sorted array of distinct non-null items."""
    pairs = lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(
        basket, item).distinct()
    return pairs.groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items"))


def sets_held_often(baskets: DataFrame, need: float, items: str = "items", max_size: int | None = None) -> DataFrame:
    """Every set of items, of any size, that at least ``need`` baskets hold: ``items`` (sorted) and ``n_txns``.

    ``baskets`` has a row for each basket. Sets grow by one item at a time. A basket is one row for each frequent set
    it holds, with those of its items after the set that can still follow, so a basket of any size can be split over
    tasks. Rows with the same set and the same items after it are counted together: the longer the sets, the fewer
    such rows are left, however many baskets there are.
    """
    often = F.col("n_txns") >= need
    alike = baskets.groupBy(F.array_sort(items).alias("whole")).agg(F.count(F.lit(1)).alias("weight"))
    # Baskets are numbered before their items become rows.
    lines = stored_step(alike.withColumn("b", F.monotonically_increasing_id())).select("b", "weight", F.explode("whole").alias("item"))
    singles = stored_step(lines.groupBy("item").agg(F.sum("weight").alias("n_txns")).where(often))
    found = [singles.select(F.array("item").alias("items"), "n_txns")]
    after = lines.join(singles, "item", "left_semi").groupBy("b", "weight").agg(F.array_sort(F.collect_list("item")).alias("after"))
    longer = F.array("next")
    while max_size is None or len(found) < max_size:
        holding = stored_step(after.select("*", F.posexplode("after").alias("at", "next")).select(
            longer.alias("items"), F.slice("after", F.col("at") + 2, F.size("after")).alias("after"), "weight")
            .where(F.size("after") > 0).groupBy("items", "after").agg(F.sum("weight").alias("weight")))
        sets = stored_step(holding.select("items", "weight", F.explode("after").alias("next")).groupBy("items", "next").agg(
            F.sum("weight").alias("n_txns")).where(often))
        if sets.isEmpty():
            break
        longer = F.concat("items", F.array("next"))
        found.append(sets.select(longer.alias("items"), "n_txns"))
        following = sets.groupBy("items").agg(F.collect_list("next").alias("following"))
        after = holding.join(following, "items").select(
            "items", "weight", F.array_intersect("after", "following").alias("after"))
    whole = found[0]
    for sets in found[1:]:
        whole = whole.unionByName(sets)
    return whole


def commonest_sets(baskets: DataFrame, basket: str, size: int, items: str = "items") -> DataFrame:
    """The sets of ``size`` items that most baskets hold, all of them if several tie: ``items`` and ``n_txns``.

    One set is grown first, each time by the item that most of its baskets also hold. No commonest set is in fewer
    baskets than that one, so only sets in as many are looked for. No rows if no basket holds ``size`` items.
    """
    baskets = stored_step(baskets.where(F.size(items) >= size).select(basket, items))
    grown, need, holding = [], 0, baskets
    for _ in range(size):
        others = holding.select(F.explode(items).alias("item")).where(~F.col("item").isin(grown))
        best = others.groupBy("item").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "item").first()
        if best is None:
            break
        grown.append(best["item"])
        need, holding = best["n"], holding.where(F.array_contains(items, best["item"]))
    found = sets_held_often(baskets, need, items, size).where(F.size("items") == size)
    return keep_max(found, "n_txns")


def frequent_itemsets(baskets: DataFrame, basket: str, min_support: float, max_size: int = 3,
                      items: str = "items") -> DataFrame:
    """Every item set of size 1..max_size in at least ``min_support`` of the baskets, with its size and support."""
    baskets = stored_step(baskets.select(basket, items))
    n_baskets = baskets.count()
    found = sets_held_often(baskets, min_support * n_baskets, items, max_size)
    return found.select(F.size("items").alias("set_size"), "items", "n_txns",
                        (F.col("n_txns") / F.lit(n_baskets)).cast("double").alias("support"))
