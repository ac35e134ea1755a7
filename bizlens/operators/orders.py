"""Order lines with modifiers: recipes, per-line component quantities and labels.

A line's components are resolved row by row with array expressions (recipe
list, extras and exclusions are small arrays on the line itself), so
quantities and ingredient strings need no shuffle by line; only the final
per-component totals aggregate, combined map-side first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import split_tokens


def recipe_components(recipes: DataFrame, item: str, name: str, components: str,
                      component: str) -> DataFrame:
    """One row per item and distinct integer component in its comma-separated list."""
    tokens = F.explode(split_tokens(components))
    exploded = recipes.select(item, name, tokens.alias("__t"))
    return (exploded.select(item, name, F.col("__t").try_cast("int").alias(component))
            .where(F.col(component).isNotNull()).dropDuplicates([item, component]))


def recipe_arrays(components: DataFrame, item: str, component: str, out: str) -> DataFrame:
    """Per item, its sorted distinct component ids as one array (a tiny dimension)."""
    return components.groupBy(item).agg(F.array_sort(F.collect_set(component)).alias(out))


def component_quantities(recipe: Column, extras: Column, exclusions: Column) -> Column:
    """Array of ``struct(component, qty)`` with qty > 0, ascending by component.

    qty = (1 if in the recipe) + occurrences in extras - (1 if excluded, however
    often), floored at 0. A null recipe counts as empty.
    """
    base = F.coalesce(recipe, F.array().cast("array<int>"))
    ex = F.coalesce(extras, F.array().cast("array<int>"))
    no = F.coalesce(exclusions, F.array().cast("array<int>"))
    candidates = F.array_sort(F.array_distinct(F.concat(base, ex)))

    def qty(t):
        inside = F.when(F.array_contains(base, t), 1).otherwise(0)
        added = F.size(F.filter(ex, lambda x: x == t))
        removed = F.when(F.array_contains(no, t), 1).otherwise(0)
        return F.greatest(inside + added - removed, F.lit(0))

    pairs = F.transform(candidates, lambda t: F.struct(t.alias("component"),
                                                       qty(t).alias("qty")))
    return F.filter(pairs, lambda p: p["qty"] > 0)


def quantities_text(quantities: Column) -> Column:
    """``'2x1, 2, 4'``: components ascending, prefixed ``Nx`` when used N > 1 times."""
    words = F.transform(quantities, lambda p: F.when(
        p["qty"] > 1, F.concat(p["qty"].cast("string"), F.lit("x"), p["component"].cast("string"))
    ).otherwise(p["component"].cast("string")))
    return F.array_join(words, ", ")


def modifier_text(ids: Column, prefix: str) -> Column:
    """``prefix`` + distinct ids ascending joined by ``', '``, or ``''`` when the list is empty."""
    distinct = F.array_sort(F.array_distinct(F.coalesce(ids, F.array().cast("array<int>"))))
    text = F.array_join(F.transform(distinct, lambda x: x.cast("string")), ", ")
    return F.when(F.size(distinct) > 0, F.concat(F.lit(prefix), text)).otherwise(F.lit(""))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` with fractions (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 60_000_000.0


def speed(distance: str, duration: str) -> Column:
    """Distance per hour from a duration in minutes; null unless that is above 0."""
    return F.when(F.col(duration) > 0, F.col(distance) * 60.0 / F.col(duration))


def fulfilment(lines: DataFrame, trips: DataFrame, key: str, ordered: str, picked: str, distance: str,
               duration: str) -> DataFrame:
    """Each trip with its order's ``n_lines``, when it was placed, ``wait_min`` until pickup and ``speed_kmh``.

    An order was placed with its first line, whose time keeps its name. Trips without lines have nulls.
    """
    placed = lines.groupBy(key).agg(F.min(ordered).alias(ordered), F.count("*").alias("n_lines"))
    return trips.join(placed, key, "left").withColumns({
        "wait_min": minutes_between(F.col(ordered), F.col(picked)), "speed_kmh": speed(distance, duration)})


def order_economics(lines: DataFrame, headers: DataFrame, key: str, revenue: Column, cost: Column) -> DataFrame:
    """Each order of ``headers`` with the ``revenue`` of its lines and its own ``cost``.

    Lines are added up before they meet the order, so its cost counts once however many lines it has. Orders
    without lines have null revenue.
    """
    earned = lines.join(headers.select(key), key, "left_semi").groupBy(key).agg(F.sum(revenue).alias("revenue"))
    return headers.withColumn("cost", cost).join(earned, key, "left")


def component_weights(recipe: Column, extras: Column, exclusions: Column) -> Column:
    """Array of ``struct(component, w)`` whose per-component sum equals the floored quantity.

    Recipe members and every extra weigh +1; an exclusion weighs -1 only
    when the component is in the recipe or among the extras, which is
    exactly when (recipe + extras - exclusion) stays at or above 0. Summing
    the weights over lines therefore gives the total of the floored
    per-line quantities, using only plain array functions.
    """
    empty = F.array().cast("array<int>")
    base, ex, no = (F.coalesce(c, empty) for c in (recipe, extras, exclusions))
    plus = F.concat(base, ex)
    minus = F.array_intersect(F.array_distinct(no), F.array_union(base, ex))
    pos = F.arrays_zip(plus.alias("component"), F.array_repeat(F.lit(1), F.size(plus)).alias("w"))
    neg = F.arrays_zip(minus.alias("component"),
                       F.array_repeat(F.lit(-1), F.size(minus)).alias("w"))
    return F.concat(pos, neg)


def common_members(df: DataFrame, group: str, member: str, out: str = "n_groups") -> DataFrame:
    """Members found in every group, with the number of groups."""
    total = df.select(F.count_distinct(group)).scalar()
    per = df.groupBy(member).agg(F.count_distinct(group).alias(out))
    return per.where(F.col(out) == total)
