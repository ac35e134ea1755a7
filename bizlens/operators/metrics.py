"""Ranking, leaders, shares, ratios and quantiles.

Global totals over frames of any size are scalar subqueries
(``DataFrame.scalar()``), evaluated once and inlined into the outer plan;
frames bounded by a small dimension (one row per catalogue product) may take
them with a window in the same pass. No window without a partition key ever
runs over fact rows. Per-group maxima are
aggregated and joined back rather than ranked with a window, which keeps a
hot group from landing in one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows in ``order`` (which must be a total order), ranked 1..n.

    Runs as a take-ordered: each partition keeps its own best ``n`` and only
    those meet in the final merge.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, by: Sequence[str], value: str, n: int, rank_col: str) -> DataFrame:
    """Rows among the ``n`` highest ``value`` of their ``by`` group, with their rank there.

    Equal values share a rank and leave a gap after it, so ties can give more
    than ``n`` rows. Each task drops rows beyond its own best ``n`` before the
    shuffle, so a large group does not meet in one task.
    """
    best = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(best)).where(F.col(rank_col) <= n)


def keep_max(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their ``by`` group; ties all kept.

    The maxima are a small aggregate joined back on the group keys (null-safe)
    and the value, instead of a window over each group.
    """
    if not by:
        top = df.select(F.max(value).alias("__max"))
        return df.join(top, df[value] == top["__max"]).drop("__max")
    maxima = df.groupBy(*by).agg(F.max(value).alias("__max"))
    maxima = maxima.select(*[F.col(k).alias(f"__{k}") for k in by], "__max")
    cond = [df[k].eqNullSafe(maxima[f"__{k}"]) for k in by] + [df[value] == maxima["__max"]]
    return df.join(maxima, cond).drop(*[f"__{k}" for k in by], "__max")


def with_share(df: DataFrame, measure: str, out: str, within: Sequence[str] = (),
               bounded: bool = False) -> DataFrame:
    """Add ``out`` = 100 * measure / total of measure (overall, or per ``within`` group).

    ``df`` is already aggregated (one row per reported item). When its row
    count is bounded by a small dimension (products of a catalogue, a few
    bands), ``bounded=True`` takes the totals with a window over those rows
    in the same pass. Otherwise the overall total is a scalar subquery and a
    per-parent total an aggregate joined back on the parent keys, so any
    number of rows stays distributed.
    """
    m = F.col(measure).cast("double")
    if bounded:
        total = F.sum(measure).over(Window.partitionBy(*within)).cast("double")
        return df.withColumn(out, F.when(total != 0, m * 100.0 / total))
    if not within:
        total = df.select(F.sum(measure).cast("double")).scalar()
        return df.withColumn(out, F.when(total != 0, m * 100.0 / total))
    totals = df.groupBy(*within).agg(F.sum(measure).cast("double").alias("__total"))
    totals = totals.select(*[F.col(k).alias(f"__{k}") for k in within], "__total")
    cond = [df[k].eqNullSafe(totals[f"__{k}"]) for k in within]
    joined = df.join(totals, cond, "left").drop(*[f"__{k}" for k in within])
    return joined.withColumn(out, F.when(F.col("__total") != 0, m * 100.0 / F.col("__total"))
                             ).drop("__total")


def leaders(df: DataFrame, label: str, measures: Sequence[str], sep: str = ", ") -> DataFrame:
    """One row per measure: its maximum and the sorted, joined labels reaching it.

    ``df`` has one row per labelled item (already aggregated). The stack and
    the per-measure aggregate run distributed; only one row per measure
    survives each group.
    """
    stack = ", ".join(f"'{m}', CAST(`{m}` AS BIGINT)" for m in measures)
    long = df.select(F.col(label).alias("label"),
                     F.expr(f"stack({len(measures)}, {stack}) AS (measure, value)"))
    peak = keep_max(long, "value", by=["measure"])
    return (peak.groupBy("measure")
            .agg(F.max("value").alias("max_value"),
                 F.expr(f"listagg(label, '{sep}') WITHIN GROUP (ORDER BY label)").alias("leaders")))


def quantiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
              by: Sequence[str] = ()) -> DataFrame:
    """Exact continuous percentiles (linear interpolation at ``p * (n - 1)``).

    Spark's ``percentile`` keeps one counter per distinct value, merged from
    map-side partial buffers, so memory follows the number of distinct values
    (bounded for integer money or day counts), not the number of rows.
    """
    q = F.percentile(F.col(value).cast("double"), list(ps))
    agg = df.groupBy(*by).agg(q.alias("__q"))
    return agg.select(*by, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_quantiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from mergeable sketches; rank error about 1/accuracy."""
    q = F.percentile_approx(F.col(value).cast("double"), list(ps), accuracy)
    return df.agg(q.alias("__q")).select(*[F.col("__q")[i].cast("double").alias(n)
                                           for i, n in enumerate(names)])


def pivot_share(df: DataFrame, by: Sequence[str], col: str, values: Sequence, measure: str,
                names: Sequence[str]) -> DataFrame:
    """Per ``by`` group, one percent column per value of ``col``: its share of ``measure``.

    The denominator covers all values, listed or not; a value without rows
    in the group gives null, and so does a group whose total is 0.
    """
    aggs = [F.sum(measure).alias("__t")]
    for i, v in enumerate(values):
        aggs += [F.sum(F.when(F.col(col) == v, F.col(measure))).alias(f"__s{i}"),
                 F.count_if(F.col(col) == v).alias(f"__n{i}")]
    g = df.groupBy(*by).agg(*aggs)
    return g.select(*by, *[
        F.when((F.col(f"__n{i}") > 0) & (F.col("__t") != 0),
               F.col(f"__s{i}").cast("double") * 100.0 / F.col("__t")).alias(name)
        for i, name in enumerate(names)])


def ratio_summary(df: DataFrame, num: str, den: str, by: Sequence[str] = (),
                  scale: float = 1.0, names=("mean_of_ratios", "ratio_of_sums")) -> DataFrame:
    """Mean of the per-row ratios (rows with a zero denominator left out) beside the ratio of sums."""
    row = F.when(F.col(den) != 0, F.col(num).cast("double") * scale / F.col(den))
    g = df.groupBy(*by).agg(F.avg(row).alias(names[0]), F.sum(num).alias("__n"),
                            F.sum(den).alias("__d"))
    return g.select(*by, names[0], F.when(F.col("__d") != 0, F.col("__n").cast("double") * scale
                                          / F.col("__d")).alias(names[1]))


def penetration(df: DataFrame, entity: str, item: str, out: str = "penetration_pct",
                count: str = "n_txns", where: Column | None = None) -> DataFrame:
    """Per item, distinct entities holding it and their percent of all distinct entities.

    With ``where``, only rows that pass it say who holds an item; all rows count for the total.
    """
    total = df.select(F.count_distinct(entity)).scalar()
    per = (df if where is None else df.where(where)).groupBy(item).agg(F.count_distinct(entity).alias(count))
    return per.withColumn(out, F.when(total != 0, F.col(count) * 100.0 / total))


def entity_summary(df: DataFrame, entity: Sequence[str], inner: Mapping[str, Column], outer: Mapping[str, Column],
                   by: Sequence[str] = ()) -> DataFrame:
    """Aggregates over entities: ``inner`` for each ``entity`` within ``by``, then ``outer`` over their results.

    Both map names to aggregates; those of ``outer`` refer to the names of ``inner``.
    """
    each = df.groupBy(*by, *entity).agg(*[c.alias(name) for name, c in inner.items()])
    return each.groupBy(*by).agg(*[c.alias(name) for name, c in outer.items()])


def histogram_between(df: DataFrame, value: str, low: int, high: int, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins from ``low`` up to ``high``: ``bin, lower, upper, n``.

    Bin 0 takes values below ``low`` and the last one those from ``high`` on; their open ends are null. Empty bins
    are listed and null values left out. ``high - low`` has to be a multiple of ``bins``.
    """
    width = (high - low) // bins
    which = F.when(F.col(value) < low, 0).when(F.col(value) >= high, bins + 1) \
        .otherwise(F.call_function("div", F.col(value) - low, F.lit(width)) + 1).cast("int")
    counts = df.where(F.col(value).isNotNull()).groupBy(which.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    every = df.sparkSession.range(bins + 2).select(F.col("id").cast("int").alias("bin"))
    start = (low + width * (F.col("bin") - 1)).cast("int")
    return every.join(counts, "bin", "left").select(
        "bin", F.when(F.col("bin") > 0, start).alias("lower"), F.when(F.col("bin") <= bins, start + width).alias("upper"),
        F.coalesce("n", F.lit(0)).alias("n"))


def histogram(df: DataFrame, value: str, width: int, unit: str = "") -> DataFrame:
    """Counts in fixed-width buckets 0..w, w+1..2w, ... labelled ``'lo - hi<unit>'``.

    Bucket b = 1 for values up to ``width``, else ceil(value / width).
    """
    bucket = F.when(F.col(value) <= width, 1).otherwise(F.ceil(F.col(value) / width)).cast("int")
    counts = df.where(F.col(value).isNotNull()).groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("n"))
    lo = F.when(F.col("bucket") == 1, F.lit(0)).otherwise((F.col("bucket") - 1) * width + 1)
    label = F.concat(lo.cast("string"), F.lit(" - "), (F.col("bucket") * width).cast("string"),
                     F.lit(unit))
    return counts.select("bucket", label.alias("bucket_label"), "n")


def rank_quantiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                   by: Sequence[str] = ()) -> DataFrame:
    """Exact continuous percentiles from positions in a distributed sort.

    Same result as :func:`quantiles` (linear interpolation at ``p * (n - 1)``),
    for values with unboundedly many distinct values: the values are ranked
    with a skew-safe ordered index (range partitioning, so no task holds
    more than its slice) and only the two order statistics around each
    position are kept before the final per-group step.
    """
    from bizlens.operators.lifecycle import ordered_index

    key = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    rows = df.where(F.col(value).isNotNull()).select(
        key.alias("__g"), F.col(value).cast("double").alias("__v"))
    ranked = ordered_index(rows, "__g", ["__v"], out="__i")
    sizes = rows.groupBy("__g").agg(F.count("*").alias("__n"))
    with_n = ranked.join(sizes, "__g")
    wanted = F.lit(False)
    picks = []
    for i, p in enumerate(ps):
        pos = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        wanted = wanted | (F.col("__i") == lo) | (F.col("__i") == hi)
        picks += [F.max(F.when(F.col("__i") == lo, F.col("__v"))).alias(f"__lo{i}"),
                  F.max(F.when(F.col("__i") == hi, F.col("__v"))).alias(f"__hi{i}"),
                  F.first(pos - F.floor(pos)).alias(f"__f{i}")]
    got = with_n.where(wanted).groupBy("__g").agg(*picks)
    outs = [(F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * F.col(f"__f{i}"))
            .alias(name) for i, name in enumerate(names)]
    return got.select(*[F.col(f"__g.{c}").alias(c) for c in by], *outs)
