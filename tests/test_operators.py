"""Domain-agnostic operators and column helpers on tiny frames with odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.functions import band, decode, round_ratio_half_up
from bizlens.functions.dates import parse_day_month_yy, parse_month_year
from bizlens.functions.text import parse_int_list
from bizlens.operators.cleaning import normalize_nulls, parse_measure
from bizlens.operators.metrics import (
    keep_max, penetration, pivot_share, ratio_summary, top_n, with_share,
)


def test_decode_and_band(spark):
    df = spark.createDataFrame([(1,), (2,), (9,), (None,)], "c int")
    got = [r[0] for r in df.select(decode("c", {1: "a", 2: "b"}, "other")).collect()]
    assert got == ["a", "b", "other", "other"]
    df = spark.createDataFrame([(15,), (16,), (30,), (31,), (None,)], "d int")
    got = [r[0] for r in df.select(band("d", [15, 20, 25, 30], [5, 4, 3, 2], above=1)).collect()]
    assert got == [5, 4, 2, 1, None]


def test_exact_rounding_and_parsers(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (5, 2), (1, 0), (2, 3)], "n int, d int")
    got = [r[0] for r in df.select(round_ratio_half_up("n", "d", 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.50"), None, Decimal("0.67")]
    txt = spark.createDataFrame([("9/3/20",), ("09/03/69",), ("1/1/70",), ("x",), (None,)], "t string")
    got = [r[0] for r in txt.select(parse_day_month_yy("t")).collect()]
    assert got == [dt.date(2020, 3, 9), dt.date(2069, 3, 9), dt.date(1970, 1, 1), None, None]
    months = spark.createDataFrame([("7-18",), ("07-2018",), ("00-2018",)], "t string")
    assert [r[0] for r in months.select(parse_month_year("t")).collect()] == [
        dt.date(2018, 7, 1), dt.date(2018, 7, 1), None]
    lists = spark.createDataFrame([("1, 5",), ("3 , 3",), ("NULL",), ("",), (None,), ("a,2",)],
                                  "t string")
    assert [r[0] for r in lists.select(parse_int_list("t")).collect()] == [
        [1, 5], [3, 3], [], [], [], [2]]
    units = spark.createDataFrame([("7.5 km",), ("12KM",), ("null",), ("far",)], "t string")
    value, bad = parse_measure("t", ["km"])
    assert [tuple(r) for r in units.select(value, bad).collect()] == [
        (7.5, False), (12.0, False), (None, False), (None, True)]


def test_keep_max_ties_null_groups_and_top_n(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 1), (None, 4, 2), (None, 5, 1)],
                               "g string, k int, v int")
    got = sorted((r.g or "", r.k) for r in keep_max(df, "v", by=["g"]).collect())
    assert got == [("", 4), ("a", 1), ("a", 2)]
    assert sorted(r.k for r in keep_max(df, "v").collect()) == [1, 2]
    best = top_n(df, [F.col("v").desc(), F.col("k").asc()], 2, "rank").collect()
    assert [(r.rank, r.k) for r in best] == [(1, 1), (2, 2)]


def test_shares_and_ratios(spark):
    df = spark.createDataFrame([("x", "p", 30), ("x", "q", 10), ("y", "p", 0), ("y", "q", 0)],
                               "g string, c string, m int")
    for bounded in (False, True):
        got = {(r.g, r.c): r.s for r in with_share(df, "m", "s", within=["g"],
                                                   bounded=bounded).collect()}
        assert got == {("x", "p"): 75.0, ("x", "q"): 25.0, ("y", "p"): None, ("y", "q"): None}
    piv = {r.g: (r.p_pct, r.r_pct) for r in
           pivot_share(df, ["g"], "c", ["p", "r"], "m", ["p_pct", "r_pct"]).collect()}
    assert piv == {"x": (75.0, None), "y": (None, None)}
    ratios = spark.createDataFrame([(10, 2), (9, 3), (5, 0)], "n int, d int")
    r = ratio_summary(ratios, "n", "d").collect()[0]
    assert (r.mean_of_ratios, r.ratio_of_sums) == (4.0, 24 / 5)


def test_normalize_nulls(spark):
    df = spark.createDataFrame([(" a ", "null"), ("", " NULL "), (None, "b")], "x string, y string")
    got = [tuple(r) for r in normalize_nulls(df, ["x", "y"]).collect()]
    assert got == [("a", None), (None, None), (None, "b")]


def test_rank_quantiles_equal_percentile(spark):
    import random

    from bizlens.operators.metrics import quantiles, rank_quantiles

    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", "c"]), round(rng.uniform(-50, 50), rng.choice([0, 3])))
            for _ in range(3000)]
    rows += [("a", None), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps, names = (0.25, 0.5, 0.8, 0.95), ("q1", "q2", "q3", "q4")
    exact = {r.g: tuple(r)[1:] for r in quantiles(df, "v", ps, names, by=["g"]).collect()}
    ranked = {r.g: tuple(r)[1:] for r in rank_quantiles(df, "v", ps, names, by=["g"]).collect()}
    assert exact.keys() == ranked.keys()
    for g in exact:
        assert all(abs(x - y) < 1e-9 for x, y in zip(exact[g], ranked[g])), g
    whole = rank_quantiles(df, "v", ps, names).collect()[0]
    overall = quantiles(df, "v", ps, names).collect()[0]
    assert all(abs(x - y) < 1e-9 for x, y in zip(whole, overall))
