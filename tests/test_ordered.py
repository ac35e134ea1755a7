"""Operators over ordered rows against plain loops, on made-up rows with a key that holds most of them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bizlens.operators.ordered import as_of, running, with_dense_rank
from bizlens.operators.selection import selected_quantiles


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randrange(60), rng.choice([None, *range(-9, 9)]), i)
            for i in range(600)]


def test_running_values_cross_partitions(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int, id int")
    got = running(df, ["k"], [F.col("t").asc(), F.col("id").asc()], {"total": F.col("v"), "n": F.lit(1)},
                  {"seen": F.col("v")}).collect()
    expected = []
    for key in {r[0] for r in rows}:
        total, n, seen = 0, 0, None
        for row in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[3])):
            total, n, seen = total + (row[2] or 0), n + 1, seen if row[2] is None else row[2]
            expected.append((*row, total, n, seen))
    assert sorted(map(tuple, got), key=lambda r: r[3]) == sorted(expected, key=lambda r: r[3])


@pytest.mark.parametrize("by", [[], ["k"]])
def test_dense_rank_leaves_no_gaps(spark, rows, by):
    got = with_dense_rank(spark.createDataFrame(rows, "k string, t int, v int, id int"), by, "v", "r").collect()
    assert len(got) == len(rows)
    for r in got:
        higher = {v for k, _, v, _ in rows if (not by or k == r.k) and v is not None and (r.v is None or v > r.v)}
        assert r.r == len(higher) + 1


def test_as_of_matches_a_nested_loop(spark, rows):
    states = [(k, t, f"s{i}") for i, (k, t, v, _) in enumerate(rows[:80]) if v != 3] + [("hot", None, "never")]
    got = as_of(spark.createDataFrame(rows, "k string, t int, v int, id int"),
                spark.createDataFrame(states, "k string, since int, state string"), ["k"], "t", "since", ["state"]).collect()
    assert len(got) == len(rows)
    for r in got:
        held = [(since, state) for k, since, state in states if k == r.k and since is not None and since <= r.t]
        assert r.state == (max(held)[1] if held else None)


@pytest.mark.parametrize("few", [1, 20, 10_000])
def test_selected_quantiles_are_exact(spark, few):
    import numpy as np

    rng = np.random.default_rng(3)
    groups = {"a": rng.lognormal(0, 9, 3000), "b": np.repeat([1.5, 2.5], 400), None: rng.normal(size=77), "one": np.ones(1)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None), ("none", None)],
                               "g string, v double")
    got = {r.g: r for r in selected_quantiles(df, "v", [0, 0.5, 0.95, 1], ["p0", "p50", "p95", "p100"], ["g"], few).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g].n == len(vs)
        assert [got[g][p] for p in ("p0", "p50", "p95", "p100")] == pytest.approx(list(np.quantile(vs, [0, 0.5, 0.95, 1])), rel=1e-12)
