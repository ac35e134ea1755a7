"""Ordered positions and neighbours within keys, including a key holding most rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bizlens.operators.lifecycle import ordered_index, state_as_of, transitions, with_previous


def _rows():
    rng = random.Random(3)
    hot = [("hot", rng.randint(0, 500), i) for i in range(6000)]       # one key, most rows
    cold = [(f"k{i % 40}", rng.randint(0, 50), i) for i in range(800)]
    nulls = [(None, rng.randint(0, 5), i) for i in range(30)]
    return hot + cold + nulls


def test_ordered_index_is_a_dense_order_within_each_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, id int").repartition(8)
    got = ordered_index(df, "k", ["t"], out="idx").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.idx, r.t))
    for key, pairs in by_key.items():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(1, len(pairs) + 1)), key
        assert [t for _, t in pairs] == sorted(t for k, t, _ in rows if k == key), key
    assert len(got) == len(rows)


def test_neighbours_match_a_sorted_scan(spark):
    rows = [(k, t, i) for k, t, i in _rows()]
    # distinct order values per key, so the neighbour is well defined
    seen, unique = set(), []
    for k, t, i in rows:
        if (k, i) not in seen:
            seen.add((k, i))
            unique.append((k, i, t))
    df = spark.createDataFrame(unique, "k string, d int, v int").withColumn(
        "t", F.date_add(F.lit("2020-01-01").cast("date"), F.col("d")))
    out = [r.asDict() for r in transitions(df, "k", ["t"], "v", "t").collect()]
    for r in out:
        r["t"] = (r["t"] - dt.date(2020, 1, 1)).days
        if r["next_t"] is not None:
            r["next_t"] = (r["next_t"] - dt.date(2020, 1, 1)).days
    expected = {}
    for key in {k for k, _, _ in unique}:
        seq = sorted((t, v) for k, t, v in unique if k == key)
        for (t, v), nxt in zip(seq, seq[1:] + [None]):
            expected[(key, t)] = (nxt[1] if nxt else None, nxt[0] if nxt else None)
    assert {(r["k"], r["t"]): (r["next_v"], r["next_t"]) for r in out} == expected
    prev = with_previous(df, "k", ["t"], ["v"]).where(F.col("k") == "k1").orderBy("t").collect()
    assert prev[0].prev_v is None and prev[1].prev_v == prev[0].v


def test_state_as_of_picks_last_and_first(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (1, 7, "c"), (2, 1, "d")],
                               "k int, t int, s string")
    last = {r.k: r.s for r in state_as_of(df, "k", ["t"], ["s"]).collect()}
    first = {r.k: r.s for r in state_as_of(df, "k", ["t"], ["s"], first=True).collect()}
    early = {r.k: r.s for r in state_as_of(df, "k", ["t"], ["s"], cutoff=F.col("t") <= 7)
             .collect()}
    assert last == {1: "b", 2: "d"} and first == {1: "a", 2: "d"} and early == {1: "c", 2: "d"}
