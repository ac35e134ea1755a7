"""Operators that several domains share, on small frames with ties, nulls and repeated rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bizlens.functions import points
from bizlens.operators.lifecycle import tag_since, transitions
from bizlens.operators.metrics import entity_summary, histogram_between
from bizlens.operators.ordered import nearest_events
from bizlens.operators.orders import fulfilment, order_economics
from bizlens.operators.sessions import merge_sessions, session_summary


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_nearest_events_of_many_anchors(spark, after, inclusive):
    rng = random.Random(7)
    keys = ["hot"] * 8 + ["a", None]
    events = [(i, rng.choice(keys), rng.choice([*range(60), None])) for i in range(200)]
    anchors = [(rng.choice([*keys, "none"]), rng.choice([*range(-5, 65), None])) for _ in range(80)]
    got = nearest_events(spark.createDataFrame(events, "id int, g string, t int"),
                         spark.createDataFrame(anchors, "g string, anchor int"), ["g"], "t", "anchor", after, inclusive)
    expected = set()
    for g, at in set(anchors):
        if g is None or at is None:
            continue
        side = [e for e in events if e[1] == g and e[2] is not None
                and ((e[2] > at if after else e[2] < at) or inclusive and e[2] == at)]
        best = (min if after else max)((e[2] for e in side), default=None)
        expected |= {(*e, at) for e in side if e[2] == best}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_entity_summary_and_bins(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 1, 7), ("x", 2, -1), ("y", 3, 100), ("y", 3, None)], "g string, e int, v int")
    got = entity_summary(df, ["e"], {"n": F.count("v"), "total": F.sum("v")}, {"entities": F.count("*"), "mean": F.avg("total")}, ["g"])
    assert sorted(map(tuple, got.collect())) == [("x", 2, 5.5), ("y", 1, 100.0)]
    bins = histogram_between(df, "v", 0, 20, 4)
    assert sorted(map(tuple, bins.collect())) == [(0, None, 0, 1), (1, 0, 5, 0), (2, 5, 10, 2), (3, 10, 15, 0), (4, 15, 20, 0), (5, 20, None, 1)]


def test_points_take_the_first_rule(spark):
    df = spark.createDataFrame([(2, True, True), (2, False, True), (2, None, None), (None, True, True)], "v int, a boolean, b boolean")
    assert [r[0] for r in df.select(points("v", 10, [(F.col("a"), 3), (F.col("b"), 2)])).collect()] == [60, 40, 20, None]


def test_merged_transitions(spark):
    day = lambda n: dt.date(2020, 1, n)
    log = [(1, day(1), "a"), (1, day(3), "a"), (1, day(6), None), (1, day(7), None), (1, day(9), "a"), (2, day(1), "b")]
    df = spark.createDataFrame(log, "k int, d date, s string")
    got = transitions(df, "k", ["d"], "s", "d", merged=True).select("k", "d", "s", "next_s", "next_d", "days_held")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, day(1), "a", None, day(6), 5), (1, day(6), None, "a", day(9), 3), (1, day(9), "a", None, None, None),
        (2, day(1), "b", None, None, None)], key=str)


def test_tags_since_an_anchor(spark):
    events = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 5), ("a", None), ("b", 2), (None, 9)], "k string, t int")
    anchors = spark.createDataFrame([("a", 3), ("c", 1)], "k string, since int")
    got = tag_since(events, anchors, "k", "t", "since", "member", "ranking")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", 1, False, None), ("a", 3, True, 1), ("a", 3, True, 1), ("a", 5, True, 3), ("a", None, False, None),
        ("b", 2, False, None), (None, 9, False, None)], key=str)


def test_sessions_recorded_in_parts(spark):
    events = spark.createDataFrame([("s", "x", 2, "late", True), ("s", "y", 1, "early", False), ("s", "x", 3, None, None)],
                                   "s string, part string, t int, item string, hit boolean")
    parts = session_summary(events, ["s", "part"], "t", {"hits": F.col("hit")}, F.col("item"), ["t"])
    whole = merge_sessions(parts, ["s"], ["hits"]).select("s", "started", "hits", "items.item").collect()
    assert list(map(tuple, whole)) == [("s", 1, 1, ["early", "late"])]


def test_orders_with_revenue_cost_and_times(spark):
    at = lambda minute: dt.datetime(2020, 1, 1, 12, minute)
    lines = spark.createDataFrame([(1, 10, at(5)), (1, 12, at(0)), (3, 99, at(0))], "o int, price int, ordered timestamp")
    trips = spark.createDataFrame([(1, 4, at(15), 30), (2, 6, at(15), 0)], "o int, km int, picked timestamp, minutes int")
    money = order_economics(lines, trips, "o", F.col("price"), F.col("km") * 2)
    assert sorted((r.o, r.revenue, r.cost) for r in money.collect()) == [(1, 22, 8), (2, None, 12)]
    times = fulfilment(lines, trips, "o", "ordered", "picked", "km", "minutes")
    assert sorted((r.o, r.n_lines, r.ordered, r.wait_min, r.speed_kmh) for r in times.collect()) == [
        (1, 2, at(0), 15.0, 8.0), (2, None, None, None, None)]
