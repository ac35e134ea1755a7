"""Reports and the operators under them on small frames, each with the answer written out."""

import datetime as dt

from bizlens.operators.metrics import top_per_group
from bizlens.plans import click
from bizlens.sources.sinks import add_periods
from bizlens.sources.tables import SCHEMAS


def test_top_per_group_keeps_ties_and_leaves_gaps(spark):
    rows = spark.createDataFrame([("a", 9), ("a", 8), ("a", 8), ("a", 7), ("b", 1), (None, 2)], "g string, v int")
    found = top_per_group(rows, ["g"], "v", 2, "r").select("g", "v", "r").collect()
    assert sorted(map(tuple, found), key=str) == [("a", 8, 2), ("a", 8, 2), ("a", 9, 1), ("b", 1, 1), (None, 2, 1)]


def test_growing_table_replaces_only_the_periods_added_again(spark):
    add = lambda *rows: add_periods(spark.createDataFrame(rows, "month int, n int"), "growing_report", "month")
    add((1, 10), (1, 11), (2, 20))
    assert sorted(map(tuple, add((2, 21), (3, 30)).collect())) == [(2, 21), (3, 30)]
    assert sorted(map(tuple, spark.table("growing_report").collect())) == [(1, 10), (1, 11), (2, 21), (3, 30)]


def test_campaign_report_counts_a_visit_for_every_campaign_and_lists_idle_ones(spark):
    at = lambda d: dt.datetime(2020, 1, d)
    event = lambda visit, kind, when: (visit, "c", 1, kind, 1, when)
    events = spark.createDataFrame([event("v", 1, at(2)), event("v", 4, at(9)), event("v", 5, None), event("v", 3, at(9)),
                                    event("w", 1, at(2)), event("x", 3, None)], SCHEMAS["page_events"])
    campaigns = spark.createDataFrame([(1, None, "A", at(1), at(2)), (2, None, "A", at(2), at(3)), (3, None, "B", at(5), at(6))],
                                      SCHEMAS["campaigns"])
    found = click.campaign_report(events, campaigns).orderBy("campaign_id").collect()
    assert [tuple(r) for r in found] == [(1, "A", 2, 1, 0, 1, 0.0, None, 100.0), (2, "A", 2, 1, 0, 1, 0.0, None, 100.0),
                                         (3, "B", 0, 0, 0, 0, None, None, None)]
