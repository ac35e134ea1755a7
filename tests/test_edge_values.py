"""Results that hinge on one value, each with the answer written out."""

import datetime as dt
from decimal import Decimal

from bizlens.functions.numeric import round_ratio_half_up
from bizlens.functions.text import parse_int_list
from bizlens.plans import click, delivery, interest
from bizlens.sources.tables import SCHEMAS


def test_large_ids_survive_in_lists(spark):
    rows = spark.createDataFrame([("1, 2147483647, 2147483648, x, -2147483648, 0000000000012",)], "ids string")
    assert rows.select(parse_int_list("ids")).first()[0] == [1, 2147483647, -2147483648, 12]


def test_interest_ids_and_months_that_do_not_parse_are_quarantined(spark):
    rows = [("07-2018", "9000000000000000000"), ("07-2018", "9300000000000000000"), ("null", "5"), ("07-2018", "null"),
            (" ", "6"), ("07-2018", " ")]
    raw = spark.createDataFrame([(None, None, m, i, 1.0, 1.0, 1, 1.0) for m, i in rows], SCHEMAS["interest_raw"])
    good, bad = interest.split_clean(raw)
    assert {(r.month, r.interest_id) for r in good.collect()} == {(dt.date(2018, 7, 1), 9 * 10**18), (None, 6)}
    assert {(r.month_year, r.interest_id) for r in bad.collect()} == set(rows[1:4])


def test_only_exact_copies_of_events_are_dropped(spark):
    at = dt.datetime(2020, 1, 6)
    view = lambda visit, cookie, page, when=at: (visit, cookie, page, 1, 1, when)
    rows = [view(None, "a", 3), view(None, "b", 3), view(None, "c", 3), view("v", "a", 3), view("v", "a", 4),
            view("w", "a", 3), view("w", "a", 3), view("w", "a", 3, at + dt.timedelta(seconds=4))]
    events = spark.createDataFrame(rows, SCHEMAS["page_events"])
    assert [r.n_events for r in click.events_by_type(events).collect()] == [7]


def test_ratios_just_below_a_tie_round_down(spark):
    pairs = spark.createDataFrame([(4999999, 2000000), (5, 2), (-5, 2), (1, 0)], "n long, d long")
    assert [r[0] for r in pairs.select(round_ratio_half_up("n", "d")).collect()] == [2, 3, -3, None]


def test_net_revenue_is_the_difference_of_what_is_shown(spark):
    at = dt.datetime(2021, 1, 1)
    lines = spark.createDataFrame([(1, 1, 1, None, None, at)], SCHEMAS["pizza_lines"])
    trips = spark.createDataFrame([(1, 1, "2021-01-01 00:10:00", "3.15", "10", None)], SCHEMAS["courier_trips"])
    row = delivery.net_revenue(lines, trips).first()
    assert row.net == row.revenue - row.runner_pay == Decimal("12.00") - row.runner_pay
