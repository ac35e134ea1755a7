"""Loyalty and banking operators on small hand-built tables, including a golden case."""

import datetime as dt
from decimal import Decimal

from bizlens.plans import loyalty

D = dt.date


def _golden(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal("10"), True), (2, "curry", Decimal("15"), False),
         (3, "ramen", Decimal("12"), False)],
        "product_id long, product_name string, price decimal(18,2), bonus boolean")
    sales = spark.createDataFrame([
        ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 7), 2),
        ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
        ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
        ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
        ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3)],
        "customer_id string, order_date date, product_id long")
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 11))],
                                    "customer_id string, join_date date")
    return sales, menu, members


def test_golden_member_flag_and_rank(spark):
    sales, menu, members = _golden(spark)
    got = sorted((r.customer_id, r.order_date, r.product_name, r.member, r.ranking)
                 for r in loyalty.member_rank(sales, menu, members).collect())
    expected = sorted([
        ("A", D(2021, 1, 1), "curry", "N", None), ("A", D(2021, 1, 1), "sushi", "N", None),
        ("A", D(2021, 1, 7), "curry", "Y", 1), ("A", D(2021, 1, 10), "ramen", "Y", 2),
        ("A", D(2021, 1, 11), "ramen", "Y", 3), ("A", D(2021, 1, 11), "ramen", "Y", 3),
        ("B", D(2021, 1, 1), "curry", "N", None), ("B", D(2021, 1, 2), "curry", "N", None),
        ("B", D(2021, 1, 4), "sushi", "N", None), ("B", D(2021, 1, 11), "sushi", "Y", 1),
        ("B", D(2021, 1, 16), "ramen", "Y", 2), ("B", D(2021, 2, 1), "ramen", "Y", 3),
        ("C", D(2021, 1, 1), "ramen", "N", None), ("C", D(2021, 1, 1), "ramen", "N", None),
        ("C", D(2021, 1, 7), "ramen", "N", None)])
    assert got == expected


def test_golden_summary(spark):
    sales, menu, _ = _golden(spark)
    got = {r.customer_id: (r.spend, r.visit_days, r.points)
           for r in loyalty.customer_summary(sales, menu).collect()}
    assert got == {"A": (Decimal("76.00"), 4, Decimal("860.00")),
                   "B": (Decimal("74.00"), 6, Decimal("940.00")),
                   "C": (Decimal("36.00"), 2, Decimal("360.00"))}


def test_join_neighbours_and_promo_window(spark):
    menu = spark.createDataFrame([(1, "x", Decimal("1"), False), (2, "y", Decimal("1"), True)],
                                 "product_id long, product_name string, price decimal(18,2), "
                                 "bonus boolean")
    j = D(1998, 1, 10)
    sales = spark.createDataFrame(
        [("m", j + dt.timedelta(days=k), 1) for k in (-1, 0, 6, 7, 8)] + [("m", j, 2)],
        "customer_id string, order_date date, product_id long")
    members = spark.createDataFrame([("m", j)], "customer_id string, join_date date")
    sides = {r.side: r.order_date for r in
             loyalty.join_neighbours(sales, menu, members).collect()}
    assert sides == {"before": j - dt.timedelta(days=1), "after": j + dt.timedelta(days=6)}
    pts = loyalty.promo_points(sales, menu, members).collect()[0].points
    # -1: 10, 0: 20, 6: 20, 7: 10, 8: 10, bonus product on day 0: 20 (no stacking)
    assert pts == Decimal("90.00")
