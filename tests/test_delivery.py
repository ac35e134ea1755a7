"""Delivery jobs against independent SQL over the same tables, plus laws and edge rows."""

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.operators import cleaning
from bizlens.plans import delivery, delivery_sql as q
from bizlens.sources.tables import SCHEMAS
from tests.conftest import check_against_sql

CASES = [
    (delivery.run_line_facts, q.LINE_FACTS_SQL),
    (delivery.run_clean_trips, q.CLEAN_TRIPS_SQL),
    (delivery.run_clean_lines, q.CLEAN_LINES_SQL),
    (delivery.run_volume, q.VOLUME_SQL),
    (delivery.run_by_runner, q.BY_RUNNER_SQL),
    (delivery.run_by_item, q.BY_ITEM_SQL),
    (delivery.run_customer_mix, q.CUSTOMER_MIX_SQL),
    (delivery.run_largest_order, q.LARGEST_ORDER_SQL),
    (delivery.run_changes, q.CHANGES_SQL),
    (delivery.run_by_hour, q.BY_HOUR_SQL),
    (delivery.run_by_weekday, q.BY_WEEKDAY_SQL),
    (delivery.run_pickup_wait, q.PICKUP_WAIT_SQL),
    (delivery.run_prep_by_size, q.PREP_BY_SIZE_SQL),
    (delivery.run_distance, q.DISTANCE_SQL),
    (delivery.run_duration_range, q.DURATION_RANGE_SQL),
    (delivery.run_speed, q.SPEED_SQL),
    (delivery.run_success_rate, q.SUCCESS_RATE_SQL),
    (delivery.run_recipe_components, q.RECIPE_COMPONENTS_SQL),
    (delivery.run_recipe_matrix, q.RECIPE_MATRIX_SQL),
    (delivery.run_common_components, q.COMMON_COMPONENTS_SQL),
    (delivery.run_modifier_usage, q.MODIFIER_USAGE_SQL),
    (delivery.run_top_modifiers, q.TOP_MODIFIERS_SQL),
    (delivery.run_component_usage, q.COMPONENT_USAGE_SQL),
    (delivery.run_ingredient_lists, q.INGREDIENT_LISTS_SQL),
    (delivery.run_line_labels, q.LINE_LABELS_SQL),
    (delivery.run_revenue, q.REVENUE_SQL),
    (delivery.run_net_revenue, q.NET_REVENUE_SQL),
    (delivery.run_ratings, q.RATINGS_SQL),
    (delivery.run_report, q.REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


def test_trip_cleaning_edge_rows(spark):
    rows = [
        (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
        (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),        # exact copy
        (2, 1, "null", "null", "null", " Restaurant Cancellation "),
        (3, 2, "2021-01-03 00:12:37", "13.4 KM", "20mins", None),
        (4, 2, "2021-01-04 13:53:03", "23.4", "40", "NULL"),
        (5, 3, "2021-01-05 10:00:00", "far", "15minute", None),          # distance is junk
        (6, 3, "", None, "   ", "Customer Cancellation"),
    ]
    trips = spark.createDataFrame(rows, SCHEMAS["courier_trips"])
    clean, bad = delivery.split_trips(trips)
    got = {r.order_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3, 4, 6]
    assert [r.order_id for r in bad.collect()] == [5]
    assert got[1].distance_km == 20.0 and got[1].duration_min == 32 and got[1].delivered
    assert got[2].cancellation == "Restaurant Cancellation" and not got[2].delivered
    assert got[3].distance_km == 13.4 and got[3].duration_min == 20
    assert got[4].cancellation is None and got[4].delivered
    assert got[6].pickup_time is None and got[6].cancelled
    assert got[1].pickup_time == dt.datetime(2021, 1, 1, 18, 15, 34)


def test_components_and_labels_edge_rows(spark):
    recipes = spark.createDataFrame([(1, "Meat", "1, 2, 3"), (2, "Veg", "3,4")],
                                    SCHEMAS["pizza_recipes"])
    t = dt.datetime(2021, 1, 1, 12, 0)
    lines = spark.createDataFrame([
        (10, 7, 1, "2, 9", "1,1", t),       # extra already in recipe, twice; exclusion not in it
        (10, 7, 1, "2, 9", "1,1", t),       # identical line in the same order: a second item
        (11, 8, 3, "null", "", t),          # pizza without recipe
        (12, 8, 2, " 4 , 4", "x, 5", t),    # repeated exclusion, junk token
    ], SCHEMAS["pizza_lines"])
    trips = spark.createDataFrame([(10, 1, "2021-01-01 12:10:00", "5", "10", None),
                                   (11, 1, "2021-01-01 12:10:00", "5", "10", None),
                                   (12, 1, "2021-01-01 12:10:00", "5", "10", None)],
                                  SCHEMAS["courier_trips"])
    labels = {(r.order_id, r.line_id): r.label for r in
              delivery.line_labels(lines, recipes).collect()}
    assert labels[(10, 1)] == "Meat - Exclude 2, 9 - Extra 1" == labels[(10, 2)]
    assert labels[(11, 1)] == "Pizza 3"
    assert labels[(12, 1)] == "Veg - Exclude 4 - Extra 5"
    ingredients = {(r.order_id, r.line_id): r.ingredients for r in
                   delivery.ingredient_lists(lines, trips, recipes).collect()}
    assert ingredients[(10, 1)] == "Meat: 3x1, 3"
    assert ingredients[(11, 1)] == "Pizza 3: "
    assert ingredients[(12, 1)] == "Veg: 3, 5"
    usage = {r.topping_id: r.quantity for r in
             delivery.component_usage(lines, trips, recipes).collect()}
    assert usage == {1: 6, 3: 3, 5: 1}
    money = delivery.revenue(lines, trips).collect()[0]
    assert money.n_lines == 4 and money.n_unpriced_lines == 1
    assert money.base_revenue == Decimal("34.00")
    assert money.revenue_with_extras == Decimal("39.00")


def test_ratings_have_no_gap(spark):
    rows = [(i, 1, "2021-01-01 12:00:00", "1", str(d), None)
            for i, d in enumerate([15, 16, 20, 21, 25, 26, 30, 31, 45])]
    trips = spark.createDataFrame(rows, SCHEMAS["courier_trips"])
    got = [r.runner_rating for r in delivery.ratings(trips).orderBy("order_id").collect()]
    assert got == [5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_line_counts_law(spark, sf_dir):
    got = delivery.run_changes(spark, sf_dir).agg({"n_changed": "sum", "n_unchanged": "sum"})
    changed, unchanged = got.collect()[0]
    items = delivery.run_by_item(spark, sf_dir).agg({"n_delivered_lines": "sum"}).collect()[0][0]
    assert changed + unchanged == items


def test_component_weights_equal_floored_quantities(spark):
    import random

    from pyspark.sql import functions as F

    from bizlens.operators.orders import component_quantities, component_weights

    rng = random.Random(7)
    rows = [([rng.randint(1, 6) for _ in range(rng.randint(0, 4))],
             [rng.randint(1, 6) for _ in range(rng.randint(0, 4))],
             [rng.randint(1, 6) for _ in range(rng.randint(0, 3))]) for _ in range(400)]
    df = spark.createDataFrame(rows, "recipe array<int>, extras array<int>, excl array<int>")
    r, e, x = F.array_distinct("recipe"), F.col("extras"), F.col("excl")
    by_line = (df.select(F.explode(component_quantities(r, e, x)).alias("p"))
               .groupBy("p.component").agg(F.sum("p.qty").alias("q")))
    by_weight = (df.select(F.inline(component_weights(r, e, x)))
                 .groupBy("component").agg(F.sum("w").alias("q")).where("q > 0"))
    assert sorted(map(tuple, by_line.collect())) == sorted(map(tuple, by_weight.collect()))
    expected = {}
    for recipe, extras, excl in rows:
        for t in set(recipe) | set(extras):
            q = (t in recipe) + extras.count(t) - (t in excl)
            expected[t] = expected.get(t, 0) + max(q, 0)
    assert dict(map(tuple, by_weight.collect())) == {k: v for k, v in expected.items() if v > 0}


def test_largest_order_takes_more_tasks_for_more_trips(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    t = dt.datetime(2020, 1, 1, 18, 0)
    trips = spark.createDataFrame([(i, 1, "2020-01-01 18:10:00", "5km", "20", None) for i in range(300)],
                                  SCHEMAS["courier_trips"])
    lines = spark.createDataFrame([(i, 7 + k, 1, None, None, t) for i in range(300) for k in range(2 if i in (4, 9) else 1)]
                                  + [(999, 1, 1, None, None, t)] * 5, SCHEMAS["pizza_lines"])
    assert delivery.clean_trips(trips).rdd.getNumPartitions() == 30
    assert sorted(map(tuple, delivery.largest_order(lines, trips).collect())) == [(4, 7, 2), (4, 8, 2), (9, 7, 2), (9, 8, 2)]
