"""Reports behind decisions (whom to offer what, when and for how long) against SQL, and rules that ties and odd rows bring out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.plans import click, delivery, interest, retail
from bizlens.sources import SCHEMAS, read_table
from bizlens.streaming import cart_reminders
from bizlens.streaming.batches import stream_table


def test_equal_compositions_share_a_rank_without_a_gap(spark):
    raw = spark.createDataFrame([("7", "2018", "07-2018", str(i), v, 1.0, 1, 1.0) for i, v in enumerate([9.0, 8.0, 8.0, 7.0, 6.0], 1)],
                                "_month string, _year string, month_year string, interest_id string, composition double, "
                                "index_value double, ranking int, percentile_ranking double")
    day = dt.datetime(2018, 1, 1)
    names = spark.createDataFrame([(i, f"i{i}", None, day, day) for i in range(1, 6)],
                                  "id long, interest_name string, interest_summary string, created_at timestamp_ntz, "
                                  "last_modified timestamp_ntz")
    found = interest.top_by_month(raw, names, 3).collect()
    assert sorted((r.composition_rank, r.interest_id) for r in found) == [(1, 1), (2, 2), (2, 3), (3, 4)]


def test_transactions_without_a_usable_line_count_for_penetration(spark):
    lines = spark.createDataFrame([("t1", "a", 1), ("t1", "b", 2), ("t2", "a", 1), ("t3", "a", 0), ("t4", None, 1), (None, "a", 1)],
                                  "txn_id string, prod_id string, qty int")
    catalog = spark.createDataFrame([("a", "A", "s", "c", 1)], "product_id string, product_name string, segment_name string, "
                                                               "category_name string, price int")
    found = {r.prod_id: (r.product_name, r.n_txns, r.penetration_pct) for r in retail.penetration(lines, catalog).collect()}
    assert found == {"a": ("A", 2, 50.0), "b": (None, 1, 25.0)}


def test_last_known_week_is_forecast_no_worse_than_by_repeating_a_week(spark, sf_dir):
    rows = delivery.run_demand_forecast(spark, sf_dir).where("n_pizzas is not null").collect()
    lines = read_table(spark, sf_dir, "pizza_lines")
    counts = {(r.d, r.h): r.n for r in lines.groupBy(F.to_date("order_time").alias("d"), F.hour("order_time").alias("h"))
              .agg(F.count("*").alias("n")).collect()}
    own = sum((r.expected_pizzas - r.n_pizzas) ** 2 for r in rows)
    repeated = sum((counts.get((r.forecast_date - dt.timedelta(7), r.hour), 0) - r.n_pizzas) ** 2 for r in rows)
    assert len(rows) == 168 and own <= repeated


def test_spans_of_any_length_follow_from_stored_days(spark, sf_dir):
    daily = click.daily_users(read_table(spark, sf_dir, "page_events"), read_table(spark, sf_dir, "visitors"))
    found = click.users_in_spans(daily, {"n": 1000}).orderBy(F.desc("day")).first()
    events, owners = read_table(spark, sf_dir, "page_events"), read_table(spark, sf_dir, "visitors")
    assert found.n == events.where("event_time is not null").join(owners, "cookie_id").select("user_id").distinct().count()


def test_late_purchase_withdraws_a_reminder_after_a_restart(spark, tmp_path):
    schema = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
    at = dt.datetime(2020, 2, 1, 10)
    batches = [[("v1", "c", 3, 2, 1, at), ("v2", "c", 4, 2, 1, None), ("v2", "c", 3, 2, 2, None), ("v3", "x", 3, 2, 1, at)],
               [("v1", "c", 13, 3, 2, None), ("v2", "c", 1, 1, 3, at), ("v2", "c", 4, 2, 1, None)]]
    visitors = spark.createDataFrame([(7, "c", None), (7, "c", None)], "user_id long, cookie_id string, start_date timestamp_ntz")
    catalog = spark.createDataFrame([(3, "A", "Tea", 1), (4, "B", "Tea", 2), (13, "Done", None, None)],
                                    "page_id int, page_name string, product_category string, product_id int")
    expected = [{("v1", at, (1,)), ("v2", None, (1, 2))}, {("v2", at, (1, 2))}]
    for rows, wanted in zip(batches, expected):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "page_events.parquet"))
        found = cart_reminders.cart_reminders(stream_table(spark, str(tmp_path), "page_events"), visitors, catalog,
                                              str(tmp_path / "state")).collect()
        assert {(r.visit_id, r.last_event_time, tuple(r.product_ids)) for r in found} == wanted
        assert all(r.user_id == 7 for r in found)


@pytest.mark.parametrize("with_campaigns", [True, False])
def test_events_count_for_all_campaigns_of_their_moment_or_for_none(spark, with_campaigns):
    at, tick = dt.datetime(2020, 3, 1), dt.timedelta(microseconds=1)
    hour = dt.timedelta(hours=1)
    spans = [(1, "1-2", at, at + 9 * hour), (2, "1", at + 2 * hour, at + 3 * hour), (3, "1", at + 9 * hour + tick, at + 10 * hour),
             (4, "1", at + 20 * hour, at + 20 * hour), (5, "1", at + 15 * hour, at + 14 * hour), (6, "1", None, at), (7, None, at, at)]
    spans = spans if with_campaigns else []
    times = sorted({t + d for t in (at, *(at + n * hour for n in (2, 3, 9, 10, 14, 15, 20))) for d in (-tick, 0 * tick, tick)}
                   | {dt.datetime(1950, 1, 1), dt.datetime(2150, 1, 1)})
    events = [(f"v{i % 3}", "c", page, kind, i, t) for i, t in enumerate(times) for page in (3, 4, 5) for kind in (1, 2)]
    odd = [("v1", None, 1, 3, None, None), (None, "c", 3, 3, 1, at), (None, "c", 3, 2, None, at), ("v1", "c", 3, 2, 1, None),
           ("v1", "c", None, 2, 1, at), ("v1", "c", 1, 2, 1, at), ("v1", "c", 3, 4, 1, at)]
    catalog = [(1, "Home", None, None), (3, "A", "x", 1), (4, "B", "x", 2), (5, "C", "x", 3)]
    found = click.promotion_effect(
        spark.createDataFrame(events * 2 + odd, SCHEMAS["page_events"]), spark.createDataFrame(catalog, SCHEMAS["page_catalog"]),
        spark.createDataFrame([(i, p, "n", a, z) for i, p, a, z in spans], SCHEMAS["campaigns"])).collect()
    promoted = [(i, product, a, z) for i, p, a, z in spans if p for product in ((1, 2) if p == "1-2" else (1,))]
    expected = {(i, p): [0, 0, 0] for i, p, *_ in [*promoted, (None, 1), (None, 2), (None, 3)]}
    for visit, _, page, kind, _, t in [*events, odd[2]]:
        product = page - 2
        for i in [i for i, p, a, z in promoted if p == product and a and a <= t <= z] or [None]:
            expected[i, product][kind - 1] += 1
            expected[i, product][2] += kind == 2 and visit == "v1"
    assert {(r.campaign_id, r.product_id): [r.n_views, r.n_cart_adds, r.n_purchased] for r in found} == expected


def test_promotion_effect_deals_out_no_events_by_time(spark, small_dir):
    plan = click.run_promotion_effect(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "event_time" in line]
