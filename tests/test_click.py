"""Clickstream jobs against independent SQL over the same tables, plus laws and edge rows."""

import datetime as dt

import pytest
from pyspark.sql import Row

from bizlens.operators import cleaning
from bizlens.plans import click, click_sql
from bizlens.sources.tables import SCHEMAS
from tests.conftest import check_against_sql

CASES = [
    (click.run_ad_credit, click_sql.AD_CREDIT_SQL),
    (click.run_campaign_report, click_sql.CAMPAIGN_REPORT_SQL),
    (click.run_users, click_sql.USERS_SQL),
    (click.run_cookies_per_user, click_sql.COOKIES_PER_USER_SQL),
    (click.run_visits_by_month, click_sql.VISITS_BY_MONTH_SQL),
    (click.run_events_by_type, click_sql.EVENTS_BY_TYPE_SQL),
    (click.run_purchase_rate, click_sql.PURCHASE_RATE_SQL),
    (click.run_checkout_dropoff, click_sql.CHECKOUT_DROPOFF_SQL),
    (click.run_top_pages, click_sql.TOP_PAGES_SQL),
    (click.run_category_activity, click_sql.CATEGORY_ACTIVITY_SQL),
    (click.run_product_funnel, click_sql.PRODUCT_FUNNEL_SQL),
    (click.run_category_funnel, click_sql.CATEGORY_FUNNEL_SQL),
    (click.run_funnel_leaders, click_sql.FUNNEL_LEADERS_SQL),
    (click.run_most_abandoned, click_sql.MOST_ABANDONED_SQL),
    (click.run_view_to_purchase, click_sql.VIEW_TO_PURCHASE_SQL),
    (click.run_funnel_rates, click_sql.FUNNEL_RATES_SQL),
    (click.run_top_purchased, click_sql.TOP_PURCHASED_SQL),
    (click.run_visit_summary, click_sql.VISIT_SUMMARY_SQL),
    (click.run_events_clean, click_sql.EVENTS_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


def _events(spark, rows):
    from bizlens.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["page_events"])


def _catalog(spark):
    from bizlens.sources.tables import SCHEMAS
    return spark.createDataFrame([
        (1, "Home Page", None, None), (3, "Leaf", "Tea", 1), (4, "Bean", "Coffee", 2),
        (12, "Checkout", None, None)], SCHEMAS["page_catalog"])


def test_funnel_edge_rows(spark):
    t = dt.datetime(2020, 1, 6, 10, 0)
    rows = [
        ("v1", "c1", 3, 1, 1, t), ("v1", "c1", 3, 2, 2, t), ("v1", "c1", 3, 2, 2, t),  # copy
        ("v1", "c1", 1, 3, 3, t),                                 # purchase on a non-product page
        ("v2", "c2", 4, 2, 1, t), ("v2", "c2", 12, 1, 2, t),      # checkout, no purchase
        ("v3", "c3", 4, 3, 1, None),                              # purchase without checkout
    ]
    out = {r.product_id: r for r in click.product_funnel(_events(spark, rows), _catalog(spark))
           .collect()}
    assert out[1].n_views == 1 and out[1].n_cart_adds == 1 and out[1].n_purchased == 1
    assert out[2].n_cart_adds == 1 and out[2].n_abandoned == 1 and out[2].n_purchased == 0
    drop = click.checkout_dropoff(_events(spark, rows)).collect()[0]
    assert drop.n_checkout_visits == 1 and drop.n_checkout_no_purchase == 1
    assert drop.dropoff_pct == 100.0


def test_funnel_law_and_leaders_ties(spark, sf_dir):
    f = click.run_product_funnel_lazy(spark, sf_dir).collect()
    assert all(r.n_abandoned + r.n_purchased == r.n_cart_adds for r in f)
    tied = spark.createDataFrame([Row(page_name="b", n_views=5, n_cart_adds=1, n_purchased=0,
                                      n_abandoned=1),
                                  Row(page_name="a", n_views=5, n_cart_adds=2, n_purchased=1,
                                      n_abandoned=1)])
    lead = {r.measure: r for r in click.funnel_leaders(tied).collect()}
    assert lead["views"].leaders == "a, b" and lead["views"].max_value == 5
    assert lead["cart_adds"].leaders == "a"


def test_campaign_overlap_prefers_latest_start(spark):
    t = dt.datetime(2020, 1, 30, 9, 0)   # inside both the first and second campaign
    rows = [("v1", "c1", 3, 2, 1, t)]
    visitors = spark.createDataFrame([(7, "c1", None)], "user_id long, cookie_id string, "
                                                         "start_date timestamp_ntz")
    out = click.visit_summary(_events(spark, rows), visitors, _catalog(spark)).collect()
    assert out[0].campaign_name == "Roast Week" and out[0].cart_products == "Leaf"


def test_long_visits_are_summed_up_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(click, "STRETCH", 2)
    t = dt.datetime(2020, 2, 20, 9, 0)
    rows = [("v1", "c1", (3, 4)[i % 2], 2, i, t + dt.timedelta(minutes=9 - i)) for i in range(1, 6)]
    rows += [*rows, ("v1", "c1", 3, 2, None, t), ("v1", "c1", 3, 2, None, t), ("v1", "c2", 4, 2, 3, None),
             ("v1", "c1", 1, 9, 7, t - dt.timedelta(hours=1)), ("v1", "c1", None, 3, None, None),
             (None, "c1", 3, 1, 1, None), ("v2", None, 3, 1, 1, t), ("v3", "x", 3, 1, 1, t)]
    visitors = spark.createDataFrame([(7, "c1", None), (7, "c2", t), (7, "c2", None), (8, "c2", t), (None, "c1", t)],
                                     SCHEMAS["visitors"])
    out = {(r.user_id, r.visit_id): tuple(r)[2:] for r in click.visit_summary(_events(spark, rows), visitors, _catalog(spark)).collect()}
    assert out == {
        (7, "v1"): (t - dt.timedelta(hours=1), 0, 7, 1, 0, 0, None, "Leaf, Bean, Leaf, Bean, Bean, Leaf, Bean"),
        (8, "v1"): (None, 0, 1, 0, 0, 0, None, "Bean"),
        (7, None): (None, 1, 0, 0, 0, 0, None, None)}


def test_visit_summary_deals_out_events_once(spark, small_dir):
    plan = click.run_visit_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "visit_id" in line]
    assert len(dealt) == 2  # events by visit, then their sums by user and visit


def test_daily_uniques_within_error(spark, sf_dir, duck):
    approx = {r.event_date: r for r in click.run_daily_uniques_approx(spark, sf_dir).collect()}
    exact = duck.sql("SELECT CAST(event_time AS DATE), count(DISTINCT cookie_id), "
                     "count(DISTINCT visit_id), count(*) FROM page_events "
                     "WHERE event_time IS NOT NULL GROUP BY 1").fetchall()
    assert len(exact) == len(approx)
    for d, cookies, visits, n in exact:
        r = approx[d]
        assert abs(r.approx_cookies - cookies) <= 0.05 * cookies
        assert abs(r.approx_visits - visits) <= 0.05 * visits
        assert r.n_events == n


def test_cleaning_takes_more_tasks_for_more_events(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    t = dt.datetime(2020, 2, 1, 9, 0)
    events = spark.createDataFrame([(f"v{i}", "c", 1, 1, i, t + dt.timedelta(minutes=i)) for i in range(300)] * 2,
                                   SCHEMAS["page_events"])
    catalog = spark.createDataFrame([(1, "Home", None, None)], SCHEMAS["page_catalog"])
    usable, quarantine = click.split_usable_events(events, catalog)
    assert (usable.count(), quarantine.count()) == (300, 0)
    assert usable.rdd.getNumPartitions() == 60
