"""Clickstream: visits, events, product funnels and visit summaries.

Raw input is ``page_events`` (one row per event of a site visit; exact
re-sent copies occur; rows equal in ``visit_id`` and ``sequence_number`` are
copies), ``visitors`` (user to cookie) and the fixed ``page_catalog``.

Scale notes: every job first projects the few columns it needs (Parquet
pruning) and pushes its event-type filter into the scan. De-duplication
hashes on the visit with its sequence numbers or stretches of them, so a
crawler's very long visits spread over all tasks; per-visit counts are
combined before any shuffle by visit alone.
The catalogue is joined without a hint: the planner broadcasts it when its
file statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-checks sizes at runtime, with a shuffle join as the fallback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import pct, round_ratio_half_up
from bizlens.functions.dates import first_matching_interval
from bizlens.operators.cleaning import enough_partitions, task_count
from bizlens.operators.metrics import leaders, top_n
from bizlens.operators.ordered import nearest_events
from bizlens.operators.periods import interval_join
from bizlens.operators.selection import selected_quantiles
from bizlens.operators.sessions import funnel, merge_sessions, session_summary, step_dropoff
from bizlens.sources import read_table, write_table
from bizlens.sources.sinks import add_periods, stored_step

# Event type codes and their names.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
PAGE_VIEW, ADD_TO_CART, PURCHASE, AD_IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE = 12

# Campaign calendar: (campaign id, name, first day, last day), days inclusive.
CAMPAIGNS = (
    (1, "Spring Leaf Days", dt.date(2020, 1, 6), dt.date(2020, 2, 2)),
    (2, "Roast Week", dt.date(2020, 1, 27), dt.date(2020, 2, 16)),
    (3, "Cocoa Season", dt.date(2020, 3, 1), dt.date(2020, 4, 5)),
)

EVENT_KEY = ["visit_id", "sequence_number"]
VISIT_PART = ["visit_id", "cookie_id", "stretch"]
#: Events of a visit that are put together at a time, so that very long visits are spread over tasks.
STRETCH = 200
#: About as many events go to a task that removes copies and sums up visits at once.
TASK_EVENTS = 250_000


def distinct_events(events: DataFrame, *cols: str) -> DataFrame:
    """Events without exact copies, projected to the event key and ``cols``.

    Only rows equal in every column are copies: events without a visit, or that
    share a sequence number, all count.
    """
    keep = list(dict.fromkeys(EVENT_KEY + list(cols)))
    return events.dropDuplicates().select(*keep)


def by_stretch(events: DataFrame, n_tasks: int) -> DataFrame:
    """Events dealt out by visit, cookie and ``stretch`` of the visit, so that copies and neighbours are in one task."""
    return events.withColumn("stretch", F.floor(F.col("sequence_number") / STRETCH)).repartition(n_tasks, *VISIT_PART)


def product_pages(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("product_id").isNotNull()).select(
        "page_id", "product_id", "page_name", "product_category")


# ---------------------------------------------------------------------------
# counts over visitors and events

def users(visitors: DataFrame) -> DataFrame:
    """Distinct non-null users."""
    return visitors.agg(F.count_distinct("user_id").alias("n_users"))


def cookies_per_user(visitors: DataFrame) -> DataFrame:
    """Mean distinct cookies per user, exact and rounded half away from zero."""
    per_user = (visitors.where(F.col("user_id").isNotNull() & F.col("cookie_id").isNotNull())
                .groupBy("user_id").agg(F.count_distinct("cookie_id").alias("n")))
    totals = per_user.agg(F.count("*").alias("n_users"), F.sum("n").alias("__sum"))
    return totals.select(
        "n_users",
        (F.col("__sum") / F.col("n_users")).cast("double").alias("avg_cookies"),
        round_ratio_half_up("__sum", "n_users").alias("avg_cookies_rounded"))


def visits_by_month(events: DataFrame) -> DataFrame:
    """Distinct visits per (year, month) of each visit's earliest event."""
    starts = (events.where(F.col("visit_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("visit_id").agg(F.min("event_time").alias("t")))
    return (starts.groupBy(F.year("t").alias("year"), F.month("t").alias("month"))
            .agg(F.count("*").alias("n_visits")))


def events_by_type(events: DataFrame) -> DataFrame:
    """Events per type code (null and unknown codes included) with the type name."""
    names = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counts = distinct_events(events, "event_type").groupBy("event_type").agg(
        F.count("*").alias("n_events"))
    return counts.select("event_type", names[F.col("event_type")].alias("event_name"), "n_events")


def purchase_rate(events: DataFrame) -> DataFrame:
    """Visits, purchasing visits and their exact percent."""
    per_visit = (events.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
                 .agg(F.bool_or(F.col("event_type") == PURCHASE).alias("p")))
    totals = per_visit.agg(F.count("*").alias("n_visits"),
                           F.count_if(F.coalesce("p", F.lit(False))).alias("n_purchase_visits"))
    return totals.withColumn("purchase_pct", pct("n_purchase_visits", "n_visits"))


def checkout_dropoff(events: DataFrame) -> DataFrame:
    """Checkout-page visits, those never purchasing, and the drop-off percent."""
    step = (F.col("event_type") == PAGE_VIEW) & (F.col("page_id") == CHECKOUT_PAGE)
    goal = F.col("event_type") == PURCHASE
    out = step_dropoff(events, "visit_id", F.coalesce(step, F.lit(False)),
                       F.coalesce(goal, F.lit(False)))
    return out.select(F.col("n_step").alias("n_checkout_visits"),
                      F.col("n_step_no_goal").alias("n_checkout_no_purchase"), "dropoff_pct")


def top_pages(events: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` pages with most (distinct) page views; ties to the smaller page id."""
    views = (distinct_events(events.where((F.col("event_type") == PAGE_VIEW)
                                          & F.col("page_id").isNotNull()), "page_id")
             .groupBy("page_id").agg(F.count("*").alias("n_views")))
    best = top_n(views, [F.col("n_views").desc(), F.col("page_id").asc()], n, "view_rank")
    names = catalog.select("page_id", "page_name")
    return best.join(names, "page_id", "left").select("view_rank", "page_id", "page_name",
                                                      "n_views")


def category_activity(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Page views and cart adds per product category."""
    pages = catalog.where(F.col("product_category").isNotNull()).select(
        "page_id", "product_category")
    ev = distinct_events(events.where(F.col("event_type").isin(PAGE_VIEW, ADD_TO_CART)),
                         "page_id", "event_type")
    return (ev.join(pages, "page_id").groupBy("product_category")
            .agg(F.count_if(F.col("event_type") == PAGE_VIEW).alias("n_views"),
                 F.count_if(F.col("event_type") == ADD_TO_CART).alias("n_cart_adds")))


# ---------------------------------------------------------------------------
# product funnel and what is built on it

def product_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, abandoned and purchased adds (zeros kept)."""
    pages = product_pages(catalog)
    item_events = distinct_events(
        events.where(F.col("event_type").isin(PAGE_VIEW, ADD_TO_CART))
        .join(pages.select("page_id"), "page_id", "left_semi"),
        "page_id", "event_type")
    purchases = events.where(F.col("event_type") == PURCHASE).select(
        "visit_id", F.lit(None).cast("int").alias("page_id"), "event_type")
    scoped = item_events.select("visit_id", "page_id", "event_type").unionByName(purchases)
    out = funnel(scoped, pages, session="visit_id", item="page_id", kind="event_type",
                 view_code=PAGE_VIEW, add_code=ADD_TO_CART, convert_code=PURCHASE)
    return out.select("product_id", "page_name", "product_category", "n_views", "n_cart_adds",
                      "n_abandoned", "n_purchased")


def category_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The product funnel summed per product category."""
    per_product = product_funnel(events, catalog)
    return (per_product.where(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(*[F.sum(c).alias(c) for c in
                   ("n_views", "n_cart_adds", "n_abandoned", "n_purchased")]))


def funnel_leaders(funnel_df: DataFrame) -> DataFrame:
    """Per measure, its maximum over products and the page names reaching it."""
    renamed = funnel_df.select("page_name", F.col("n_views").alias("views"),
                               F.col("n_cart_adds").alias("cart_adds"),
                               F.col("n_purchased").alias("purchased"),
                               F.col("n_abandoned").alias("abandoned"))
    return leaders(renamed, "page_name", ["views", "cart_adds", "purchased", "abandoned"]).select(
        "measure", "max_value", "leaders")


def most_abandoned(funnel_df: DataFrame) -> DataFrame:
    """Abandoned adds per product, the abandonment rate, and which products peak."""
    # One row per catalogue product: the maximum is a window over those rows.
    peak = F.max("n_abandoned").over(Window.partitionBy())
    return funnel_df.select(
        "product_id", "page_name", "n_abandoned",
        F.when(F.col("n_cart_adds") != 0,
               F.col("n_abandoned") / F.col("n_cart_adds")).cast("double").alias("abandon_rate"),
        (F.col("n_abandoned") == peak).alias("is_most_abandoned"))


def view_to_purchase(funnel_df: DataFrame) -> DataFrame:
    """Purchased adds as a percent of views, per product (unrounded)."""
    return funnel_df.select("product_id", "page_name", "n_views", "n_purchased",
                            pct("n_purchased", "n_views").alias("purchase_per_view_pct"))


def funnel_rates(funnel_df: DataFrame) -> DataFrame:
    """Unweighted mean of product conversion rates and the overall ratios of sums."""
    return funnel_df.agg(
        F.avg(pct("n_cart_adds", "n_views")).alias("avg_view_to_cart_pct"),
        F.avg(pct("n_purchased", "n_cart_adds")).alias("avg_cart_to_purchase_pct"),
        pct(F.sum("n_cart_adds"), F.sum("n_views")).alias("overall_view_to_cart_pct"),
        pct(F.sum("n_purchased"), F.sum("n_cart_adds")).alias("overall_cart_to_purchase_pct"))


def top_purchased(events: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products most often added to cart in purchasing visits."""
    per_product = product_funnel(events, catalog).where(F.col("n_purchased") > 0)
    best = top_n(per_product, [F.col("n_purchased").desc(), F.col("product_id").asc()], n,
                 "purchase_rank")
    return best.select("purchase_rank", "product_id", "page_name", "n_purchased")


# ---------------------------------------------------------------------------
# visit summary

def visit_summary(events: DataFrame, visitors: DataFrame, catalog: DataFrame,
                  campaigns=CAMPAIGNS) -> DataFrame:
    """One row per (user, visit): start, event counts, campaign and ordered cart list.

    Events are dealt out once, by visit, cookie and stretch of the visit: copies
    share all three, so they are removed and the stretch is summed up where its
    events are. The visitor table then meets a row per stretch, and few visits
    have more than one. Cart entries travel as small sorted arrays of
    (sequence, time, name) and are merged per user and visit.
    """
    pages = product_pages(catalog).select("page_id", "page_name")
    ev = distinct_events(by_stretch(events, task_count(events, TASK_EVENTS)),
                         "cookie_id", "page_id", "event_type", "event_time", "stretch")
    ev = ev.join(pages, "page_id", "left")
    counts = {name: F.col("event_type") == code for name, code in
              (("page_views", PAGE_VIEW), ("cart_adds", ADD_TO_CART), ("purchases", PURCHASE),
               ("impressions", AD_IMPRESSION), ("clicks", AD_CLICK))}
    added = F.when(F.col("event_type") == ADD_TO_CART, F.col("page_name"))
    per_visit = session_summary(ev, VISIT_PART, "event_time", counts, added,
                                ["sequence_number", "event_time"])
    owners = visitors.where(F.col("user_id").isNotNull() & F.col("cookie_id").isNotNull()).select(
        "user_id", "cookie_id").distinct()
    visits = merge_sessions(per_visit.join(owners, "cookie_id"), ["user_id", "visit_id"], list(counts))
    return visits.select(
        "user_id", "visit_id", F.col("started").alias("visit_start"), "page_views", "cart_adds",
        (F.col("purchases") > 0).cast("int").alias("purchase"), "impressions", "clicks",
        first_matching_interval("started", campaigns).alias("campaign_name"),
        F.when(F.size("items") > 0, F.array_join("items.item", ", ")).alias("cart_products"))


def ad_credit(events: DataFrame) -> DataFrame:
    """Purchases by the last ad that the same browser had seen or clicked until then, in any visit.

    One row per page and type of ad event, and one with nulls for purchases without an earlier ad. Purchases of a
    browser at the same moment are one. If several ads share the last moment, each gets the purchase.
    """
    known = events.where(F.col("cookie_id").isNotNull() & F.col("event_time").isNotNull())
    purchases = known.where(F.col("event_type") == PURCHASE).select(
        "cookie_id", F.col("event_time").alias("purchase_time")).distinct()
    ads = known.where(F.col("event_type").isin(AD_IMPRESSION, AD_CLICK)).select(
        "cookie_id", "event_time", F.col("page_id").alias("ad_page_id"), F.col("event_type").alias("ad_event_type")).distinct()
    last = nearest_events(ads, purchases, ["cookie_id"], "event_time", "purchase_time")
    waited = F.timestamp_diff("SECOND", F.col("event_time"), F.col("purchase_time"))
    return purchases.join(last, ["cookie_id", "purchase_time"], "left").groupBy("ad_page_id", "ad_event_type").agg(
        F.count("*").alias("n_purchases"), F.avg(waited).alias("avg_seconds"))


def campaign_report(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: visits that began during it, by the ads they had, and how many of each purchased.

    A visit counts as clicked if it has an ad click, else as seen if it has an ad impression, else as
    unseen. It counts for every campaign running when it began; visits without any time are left out.
    """
    kind = F.col("event_type")
    ads = F.when(F.count_if(kind == AD_CLICK) > 0, "clicked").when(F.count_if(kind == AD_IMPRESSION) > 0, "seen")
    visits = events.where("visit_id is not null").groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start"), ads.otherwise("unseen").alias("ads"),
        (F.count_if(kind == PURCHASE) > 0).alias("purchased"))
    during = interval_join(visits, "visit_start", campaigns.select("campaign_id", "start_date", "end_date"),
                           "start_date", "end_date")
    groups = ("unseen", "seen", "clicked")
    per = during.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        *[F.count_if(F.col("ads") == g).alias(f"n_{g}") for g in groups],
        *[F.count_if((F.col("ads") == g) & F.col("purchased")).alias(f"__{g}") for g in groups])
    return campaigns.select("campaign_id", "campaign_name").join(per, "campaign_id", "left").select(
        "campaign_id", "campaign_name",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_visits", *[f"n_{g}" for g in groups])],
        *[pct(f"__{g}", f"n_{g}").alias(f"{g}_purchase_pct") for g in groups])


# ---------------------------------------------------------------------------
# ingest and dashboards

USABLE_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number",
                  "event_time"]


def split_usable_events(events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (usable distinct rows with event_date, distinct quarantined rows).

    Usable: all six columns present, a known event type (1-5) and a page in
    the catalogue. Law: usable rows + quarantined rows = distinct input rows.
    """
    known = catalog.select("page_id").distinct().withColumn("__known", F.lit(True))
    flagged = events.join(known, "page_id", "left")
    ok = F.lit(True)
    for c in USABLE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    ok = ok & F.col("event_type").between(1, 5) & F.coalesce(F.col("__known"), F.lit(False))
    flagged = flagged.withColumn("__ok", ok).drop("__known")
    # Range-partitioning by time (then visit, sequence) serves the
    # de-duplication and gives each task a contiguous run of days, so the
    # date-partitioned write makes few files per day and a busy day still
    # spreads over several tasks.
    usable = (flagged.where("__ok").select(*USABLE_COLUMNS)
              .repartitionByRange(*enough_partitions(events), "event_time", "visit_id", "sequence_number")
              .dropDuplicates().withColumn("event_date", F.to_date("event_time")))
    quarantine = flagged.where(~F.col("__ok")).select(*USABLE_COLUMNS).dropDuplicates()
    return usable, quarantine


def daily_uniques_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event date: approximate distinct cookies and visits (HyperLogLog++), exact events."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("cookie_id", rsd).alias("approx_cookies"),
                 F.approx_count_distinct("visit_id", rsd).alias("approx_visits"),
                 F.count("*").alias("n_events")))


# ---------------------------------------------------------------------------
# (spark, base_dir) entry points

def _events(spark, base_dir, *cols):
    df = read_table(spark, base_dir, "page_events")
    return df.select(*cols) if cols else df


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "page_catalog")


def run_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return users(read_table(spark, base_dir, "visitors"))


def run_cookies_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return cookies_per_user(read_table(spark, base_dir, "visitors"))


def run_visits_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits_by_month(_events(spark, base_dir, "visit_id", "event_time"))


def run_events_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_by_type(_events(spark, base_dir))


def run_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_rate(_events(spark, base_dir, "visit_id", "event_type"))


def run_checkout_dropoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkout_dropoff(_events(spark, base_dir, "visit_id", "event_type", "page_id"))


def run_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_pages(_events(spark, base_dir), _catalog(spark, base_dir))


def run_category_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_activity(_events(spark, base_dir), _catalog(spark, base_dir))


def run_product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the product funnel and store it as table ``click_product_funnel``."""
    out = product_funnel(_events(spark, base_dir), _catalog(spark, base_dir))
    return write_table(out.coalesce(1), "click_product_funnel")


def run_product_funnel_lazy(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_funnel(_events(spark, base_dir), _catalog(spark, base_dir))


def run_category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_funnel(_events(spark, base_dir), _catalog(spark, base_dir))


def run_funnel_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel_leaders(run_product_funnel_lazy(spark, base_dir))


def run_most_abandoned(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_abandoned(run_product_funnel_lazy(spark, base_dir))


def run_view_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return view_to_purchase(run_product_funnel_lazy(spark, base_dir))


def run_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel_rates(run_product_funnel_lazy(spark, base_dir))


def run_top_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_purchased(_events(spark, base_dir), _catalog(spark, base_dir))


def run_visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_summary(_events(spark, base_dir), read_table(spark, base_dir, "visitors"),
                         _catalog(spark, base_dir))


def run_campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_report(_events(spark, base_dir), read_table(spark, base_dir, "campaigns"))


def run_events_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed event table (partitioned by event_date) and its quarantine."""
    usable, quarantine = split_usable_events(_events(spark, base_dir), _catalog(spark, base_dir))
    write_table(quarantine, "click_events_quarantine")
    return write_table(usable, "click_events", partition_by=["event_date"])


def run_daily_uniques_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_uniques_approx(_events(spark, base_dir, "event_time", "cookie_id", "visit_id"))


# ---------------------------------------------------------------------------
# promoted products, times to buy and active users

def promoted_products(campaigns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue products of each campaign, from its list as a range (``1-3``) or one id; other texts promote none."""
    text = F.regexp_replace("products", r"\s", "")
    bounds = campaigns.select(
        "campaign_id", "start_date", "end_date", F.regexp_extract(text, r"^(\d+)(-\d+)?$", 1).try_cast("bigint").alias("lo"),
        F.coalesce(F.regexp_extract(text, r"^\d+-(\d+)$", 1).try_cast("bigint"),
                   F.regexp_extract(text, r"^(\d+)$", 1).try_cast("bigint")).alias("hi"))
    products = product_pages(catalog).select("product_id").distinct()
    # Ranges are cut to the ids that the catalogue has, and then listed.
    lo = F.greatest("lo", products.select(F.min("product_id").cast("bigint")).scalar())
    hi = F.least("hi", products.select(F.max("product_id").cast("bigint")).scalar())
    listed = bounds.where("lo <= hi").withColumn("lo", lo).withColumn("hi", hi).withColumn(
        "listed", F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))))
    return listed.join(products, F.col("listed") == F.col("product_id")).drop("lo", "hi", "listed")


def unpromoted_times(promoted: DataFrame, products: DataFrame, first: Column, last: Column) -> DataFrame:
    """Times from ``first`` to ``last`` when no campaign promotes a product: a row per gap, with both ends in it."""
    tick = F.expr("INTERVAL '0.000001' SECOND")
    ends = products.select("product_id", (last + tick).alias("start_date"), last.alias("end_date"))
    before = F.max("end_date").over(Window.partitionBy("product_id").orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, -1))
    return promoted.select(*ends.columns).unionByName(ends).select(
        "product_id", F.coalesce(before + tick, first).alias("start_date"), (F.col("start_date") - tick).alias("end_date")) \
        .where("start_date <= end_date")


def promotion_effect(events: DataFrame, catalog: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Views, cart adds and purchased adds of every product during each campaign for it, and outside of any.

    An event counts for every campaign that promotes its product at that moment, and for none (null) if no campaign
    does. The times without a campaign are looked up like campaigns, so events need no second look for those that no
    campaign holds. Only cart adds are looked up among the visits with a purchase.
    """
    # Stored, so that the planner knows how few they are.
    promoted = stored_step(promoted_products(campaigns, catalog))
    pages = product_pages(catalog).select("page_id", "product_id")
    products = pages.select("product_id").distinct()
    buyers = events.where(F.col("event_type") == PURCHASE).select("visit_id").distinct().withColumn("bought", F.lit(1))

    n_tasks = task_count(events, TASK_EVENTS)

    def seen(kind):
        found = events.where(F.col("event_time").isNotNull() & (F.col("event_type") == kind))
        return by_stretch(found.join(pages, "page_id", "left_semi"), n_tasks).dropDuplicates().join(pages, "page_id")

    views = seen(PAGE_VIEW).select("product_id", "event_time", "event_type", F.lit(None).cast("int").alias("bought"))
    adds = seen(ADD_TO_CART).join(buyers, "visit_id", "left").select(*views.columns)
    # All times before the first campaign count as the day before it, and those after the last as the day after it.
    day, any_time = F.expr("INTERVAL '1' DAY"), F.expr("TIMESTAMP_NTZ '2020-01-01'")
    held = promoted.where("start_date <= end_date")
    first = held.select(F.coalesce(F.min("start_date"), any_time) - day).scalar()
    last = held.select(F.coalesce(F.max("end_date"), any_time) + day).scalar()
    moments = views.unionByName(adds).withColumn("event_time", F.greatest(first, F.least(last, "event_time")))
    times = promoted.unionByName(unpromoted_times(held, products, first, last), allowMissingColumns=True)
    added = F.col("event_type") == ADD_TO_CART
    per = interval_join(moments, "event_time", times, "start_date", "end_date", ["product_id"]).groupBy(
        F.col("campaign_id").alias("c"), F.col("product_id").alias("p")).agg(
            F.count_if(~added).alias("n_views"), F.count_if(added).alias("n_cart_adds"),
            F.count_if(added & F.col("bought").isNotNull()).alias("n_purchased"))
    counts = ["n_views", "n_cart_adds", "n_purchased"]
    rows = promoted.select("campaign_id", "product_id").unionByName(
        products.withColumn("campaign_id", F.lit(None).cast("bigint")))
    return rows.join(per, F.col("campaign_id").eqNullSafe(F.col("c")) & (F.col("product_id") == F.col("p")), "left") \
        .select("campaign_id", "product_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in counts]) \
        .withColumn("view_to_purchase_pct", pct("n_purchased", "n_views"))


def purchase_times(events: DataFrame) -> DataFrame:
    """Exact percentiles of the seconds from a visit's first event to its first purchase, by the ads it had."""
    kind = F.col("event_type")
    ads = F.when(F.bool_or(kind == AD_CLICK), "clicked").when(F.bool_or(kind == AD_IMPRESSION), "seen").otherwise("unseen")
    visits = events.where("visit_id is not null and event_time is not null").groupBy("visit_id").agg(
        F.min("event_time").alias("began"), F.min(F.when(kind == PURCHASE, F.col("event_time"))).alias("bought"),
        ads.alias("ad_group"))
    took = visits.select("ad_group", (F.timestamp_diff("MICROSECOND", "began", "bought") / 1e6).alias("seconds"))
    return selected_quantiles(took, "seconds", (0.5, 0.8, 0.95), ("p50", "p80", "p95"), ["ad_group"]) \
        .withColumnRenamed("n", "n_visits")


def daily_users(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """The users of every day as bitmaps: ``day``, ``bucket`` and ``users``, a bit for each user id of the bucket."""
    days = events.where("event_time is not null").select("cookie_id", F.to_date("event_time").alias("day")).distinct()
    owners = visitors.where("user_id is not null").select("user_id", "cookie_id").distinct()
    return days.join(owners, "cookie_id").groupBy("day", F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))


def users_in_spans(daily: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Exact distinct users in the spans that end with each day, by column name and length, from stored bitmaps.

    Every stored day is merged into the spans that it is part of, so that no event is read again.
    """
    longest = max(lengths.values())
    last = daily.select(F.max("day")).scalar()
    spans = daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))).withColumn(
        "end", F.date_add("day", F.col("later"))).where(F.col("end") <= last)
    merged = spans.groupBy("end", "bucket").agg(*[
        F.bitmap_or_agg(F.when(F.col("later") < n, F.col("users")).otherwise(F.lit(b""))).alias(name)
        for name, n in lengths.items()])
    return merged.groupBy(F.col("end").alias("day")).agg(*[F.sum(F.bitmap_count(n)).alias(n) for n in lengths])


def active_users(daily: DataFrame) -> DataFrame:
    """Users of every calendar day, of the 7 and 30 days that end with it, and those who were never active before."""
    so_far = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.bitmap_count(F.bitmap_or_agg("users").over(so_far))
    new = daily.withColumn("known", known).withColumn("before", F.lag("known", 1, 0).over(
        Window.partitionBy("bucket").orderBy("day"))).groupBy("day").agg(F.sum(F.col("known") - F.col("before")).alias("new_users"))
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("z")).where("a is not null").select(
        F.explode(F.sequence("a", "z")).alias("day"))
    spans = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
    return days.join(users_in_spans(daily, spans), "day", "left").join(new, "day", "left").select(
        "day", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in (*spans, "new_users")])


def run_promotion_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotion_effect(_events(spark, base_dir), _catalog(spark, base_dir), read_table(spark, base_dir, "campaigns"))


def run_purchase_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_times(_events(spark, base_dir, "visit_id", "event_type", "event_time"))


def run_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each day's users in the growing table ``click_daily_users`` and report from it."""
    daily = daily_users(_events(spark, base_dir, "cookie_id", "event_time"), read_table(spark, base_dir, "visitors"))
    return active_users(add_periods(daily, "click_daily_users", "day"))


def run_ad_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_credit(read_table(spark, base_dir, "page_events"))
