"""Delivery: order lines with modifiers, courier trips, recipes, revenue and ratings.

Raw input is ``pizza_lines`` (one row per item ordered; identical rows are
real, separate items; modifiers are messy comma lists), ``courier_trips``
(the raw all-text courier feed, re-sent copies included) and the fixed
``pizza_recipes``.

Scale notes: trips are cleaned to one row per order and joined to lines by
order id; line-level work (modifier parsing, component quantities, labels)
is row-local array expressions, so the only shuffles are the join on order
id and the small final aggregates. Recipes are broadcast by the planner
when their measured size is under the broadcast threshold.
Customers are skewed (a few order very often), so nothing is partitioned by
customer before it has been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import band, decode, parse_int_list, pct, weekday_name, weekday_sunday0
from bizlens.functions.dates import day_block_week, parse_timestamp
from bizlens.functions.text import clean_text, is_missing_text
from bizlens.operators.cleaning import enough_partitions, parse_measure, split_quarantine
from bizlens.operators.lifecycle import ordered_index
from bizlens.operators.metrics import keep_max
from bizlens.operators.ordered import running
from bizlens.operators.orders import (
    common_members, component_quantities, component_weights, fulfilment, modifier_text,
    order_economics, quantities_text, recipe_arrays, recipe_components,
)
from bizlens.operators.orders import speed as speed_of
from bizlens.sources import read_table, write_table
from bizlens.sources.sinks import register_view, stored_step, version_path

# Fixed item prices by pizza id; other pizzas are unpriced (revenue 0).
PRICES = {1: 12, 2: 10}
EXTRA_CHARGE = 1           # per extra topping added
PREMIUM_TOPPING = 4        # topping charged once more when added as an extra
PAY_PER_KM = "0.30"        # runner pay per km of an order's distance
# Rating bands by duration in minutes: <= 15 -> 5, <= 20 -> 4, <= 25 -> 3, <= 30 -> 2, else 1.
RATING_EDGES = ((15, 5), (20, 4), (25, 3), (30, 2))
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("min", "mins", "minute", "minutes")

TRIP_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min",
                "cancellation", "cancelled", "delivered"]
RAW_TRIP_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration",
                    "cancellation"]
RATINGS_SCHEMA = "order_id BIGINT, runner_id INT, duration_min INT, runner_rating INT"


def price_of(pizza_id) -> F.Column:
    """Fixed price of a pizza id as money; 0 for unpriced pizzas."""
    return F.coalesce(decode(pizza_id, PRICES), F.lit(0)).cast("decimal(18,2)")


# ---------------------------------------------------------------------------
# cleaning

def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the raw trip feed into (typed trips, quarantined raw rows).

    Exact copies collapse; sentinels become null; distance and duration lose
    their units; a present value that fails to parse quarantines its row.
    cancelled = a cancellation text is present; delivered = picked up and
    not cancelled.
    """
    # Hash by order id: the de-duplication needs no other exchange, and every
    # later join or grouping by order id reuses this partitioning.
    raw = trips.select(*RAW_TRIP_COLUMNS).repartition(*enough_partitions(trips), "order_id").dropDuplicates()
    pickup = parse_timestamp(F.col("pickup_time"))
    pickup_bad = ~is_missing_text("pickup_time") & pickup.isNull()
    distance, distance_bad = parse_measure("distance", DISTANCE_UNITS, "double")
    duration, duration_bad = parse_measure("duration", DURATION_UNITS, "int")
    typed = raw.select(
        *RAW_TRIP_COLUMNS,
        F.when(~is_missing_text("pickup_time"), pickup).alias("__pickup"),
        distance.alias("distance_km"), duration.alias("duration_min"),
        clean_text("cancellation").alias("__cancellation"),
        (pickup_bad | distance_bad | duration_bad).alias("__bad"))
    typed = typed.select(
        *RAW_TRIP_COLUMNS, "__pickup", "distance_km", "duration_min", "__bad",
        F.col("__cancellation").isNotNull().alias("cancelled"))
    typed = typed.withColumn(
        "delivered", F.col("__pickup").isNotNull() & ~F.col("cancelled"))
    clean, quarantine = split_quarantine(
        typed, F.col("__bad"),
        keep=["order_id", "runner_id", F.col("__pickup").alias("pickup_time"), "distance_km",
              "duration_min", clean_text("cancellation").alias("cancellation"), "cancelled",
              "delivered"],
        raw=RAW_TRIP_COLUMNS)
    return clean, quarantine


def clean_trips(trips: DataFrame) -> DataFrame:
    return split_trips(trips)[0]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Number lines within each order and parse modifiers into integer lists.

    Lines of an order are numbered after sorting by pizza, raw exclusions,
    raw extras and order time (nulls first); identical lines are
    interchangeable, so the numbering is deterministic up to equal rows.
    Numbering uses a skew-safe ordered index, so a very large order is split
    over several tasks.
    """
    numbered = ordered_index(lines, "order_id", ["pizza_id", "exclusions", "extras",
                                                 "order_time"], out="__line")
    return numbered.select(
        "order_id", F.col("__line").cast("int").alias("line_id"), "customer_id",
        "pizza_id", parse_int_list("exclusions").alias("exclusions"),
        parse_int_list("extras").alias("extras"), "order_time")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with parsed modifier lists but no line numbering (no shuffle)."""
    return lines.select("order_id", "customer_id", "pizza_id",
                        parse_int_list("exclusions").alias("exclusions"),
                        parse_int_list("extras").alias("extras"), "order_time")


def delivered_orders(trips: DataFrame) -> DataFrame:
    return clean_trips(trips).where("delivered")


def delivered_lines(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Lines (modifiers parsed) whose order has a delivered trip."""
    ids = delivered_orders(trips).select("order_id")
    return parsed_lines(lines).join(ids, "order_id", "left_semi")


def components(recipes: DataFrame) -> DataFrame:
    """Recipe lists as one row per pizza and distinct topping."""
    return recipe_components(recipes, "pizza_id", "pizza_name", "toppings", "topping_id")


def clean_names(recipes: DataFrame) -> DataFrame:
    """Report names by pizza id, whatever the recipe table calls it."""
    name = F.when(F.col("pizza_id") == 1, "Meat Lovers").otherwise("Vegetarian")
    return recipes.select("pizza_id").distinct().withColumn("pizza_name", name)


def base_usage(lines: DataFrame, trips: DataFrame, recipes: DataFrame) -> DataFrame:
    """How often delivered lines used each recipe topping, before exclusions and extras."""
    delivered = lines.join(delivered_orders(trips).select("order_id"), "order_id", "left_semi")
    used = delivered.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n_used"))
    return components(recipes).join(used, "pizza_id").select("pizza_id", "pizza_name", "topping_id", "n_used")


def _with_recipe(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    arrays = recipe_arrays(components(recipes), "pizza_id", "topping_id", "__recipe")
    names = recipes.select("pizza_id", "pizza_name").join(arrays, "pizza_id", "left")
    return lines.join(names, "pizza_id", "left")


def _label_name() -> F.Column:
    return F.coalesce(F.col("pizza_name"),
                      F.concat(F.lit("Pizza "), F.col("pizza_id").cast("string")))


# ---------------------------------------------------------------------------
# recipes

def recipe_matrix(recipes: DataFrame) -> DataFrame:
    """Every (topping in any recipe, pizza) pair with whether the pizza uses it.

    The topping list of the whole catalogue is one small array (a scalar
    subquery) exploded per pizza, so the pairs come from the two tiny
    catalogue tables and never from fact rows.
    """
    comp = components(recipes)
    all_toppings = comp.select(F.array_sort(F.collect_set("topping_id"))).scalar()
    pairs = recipes.select("pizza_id").distinct().select(
        F.explode(all_toppings).alias("topping_id"), "pizza_id")
    used = comp.select("topping_id", "pizza_id", F.lit(True).alias("__in"))
    return (pairs.join(used, ["topping_id", "pizza_id"], "left")
            .select("topping_id", "pizza_id",
                    F.coalesce("__in", F.lit(False)).alias("in_recipe")))


def common_components(recipes: DataFrame) -> DataFrame:
    """Toppings in the list of every pizza that has a non-empty list."""
    return common_members(components(recipes), "pizza_id", "topping_id", "n_pizzas")


# ---------------------------------------------------------------------------
# line counts

def volume(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count("*").alias("n_lines"),
                     F.count_distinct("order_id").alias("n_orders"),
                     F.count_distinct("customer_id").alias("n_customers"))


def by_runner(trips: DataFrame) -> DataFrame:
    return clean_trips(trips).groupBy("runner_id").agg(
        F.count("*").alias("n_trips"), F.count_if("delivered").alias("n_delivered"),
        F.count_if("cancelled").alias("n_cancelled"))


def by_item(lines: DataFrame, trips: DataFrame, recipes: DataFrame) -> DataFrame:
    counts = delivered_lines(lines, trips).groupBy("pizza_id").agg(
        F.count("*").alias("n_delivered_lines"))
    names = recipes.select("pizza_id", "pizza_name")
    return counts.join(names, "pizza_id", "left").select("pizza_id", "pizza_name",
                                                         "n_delivered_lines")


def customer_mix(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    counts = lines.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("n_lines"))
    names = recipes.select("pizza_id", "pizza_name")
    return counts.join(names, "pizza_id", "left").select("customer_id", "pizza_id",
                                                         "pizza_name", "n_lines")


def largest_order(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered order(s) with the most lines, one row per customer named on them.

    Lines are counted per order and customer once; only the few largest orders look for their customers.
    """
    parties = stored_step(delivered_lines(lines, trips).groupBy("order_id", "customer_id").agg(F.count("*").alias("n")))
    per_order = parties.groupBy("order_id").agg(F.sum("n").alias("n_lines"))
    biggest = stored_step(keep_max(per_order, "n_lines"))
    return parties.join(biggest, "order_id").select("order_id", "customer_id", "n_lines")


def changes(lines: DataFrame, trips: DataFrame) -> DataFrame:
    dl = delivered_lines(lines, trips)
    has_ex, has_extra = F.size("exclusions") > 0, F.size("extras") > 0
    return dl.groupBy("customer_id").agg(
        F.count_if(has_ex | has_extra).alias("n_changed"),
        F.count_if(~(has_ex | has_extra)).alias("n_unchanged"),
        F.count_if(has_ex & has_extra).alias("n_both"))


def by_hour(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_time").isNotNull())
            .groupBy(F.hour("order_time").alias("order_hour"))
            .agg(F.count("*").alias("n_lines")))


def by_weekday(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_time").isNotNull())
            .groupBy(weekday_sunday0("order_time").alias("weekday_num"),
                     weekday_name("order_time").alias("weekday_name"))
            .agg(F.count("*").alias("n_lines")))


def signups(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Runners per 7-day block of the year in which they first appear.

    The feed has no registration table, so a runner's registration date is
    taken as the earliest order date among orders assigned to them. Blocks
    count from 1 January of that year: days 1-7 are block 1.
    """
    first_order = lines.where(F.col("order_time").isNotNull()).groupBy("order_id").agg(
        F.min("order_time").alias("t"))
    assigned = clean_trips(trips).select("order_id", "runner_id")
    first_seen = assigned.join(first_order, "order_id").groupBy("runner_id").agg(
        F.to_date(F.min("t")).alias("registered"))
    return (first_seen.groupBy(F.year("registered").alias("year"),
                               day_block_week("registered").alias("signup_week"))
            .agg(F.count("*").alias("n_runners")))


def modifier_usage(lines: DataFrame) -> DataFrame:
    parsed = parsed_lines(lines)
    extra = parsed.select(F.explode("extras").alias("topping_id"), F.lit(1).alias("e"),
                          F.lit(0).alias("x"))
    excl = parsed.select(F.explode("exclusions").alias("topping_id"), F.lit(0).alias("e"),
                         F.lit(1).alias("x"))
    return extra.unionByName(excl).groupBy("topping_id").agg(
        F.sum("e").cast("bigint").alias("n_extra"), F.sum("x").cast("bigint").alias("n_excluded"))


def top_modifiers(lines: DataFrame) -> DataFrame:
    usage = modifier_usage(lines)
    long = usage.select("topping_id", F.expr(
        "stack(2, 'extra', n_extra, 'exclusion', n_excluded) AS (kind, n_times)"))
    long = long.where(F.col("n_times") > 0)
    return keep_max(long, "n_times", by=["kind"]).select("kind", "topping_id", "n_times")


# ---------------------------------------------------------------------------
# per-line descriptions and component usage

def line_labels(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    cl = clean_lines(lines)
    names = recipes.select("pizza_id", "pizza_name")
    joined = cl.join(names, "pizza_id", "left")
    label = F.concat(_label_name(), modifier_text(F.col("exclusions"), " - Exclude "),
                     modifier_text(F.col("extras"), " - Extra "))
    return joined.select("order_id", "line_id", label.alias("label"))


def ingredient_lists(lines: DataFrame, trips: DataFrame, recipes: DataFrame) -> DataFrame:
    ids = delivered_orders(trips).select("order_id")
    cl = clean_lines(lines.join(ids, "order_id", "left_semi"))
    joined = _with_recipe(cl, recipes)
    qty = component_quantities(F.col("__recipe"), F.col("extras"), F.col("exclusions"))
    text = F.concat(_label_name(), F.lit(": "), quantities_text(qty))
    return joined.select("order_id", "line_id", text.alias("ingredients"))


def component_usage(lines: DataFrame, trips: DataFrame, recipes: DataFrame) -> DataFrame:
    joined = _with_recipe(delivered_lines(lines, trips), recipes)
    weights = component_weights(F.col("__recipe"), F.col("extras"), F.col("exclusions"))
    per = joined.select(F.inline(weights))
    return (per.groupBy(F.col("component").cast("int").alias("topping_id"))
            .agg(F.sum("w").cast("bigint").alias("quantity"))
            .where(F.col("quantity") > 0))


# ---------------------------------------------------------------------------
# money

def revenue(lines: DataFrame, trips: DataFrame) -> DataFrame:
    dl = delivered_lines(lines, trips)
    price = price_of("pizza_id")
    extras = F.size("extras").cast("decimal(18,2)") * EXTRA_CHARGE
    premium = F.size(F.filter("extras", lambda x: x == PREMIUM_TOPPING)).cast("decimal(18,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    out = dl.agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("pizza_id").isin(*PRICES) | F.col("pizza_id").isNull())
        .alias("n_unpriced_lines"),
        F.sum(price).alias("base"), F.sum(price + extras).alias("with_extras"),
        F.sum(price + extras + premium).alias("with_premium"))
    return out.select(
        "n_lines", "n_unpriced_lines",
        F.coalesce("base", zero).cast("decimal(18,2)").alias("base_revenue"),
        F.coalesce("with_extras", zero).cast("decimal(18,2)").alias("revenue_with_extras"),
        F.coalesce("with_premium", zero).cast("decimal(18,2)").alias("revenue_with_premium"))


def net_revenue(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders: line revenue less runner pay per km, once per order."""
    orders = delivered_orders(trips).select("order_id", "distance_km")
    pay = F.coalesce(F.col("distance_km").cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)")
                     ) * F.lit(PAY_PER_KM).cast("decimal(4,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    per_order = order_economics(parsed_lines(lines), orders, "order_id", price_of("pizza_id"), pay)
    totals = per_order.agg(F.count("*").alias("n_orders"),
                           F.coalesce(F.sum("revenue"), zero).alias("rev"),
                           F.coalesce(F.sum("cost"), zero).alias("pay"))
    revenue, runner_pay = F.col("rev").cast("decimal(18,2)"), F.col("pay").cast("decimal(18,2)")
    return totals.select("n_orders", revenue.alias("revenue"), runner_pay.alias("runner_pay"),
                         (revenue - runner_pay).cast("decimal(18,2)").alias("net"))


# ---------------------------------------------------------------------------
# trip measures (order grain)

def _measured(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with their waiting time, speed and number of lines."""
    return fulfilment(lines, delivered_orders(trips), "order_id", "order_time", "pickup_time", "distance_km", "duration_min")


def _waits(lines: DataFrame, trips: DataFrame) -> DataFrame:
    return _measured(lines, trips).where(F.col("order_time").isNotNull())


def pickup_wait(lines: DataFrame, trips: DataFrame) -> DataFrame:
    return _waits(lines, trips).groupBy("runner_id").agg(
        F.count("*").alias("n_orders"), F.avg("wait_min").alias("avg_wait_min"))


def prep_by_size(lines: DataFrame, trips: DataFrame) -> DataFrame:
    return _waits(lines, trips).groupBy("n_lines").agg(
        F.count("*").alias("n_orders"), F.avg("wait_min").alias("avg_wait_min"))


def distance_by_customer(lines: DataFrame, trips: DataFrame) -> DataFrame:
    orders = delivered_orders(trips).where(F.col("distance_km").isNotNull()).select(
        "order_id", "distance_km")
    parties = lines.select("order_id", "customer_id").distinct()
    return orders.join(parties, "order_id").groupBy("customer_id").agg(
        F.count("*").alias("n_orders"), F.avg("distance_km").alias("avg_distance_km"))


def duration_range(trips: DataFrame) -> DataFrame:
    d = delivered_orders(trips).where(F.col("duration_min").isNotNull())
    return d.agg(F.max("duration_min").alias("max_duration_min"),
                 F.min("duration_min").alias("min_duration_min")).withColumn(
        "range_min", F.col("max_duration_min") - F.col("min_duration_min"))


def speed(trips: DataFrame) -> DataFrame:
    d = delivered_orders(trips).where(F.col("distance_km").isNotNull()
                                      & (F.col("duration_min") > 0))
    d = d.withColumn("s", speed_of("distance_km", "duration_min"))
    return d.groupBy("runner_id").agg(
        F.count("*").alias("n_trips"), F.avg("s").alias("avg_speed_kmh"),
        F.min("s").alias("min_speed_kmh"), F.max("s").alias("max_speed_kmh"))


def success_rate(trips: DataFrame) -> DataFrame:
    counts = clean_trips(trips).groupBy("runner_id").agg(
        F.count("*").alias("n_trips"), F.count_if("delivered").alias("n_delivered"))
    return counts.withColumn("success_pct", pct("n_delivered", "n_trips"))


def ratings(trips: DataFrame) -> DataFrame:
    """Rating 5..1 for each delivered order with a duration, by duration band."""
    d = delivered_orders(trips).where(F.col("duration_min").isNotNull())
    edges, stars = zip(*RATING_EDGES)
    rating = band("duration_min", edges, stars, above=1)
    return d.select("order_id", "runner_id", "duration_min",
                    rating.cast("int").alias("runner_rating"))


def report(lines: DataFrame, trips: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """One row per delivered order and customer: parties, rating, times and measures."""
    orders = _measured(lines, trips).drop("n_lines")
    per_customer = (lines.join(orders.select("order_id"), "order_id", "left_semi")
                    .groupBy("order_id", "customer_id").agg(F.count("*").alias("n_lines")))
    rated = stored_ratings.select("order_id", "runner_rating")
    return per_customer.join(orders, "order_id").join(rated, "order_id", "left").select(
        "order_id", "customer_id", "runner_id", "runner_rating", "order_time", "pickup_time",
        "wait_min", "duration_min", "speed_kmh", "n_lines")


# ---------------------------------------------------------------------------
# (spark, base_dir) entry points

def _lines(spark, base_dir):
    return read_table(spark, base_dir, "pizza_lines")


def _trips(spark, base_dir):
    return read_table(spark, base_dir, "courier_trips")


def _recipes(spark, base_dir):
    return read_table(spark, base_dir, "pizza_recipes")


def line_facts(lines: DataFrame, trips: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each cleaned line whose order has a trip, delivered or not, with its pizza's name and the trip."""
    trip = clean_trips(trips).select("order_id", "runner_id", "pickup_time", "distance_km",
                                     "duration_min", "delivered")
    names = recipes.select("pizza_id", "pizza_name")
    return clean_lines(lines).join(trip, "order_id").join(names, "pizza_id", "left").select(
        "order_id", "line_id", "customer_id", "pizza_id", "pizza_name", "exclusions", "extras",
        "order_time", "runner_id", "pickup_time", "distance_km", "duration_min", "delivered")


def run_line_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line facts, also registered as the session view ``delivery_line_facts``."""
    return register_view(line_facts(_lines(spark, base_dir), _trips(spark, base_dir),
                                    _recipes(spark, base_dir)), "delivery_line_facts")


def run_clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed trip table and its quarantine; returns the typed table."""
    clean, quarantine = split_trips(_trips(spark, base_dir))
    write_table(quarantine, "courier_trips_quarantine")
    return write_table(clean, "courier_trips_clean")


def run_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(clean_lines(_lines(spark, base_dir)), "pizza_lines_clean")


def run_recipe_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return components(_recipes(spark, base_dir))


def run_clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(clean_names(_recipes(spark, base_dir)), "pizza_names")


def run_base_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_usage(_lines(spark, base_dir), _trips(spark, base_dir), _recipes(spark, base_dir))


def run_recipe_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return recipe_matrix(_recipes(spark, base_dir))


def run_common_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_components(_recipes(spark, base_dir))


def run_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume(_lines(spark, base_dir))


def run_by_runner(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_runner(_trips(spark, base_dir))


def run_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_item(_lines(spark, base_dir), _trips(spark, base_dir), _recipes(spark, base_dir))


def run_customer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_mix(_lines(spark, base_dir), _recipes(spark, base_dir))


def run_largest_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_order(_lines(spark, base_dir), _trips(spark, base_dir))


def run_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes(_lines(spark, base_dir), _trips(spark, base_dir))


def run_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_hour(_lines(spark, base_dir))


def run_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_weekday(_lines(spark, base_dir))


def run_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    return signups(_trips(spark, base_dir), _lines(spark, base_dir))


def run_pickup_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    return pickup_wait(_lines(spark, base_dir), _trips(spark, base_dir))


def run_prep_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep_by_size(_lines(spark, base_dir), _trips(spark, base_dir))


def run_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return distance_by_customer(_lines(spark, base_dir), _trips(spark, base_dir))


def run_duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_range(_trips(spark, base_dir))


def run_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return speed(_trips(spark, base_dir))


def run_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return success_rate(_trips(spark, base_dir))


def run_top_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_modifiers(_lines(spark, base_dir))


def run_modifier_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return modifier_usage(_lines(spark, base_dir))


def run_line_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_labels(_lines(spark, base_dir), _recipes(spark, base_dir))


def run_component_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_usage(_lines(spark, base_dir), _trips(spark, base_dir),
                           _recipes(spark, base_dir))


def run_ingredient_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingredient_lists(_lines(spark, base_dir), _trips(spark, base_dir),
                            _recipes(spark, base_dir))


def run_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue(_lines(spark, base_dir), _trips(spark, base_dir))


def run_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_revenue(_lines(spark, base_dir), _trips(spark, base_dir))


def store_ratings(spark: SparkSession, rated: DataFrame) -> DataFrame:
    """Create ``delivery.runner_ratings`` with its declared schema and fill it by column name.

    A rerun creates the table afresh in a new folder, replacing the earlier
    contents under the same name. Columns are matched by name and
    put in table order before the insert, so the insert never depends on
    the producer's column order.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS delivery")
    location = version_path(spark, "delivery.runner_ratings")
    spark.sql("DROP TABLE IF EXISTS delivery.runner_ratings")
    spark.sql(f"CREATE TABLE delivery.runner_ratings ({RATINGS_SCHEMA}) "
              f"USING parquet LOCATION '{location}'")
    table_cols = spark.table("delivery.runner_ratings").columns
    types = dict(spark.table("delivery.runner_ratings").dtypes)
    rated.select(*[F.col(c).cast(types[c]) for c in table_cols]).write.insertInto(
        "delivery.runner_ratings", overwrite=True)
    return spark.table("delivery.runner_ratings")


def run_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_ratings(spark, ratings(_trips(spark, base_dir)))


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report per delivered order, reading the ratings table (written first)."""
    stored = run_ratings(spark, base_dir)
    return report(_lines(spark, base_dir), _trips(spark, base_dir), stored)




# ---------------------------------------------------------------------------
# planning

#: Earlier weeks whose orders a forecast averages.
FORECAST_WEEKS = 8


def peak_load(trips: DataFrame) -> DataFrame:
    """Orders on the road on each day, the most at the same moment, and the first moment with that many.

    An order is on the road from its pickup until its duration is over. Orders that begin or end at a moment
    are added up first, and the running total over all moments is taken in slices of time.
    """
    road = delivered_orders(trips).where("duration_min > 0").select(
        F.col("pickup_time").alias("began"), F.expr("pickup_time + make_dt_interval(0, 0, duration_min)").alias("ended"))
    last_day = F.to_date(F.expr("ended - interval 1 microsecond"))
    days = road.select("began", F.explode(F.sequence(F.to_date("began"), last_day)).alias("day"))
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_trips"))
    # Each day's first moment counts as well, as orders may be on the road since the day before.
    changes = road.select(F.col("began").alias("at"), F.lit(1).alias("n")).unionAll(road.select("ended", F.lit(-1))).unionAll(
        per_day.select(F.col("day").cast("timestamp_ntz"), F.lit(0)))
    moments = changes.groupBy("at").agg(F.sum("n").alias("n"))
    loads = running(moments, [], [F.col("at").asc()], {"orders": F.col("n")})
    peaks = loads.groupBy(F.to_date("at").alias("day")).agg(
        F.max("orders").alias("peak_orders"), F.min_by("at", F.struct(-F.col("orders"), F.col("at"))).alias("peak_time"))
    return per_day.join(peaks, "day").select("day", "n_trips", "peak_orders", "peak_time")


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Pizzas expected in each hour of the coming week and of the last known one, beside those ordered.

    An hour's forecast is the mean of the same hour in the eight weeks before, or in as many as there are. So the last known week
    is forecast from earlier ones only, as a test. Without an earlier week nothing is expected.
    """
    ordered = lines.where("order_time is not null").groupBy(
        F.to_date("order_time").alias("day"), F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    ends = ordered.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("last is not null")
    hours = ends.withColumn("forecast_date", F.explode(F.sequence(F.date_sub("last", 6), F.date_add("last", 7)))) \
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    earlier = hours.withColumn("day", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(FORECAST_WEEKS)), lambda week: F.date_sub(F.col("forecast_date"), week * 7)))).where("day >= first")
    means = earlier.join(ordered, ["day", "hour"], "left").groupBy("forecast_date", "hour").agg(
        F.avg(F.coalesce("n", F.lit(0))).alias("expected"))
    known = ordered.select(F.col("day").alias("forecast_date"), "hour", "n")
    return hours.join(means, ["forecast_date", "hour"], "left").join(known, ["forecast_date", "hour"], "left").select(
        "forecast_date", "hour", F.coalesce("expected", F.lit(0.0)).alias("expected_pizzas"),
        F.when(F.col("forecast_date") <= F.col("last"), F.coalesce("n", F.lit(0))).alias("n_pizzas"))


def run_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_load(read_table(spark, base_dir, "courier_trips"))


def run_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_forecast(read_table(spark, base_dir, "pizza_lines").select("order_time"))
