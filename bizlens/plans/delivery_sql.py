"""Delivery results stated in SQL (DuckDB dialect), over the raw tables by name.

Independent formulations used by the tests to check the Spark jobs.
"""


def _missing(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c}, ' \t\n\r')) IN ('', 'null'))"


def _int_list(c: str) -> str:
    return (f"CASE WHEN {_missing(c)} THEN []::INT[] ELSE list_transform(list_filter("
            f"list_transform(string_split({c}, ','), lambda x: trim(x, ' \t\n\r')), "
            f"lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS INT) IS NOT NULL), "
            f"lambda x: CAST(x AS INT)) END")


TRIPS = f"""
trips_raw AS (SELECT DISTINCT * FROM courier_trips),
trips_txt AS (
  SELECT order_id, runner_id,
    CASE WHEN NOT {_missing('pickup_time')} THEN trim(pickup_time, ' \t\n\r') END AS p,
    CASE WHEN NOT {_missing('distance')} THEN regexp_replace(lower(distance), '\\s+', '', 'g') END AS d,
    CASE WHEN NOT {_missing('duration')} THEN regexp_replace(lower(duration), '\\s+', '', 'g') END AS u,
    CASE WHEN NOT {_missing('cancellation')} THEN trim(cancellation, ' \t\n\r') END AS c
  FROM trips_raw),
trips_typed AS (
  SELECT order_id, runner_id, p, d, u, c,
    CASE WHEN regexp_matches(p, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime(p, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    TRY_CAST(regexp_extract(d, '^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))(km)?$', 1) AS DOUBLE)
      AS distance_km,
    TRY_CAST(regexp_extract(u, '^([+-]?[0-9]+)(minutes|minute|mins|min)?$', 1) AS INT)
      AS duration_min
  FROM trips_txt),
trips AS (
  SELECT order_id, runner_id, pickup_time, distance_km, duration_min, c AS cancellation,
         c IS NOT NULL AS cancelled, pickup_time IS NOT NULL AND c IS NULL AS delivered
  FROM trips_typed
  WHERE NOT ((p IS NOT NULL AND pickup_time IS NULL) OR (d IS NOT NULL AND distance_km IS NULL)
             OR (u IS NOT NULL AND duration_min IS NULL))),
done AS (SELECT * FROM trips WHERE delivered),
lines AS (
  SELECT order_id, customer_id, pizza_id, {_int_list('exclusions')} AS exclusions,
         {_int_list('extras')} AS extras, order_time
  FROM pizza_lines),
dlines AS (SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM done)),
recipe AS (
  SELECT DISTINCT pizza_id, pizza_name, TRY_CAST(trim(t, ' \t\n\r') AS INT) AS topping_id
  FROM (SELECT pizza_id, pizza_name, unnest(string_split(toppings, ',')) AS t FROM pizza_recipes)
  WHERE TRY_CAST(trim(t, ' \t\n\r') AS INT) IS NOT NULL)
"""

CLEAN_TRIPS_SQL = f"WITH {TRIPS} SELECT * FROM trips"

CLEAN_LINES_SQL = f"""
SELECT order_id,
  CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS FIRST,
       exclusions NULLS FIRST, extras NULLS FIRST, order_time NULLS FIRST) AS INT) AS line_id,
  customer_id, pizza_id, {_int_list('exclusions')} AS exclusions, {_int_list('extras')} AS extras,
  order_time
FROM pizza_lines
"""

VOLUME_SQL = """
SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers FROM pizza_lines
"""

BY_RUNNER_SQL = f"""
WITH {TRIPS}
SELECT runner_id, count(*) AS n_trips, count(*) FILTER (WHERE delivered) AS n_delivered,
       count(*) FILTER (WHERE cancelled) AS n_cancelled
FROM trips GROUP BY runner_id
"""

BY_ITEM_SQL = f"""
WITH {TRIPS}
SELECT l.pizza_id, r.pizza_name, count(*) AS n_delivered_lines
FROM dlines l LEFT JOIN pizza_recipes r USING (pizza_id) GROUP BY l.pizza_id, r.pizza_name
"""

CUSTOMER_MIX_SQL = """
SELECT l.customer_id, l.pizza_id, r.pizza_name, count(*) AS n_lines
FROM pizza_lines l LEFT JOIN pizza_recipes r USING (pizza_id)
GROUP BY l.customer_id, l.pizza_id, r.pizza_name
"""

LARGEST_ORDER_SQL = f"""
WITH {TRIPS},
per AS (SELECT order_id, count(*) AS n_lines FROM dlines GROUP BY order_id)
SELECT DISTINCT p.order_id, l.customer_id, p.n_lines
FROM per p JOIN dlines l USING (order_id)
WHERE p.n_lines = (SELECT max(n_lines) FROM per)
"""

CHANGES_SQL = f"""
WITH {TRIPS}
SELECT customer_id,
  count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS n_changed,
  count(*) FILTER (WHERE NOT (len(exclusions) > 0 OR len(extras) > 0)) AS n_unchanged,
  count(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS n_both
FROM dlines GROUP BY customer_id
"""

BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INT) AS order_hour, count(*) AS n_lines
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1
"""

BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(order_time) AS INT) AS weekday_num, dayname(order_time) AS weekday_name,
       count(*) AS n_lines
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

_WAITS = f"""
WITH {TRIPS},
o AS (SELECT order_id, min(order_time) AS order_time, count(*) AS n_lines
      FROM pizza_lines GROUP BY order_id),
w AS (SELECT d.runner_id, o.n_lines,
             date_diff('microsecond', o.order_time, d.pickup_time) / 60000000.0 AS wait_min
      FROM done d JOIN o USING (order_id) WHERE o.order_time IS NOT NULL)
"""

PICKUP_WAIT_SQL = _WAITS + """
SELECT runner_id, count(*) AS n_orders, avg(wait_min)::DOUBLE AS avg_wait_min
FROM w GROUP BY runner_id
"""

PREP_BY_SIZE_SQL = _WAITS + """
SELECT n_lines, count(*) AS n_orders, avg(wait_min)::DOUBLE AS avg_wait_min
FROM w GROUP BY n_lines
"""

DISTANCE_SQL = f"""
WITH {TRIPS},
parties AS (SELECT DISTINCT order_id, customer_id FROM pizza_lines)
SELECT p.customer_id, count(*) AS n_orders, avg(d.distance_km)::DOUBLE AS avg_distance_km
FROM done d JOIN parties p USING (order_id) WHERE d.distance_km IS NOT NULL
GROUP BY p.customer_id
"""

DURATION_RANGE_SQL = f"""
WITH {TRIPS}
SELECT max(duration_min) AS max_duration_min, min(duration_min) AS min_duration_min,
       max(duration_min) - min(duration_min) AS range_min
FROM done WHERE duration_min IS NOT NULL
"""

SPEED_SQL = f"""
WITH {TRIPS},
s AS (SELECT runner_id, distance_km * 60.0 / duration_min AS v FROM done
      WHERE distance_km IS NOT NULL AND duration_min > 0)
SELECT runner_id, count(*) AS n_trips, avg(v)::DOUBLE AS avg_speed_kmh,
       min(v)::DOUBLE AS min_speed_kmh, max(v)::DOUBLE AS max_speed_kmh
FROM s GROUP BY runner_id
"""

SUCCESS_RATE_SQL = f"""
WITH {TRIPS}
SELECT runner_id, count(*) AS n_trips, count(*) FILTER (WHERE delivered) AS n_delivered,
       (100.0 * count(*) FILTER (WHERE delivered) / count(*))::DOUBLE AS success_pct
FROM trips GROUP BY runner_id
"""

RECIPE_COMPONENTS_SQL = f"WITH {TRIPS} SELECT pizza_id, pizza_name, topping_id FROM recipe"

RECIPE_MATRIX_SQL = f"""
WITH {TRIPS}
SELECT t.topping_id, p.pizza_id,
       EXISTS (SELECT 1 FROM recipe r WHERE r.topping_id = t.topping_id
               AND r.pizza_id = p.pizza_id) AS in_recipe
FROM (SELECT DISTINCT topping_id FROM recipe) t, (SELECT DISTINCT pizza_id FROM pizza_recipes) p
"""

COMMON_COMPONENTS_SQL = f"""
WITH {TRIPS}
SELECT topping_id, count(DISTINCT pizza_id) AS n_pizzas FROM recipe GROUP BY topping_id
HAVING count(DISTINCT pizza_id) = (SELECT count(DISTINCT pizza_id) FROM recipe)
"""

MODIFIER_USAGE_SQL = f"""
WITH {TRIPS},
e AS (SELECT unnest(extras) AS topping_id, 1 AS e, 0 AS x FROM lines
      UNION ALL SELECT unnest(exclusions), 0, 1 FROM lines)
SELECT topping_id, sum(e)::BIGINT AS n_extra, sum(x)::BIGINT AS n_excluded FROM e
GROUP BY topping_id
"""

TOP_MODIFIERS_SQL = f"""
WITH u AS ({MODIFIER_USAGE_SQL}),
k AS (SELECT 'extra' AS kind, topping_id, n_extra AS n_times FROM u WHERE n_extra > 0
      UNION ALL SELECT 'exclusion', topping_id, n_excluded FROM u WHERE n_excluded > 0)
SELECT kind, topping_id, n_times FROM k
WHERE n_times = (SELECT max(n_times) FROM k k2 WHERE k2.kind = k.kind)
"""

_QUANTITIES = f"""
WITH {TRIPS},
cl AS ({CLEAN_LINES_SQL}),
dl AS (SELECT * FROM cl WHERE order_id IN (SELECT order_id FROM done)),
cand AS (
  SELECT DISTINCT dl.order_id, dl.line_id, dl.pizza_id, c.topping_id
  FROM dl, (SELECT pizza_id, topping_id FROM recipe
            UNION ALL SELECT NULL, NULL) c
  WHERE c.pizza_id = dl.pizza_id
  UNION
  SELECT order_id, line_id, pizza_id, unnest(extras) FROM dl),
q AS (
  SELECT cand.order_id, cand.line_id, cand.pizza_id, cand.topping_id,
    greatest(
      (CASE WHEN EXISTS (SELECT 1 FROM recipe r WHERE r.pizza_id = cand.pizza_id
                         AND r.topping_id = cand.topping_id) THEN 1 ELSE 0 END)
      + len(list_filter(dl.extras, lambda x: x = cand.topping_id))
      - (CASE WHEN list_contains(dl.exclusions, cand.topping_id) THEN 1 ELSE 0 END), 0) AS qty
  FROM cand JOIN dl USING (order_id, line_id))
"""

COMPONENT_USAGE_SQL = _QUANTITIES + """
SELECT topping_id, sum(qty)::BIGINT AS quantity FROM q GROUP BY topping_id HAVING sum(qty) > 0
"""

INGREDIENT_LISTS_SQL = _QUANTITIES + """,
names AS (
  SELECT dl.order_id, dl.line_id,
         coalesce(r.pizza_name, 'Pizza ' || CAST(dl.pizza_id AS VARCHAR)) AS name
  FROM dl LEFT JOIN pizza_recipes r USING (pizza_id)),
txt AS (
  SELECT order_id, line_id,
         string_agg(CASE WHEN qty > 1 THEN qty::VARCHAR || 'x' || topping_id::VARCHAR
                         ELSE topping_id::VARCHAR END, ', ' ORDER BY topping_id) AS t
  FROM q WHERE qty > 0 GROUP BY order_id, line_id)
SELECT n.order_id, n.line_id, n.name || ': ' || coalesce(txt.t, '') AS ingredients
FROM names n LEFT JOIN txt USING (order_id, line_id)
"""

LINE_LABELS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT cl.order_id, cl.line_id,
  coalesce(r.pizza_name, 'Pizza ' || CAST(cl.pizza_id AS VARCHAR))
  || CASE WHEN len(cl.exclusions) > 0 THEN ' - Exclude ' || array_to_string(
       list_sort(list_distinct(cl.exclusions)), ', ') ELSE '' END
  || CASE WHEN len(cl.extras) > 0 THEN ' - Extra ' || array_to_string(
       list_sort(list_distinct(cl.extras)), ', ') ELSE '' END AS label
FROM cl LEFT JOIN pizza_recipes r USING (pizza_id)
"""

_PRICE = "CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 ELSE 0 END"

REVENUE_SQL = f"""
WITH {TRIPS}
SELECT count(*) AS n_lines,
  count(*) FILTER (WHERE pizza_id IS NULL OR pizza_id NOT IN (1, 2)) AS n_unpriced_lines,
  CAST(coalesce(sum({_PRICE}), 0) AS DECIMAL(18,2)) AS base_revenue,
  CAST(coalesce(sum({_PRICE} + len(extras)), 0) AS DECIMAL(18,2)) AS revenue_with_extras,
  CAST(coalesce(sum({_PRICE} + len(extras) + len(list_filter(extras, lambda x: x = 4))), 0)
       AS DECIMAL(18,2)) AS revenue_with_premium
FROM dlines
"""

NET_REVENUE_SQL = f"""
WITH {TRIPS},
rev AS (SELECT order_id, sum({_PRICE}) AS rev FROM dlines GROUP BY order_id),
o AS (SELECT d.order_id, coalesce(r.rev, 0) AS rev,
             coalesce(CAST(d.distance_km AS DECIMAL(18,6)), 0) * 0.30 AS pay
      FROM done d LEFT JOIN rev r USING (order_id))
SELECT count(*) AS n_orders, CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(pay), 0) AS DECIMAL(18,2)) AS runner_pay,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) - CAST(coalesce(sum(pay), 0) AS DECIMAL(18,2)) AS net
FROM o
"""

RATINGS_SQL = f"""
WITH {TRIPS}
SELECT order_id, runner_id, duration_min,
  CAST(CASE WHEN duration_min <= 15 THEN 5 WHEN duration_min <= 20 THEN 4
            WHEN duration_min <= 25 THEN 3 WHEN duration_min <= 30 THEN 2 ELSE 1 END AS INT)
    AS runner_rating
FROM done WHERE duration_min IS NOT NULL
"""

REPORT_SQL = f"""
WITH {TRIPS},
first_time AS (SELECT order_id, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id),
per AS (SELECT order_id, customer_id, count(*) AS n_lines FROM pizza_lines
        WHERE order_id IN (SELECT order_id FROM done) GROUP BY order_id, customer_id),
rated AS ({RATINGS_SQL})
SELECT p.order_id, p.customer_id, d.runner_id, r.runner_rating, f.order_time, d.pickup_time,
       date_diff('microsecond', f.order_time, d.pickup_time) / 60000000.0 AS wait_min,
       d.duration_min,
       CASE WHEN d.duration_min > 0 THEN d.distance_km * 60.0 / d.duration_min END AS speed_kmh,
       p.n_lines
FROM per p JOIN done d USING (order_id) LEFT JOIN first_time f USING (order_id)
LEFT JOIN rated r USING (order_id)
"""

CLEAN_NAMES_SQL = """
SELECT DISTINCT pizza_id, CASE WHEN pizza_id = 1 THEN 'Meat Lovers' ELSE 'Vegetarian' END AS pizza_name
FROM pizza_recipes
"""

BASE_USAGE_SQL = f"""
WITH {TRIPS},
u AS (SELECT pizza_id, count(*) AS n_used FROM pizza_lines
      WHERE order_id IN (SELECT order_id FROM done) GROUP BY pizza_id),
r AS (SELECT DISTINCT pizza_id, pizza_name, CAST(trim(unnest(string_split(toppings, ','))) AS INT) AS topping_id
      FROM pizza_recipes)
SELECT pizza_id, pizza_name, topping_id, n_used FROM r JOIN u USING (pizza_id)
"""

LINE_FACTS_SQL = f"""
WITH {TRIPS}
SELECT l.order_id, l.line_id, l.customer_id, l.pizza_id, r.pizza_name, l.exclusions, l.extras, l.order_time,
       t.runner_id, t.pickup_time, t.distance_km, t.duration_min, t.delivered
FROM ({CLEAN_LINES_SQL}) l JOIN trips t ON t.order_id = l.order_id LEFT JOIN pizza_recipes r ON r.pizza_id = l.pizza_id
"""

PEAK_LOAD_SQL = f"""
WITH {TRIPS},
r AS (SELECT pickup_time AS a, pickup_time + to_minutes(duration_min) AS z FROM done WHERE duration_min > 0),
d AS (SELECT a, z, unnest(generate_series(a::DATE, (z - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS day FROM r),
n AS (SELECT day, count(*) AS n_trips FROM d GROUP BY day),
c AS (SELECT a AS t, 1 AS n FROM r UNION ALL SELECT z, -1 FROM r UNION ALL SELECT day::TIMESTAMP, 0 FROM n),
m AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS load FROM c GROUP BY t)
SELECT day, any_value(n_trips) AS n_trips, max(load)::BIGINT AS peak_orders, arg_min(t, (-load, t)) AS peak_time
FROM n JOIN m ON t::DATE = day GROUP BY day
"""

DEMAND_FORECAST_SQL = """
WITH o AS (SELECT order_time::DATE AS day, hour(order_time) AS hour, count(*) AS n FROM pizza_lines
           WHERE order_time IS NOT NULL GROUP BY ALL),
e AS (SELECT min(day) AS first, max(day) AS last FROM o),
f AS (SELECT first, last, last + d.range::INT AS forecast_date, h.range::INT AS hour FROM e, range(-6, 8) d, range(24) h),
w AS (SELECT f.*, o.n FROM f CROSS JOIN range(1, 9) k LEFT JOIN o ON o.hour = f.hour AND o.day = forecast_date - 7 * k.range::INT
      WHERE forecast_date - 7 * k.range::INT >= first)
SELECT f.forecast_date, f.hour,
       coalesce((SELECT avg(coalesce(n, 0)) FROM w WHERE w.forecast_date = f.forecast_date AND w.hour = f.hour), 0)::DOUBLE
         AS expected_pizzas,
       CASE WHEN f.forecast_date <= last THEN coalesce(o.n, 0) END AS n_pizzas
FROM f LEFT JOIN o ON o.day = f.forecast_date AND o.hour = f.hour
"""
