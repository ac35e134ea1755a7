"""Clickstream results stated in SQL (DuckDB dialect), over the raw tables by name.

Independent formulations used by the tests to check the Spark jobs.
"""

DISTINCT_EVENTS = "(SELECT DISTINCT * FROM page_events)"

USERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM visitors"

COOKIES_PER_USER_SQL = """
WITH per_user AS (
  SELECT user_id, count(DISTINCT cookie_id) AS n FROM visitors
  WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS n_users, avg(n)::DOUBLE AS avg_cookies,
       CAST(floor((2 * sum(n) + count(*)) / (2 * count(*))) AS BIGINT) AS avg_cookies_rounded
FROM per_user
"""

VISITS_BY_MONTH_SQL = """
WITH v AS (SELECT visit_id, min(event_time) AS t FROM page_events
           WHERE visit_id IS NOT NULL AND event_time IS NOT NULL GROUP BY visit_id)
SELECT year(t)::INT AS year, month(t)::INT AS month, count(*) AS n_visits FROM v GROUP BY 1, 2
"""

EVENTS_BY_TYPE_SQL = f"""
SELECT event_type,
       CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
                       WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name,
       count(*) AS n_events
FROM {DISTINCT_EVENTS} GROUP BY event_type
"""

PURCHASE_RATE_SQL = """
WITH v AS (SELECT visit_id, bool_or(coalesce(event_type = 3, false)) AS p FROM page_events
           WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT count(*) AS n_visits, count(*) FILTER (WHERE p) AS n_purchase_visits,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE p) / count(*) END::DOUBLE
         AS purchase_pct
FROM v
"""

CHECKOUT_DROPOFF_SQL = """
WITH v AS (
  SELECT visit_id,
         bool_or(coalesce(event_type = 1 AND page_id = 12, false)) AS c,
         bool_or(coalesce(event_type = 3, false)) AS p
  FROM page_events WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT count(*) FILTER (WHERE c) AS n_checkout_visits,
       count(*) FILTER (WHERE c AND NOT p) AS n_checkout_no_purchase,
       CASE WHEN count(*) FILTER (WHERE c) > 0
            THEN 100.0 * count(*) FILTER (WHERE c AND NOT p) / count(*) FILTER (WHERE c)
       END::DOUBLE AS dropoff_pct
FROM v
"""

TOP_PAGES_SQL = f"""
WITH v AS (SELECT page_id, count(*) AS n_views FROM {DISTINCT_EVENTS}
           WHERE event_type = 1 AND page_id IS NOT NULL GROUP BY page_id)
SELECT CAST(row_number() OVER (ORDER BY n_views DESC, v.page_id) AS INT) AS view_rank,
       v.page_id, c.page_name, n_views
FROM v LEFT JOIN page_catalog c USING (page_id)
ORDER BY n_views DESC, v.page_id LIMIT 3
"""

CATEGORY_ACTIVITY_SQL = f"""
SELECT c.product_category, count(*) FILTER (WHERE e.event_type = 1) AS n_views,
       count(*) FILTER (WHERE e.event_type = 2) AS n_cart_adds
FROM {DISTINCT_EVENTS} e JOIN page_catalog c USING (page_id)
WHERE c.product_category IS NOT NULL GROUP BY c.product_category
"""

PRODUCT_FUNNEL_SQL = f"""
WITH e AS {DISTINCT_EVENTS},
buyers AS (SELECT DISTINCT visit_id FROM page_events WHERE event_type = 3 AND visit_id IS NOT NULL),
f AS (
  SELECT e.page_id,
         count(*) FILTER (WHERE event_type = 1) AS n_views,
         count(*) FILTER (WHERE event_type = 2) AS n_cart_adds,
         count(*) FILTER (WHERE event_type = 2 AND b.visit_id IS NOT NULL) AS n_purchased
  FROM e LEFT JOIN buyers b ON e.visit_id = b.visit_id
  GROUP BY e.page_id)
SELECT c.product_id, c.page_name, c.product_category,
       coalesce(n_views, 0) AS n_views, coalesce(n_cart_adds, 0) AS n_cart_adds,
       coalesce(n_cart_adds, 0) - coalesce(n_purchased, 0) AS n_abandoned,
       coalesce(n_purchased, 0) AS n_purchased
FROM page_catalog c LEFT JOIN f USING (page_id)
WHERE c.product_id IS NOT NULL
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT product_category, sum(n_views)::BIGINT AS n_views, sum(n_cart_adds)::BIGINT AS n_cart_adds,
       sum(n_abandoned)::BIGINT AS n_abandoned, sum(n_purchased)::BIGINT AS n_purchased
FROM ({PRODUCT_FUNNEL_SQL}) WHERE product_category IS NOT NULL GROUP BY product_category
"""

FUNNEL_LEADERS_SQL = f"""
WITH f AS ({PRODUCT_FUNNEL_SQL}),
long AS (
  SELECT 'views' AS measure, page_name, n_views AS v FROM f
  UNION ALL SELECT 'cart_adds', page_name, n_cart_adds FROM f
  UNION ALL SELECT 'purchased', page_name, n_purchased FROM f
  UNION ALL SELECT 'abandoned', page_name, n_abandoned FROM f),
m AS (SELECT measure, max(v) AS max_value FROM long GROUP BY measure)
SELECT m.measure, m.max_value::BIGINT AS max_value,
       string_agg(l.page_name, ', ' ORDER BY l.page_name) AS leaders
FROM m JOIN long l ON l.measure = m.measure AND l.v = m.max_value
GROUP BY m.measure, m.max_value
"""

MOST_ABANDONED_SQL = f"""
WITH f AS ({PRODUCT_FUNNEL_SQL})
SELECT product_id, page_name, n_abandoned,
       CASE WHEN n_cart_adds <> 0 THEN n_abandoned / n_cart_adds END::DOUBLE AS abandon_rate,
       n_abandoned = (SELECT max(n_abandoned) FROM f) AS is_most_abandoned
FROM f
"""

VIEW_TO_PURCHASE_SQL = f"""
SELECT product_id, page_name, n_views, n_purchased,
       CASE WHEN n_views <> 0 THEN 100.0 * n_purchased / n_views END::DOUBLE
         AS purchase_per_view_pct
FROM ({PRODUCT_FUNNEL_SQL})
"""

FUNNEL_RATES_SQL = f"""
SELECT avg(CASE WHEN n_views <> 0 THEN 100.0 * n_cart_adds / n_views END)::DOUBLE
         AS avg_view_to_cart_pct,
       avg(CASE WHEN n_cart_adds <> 0 THEN 100.0 * n_purchased / n_cart_adds END)::DOUBLE
         AS avg_cart_to_purchase_pct,
       CASE WHEN sum(n_views) <> 0 THEN 100.0 * sum(n_cart_adds) / sum(n_views) END::DOUBLE
         AS overall_view_to_cart_pct,
       CASE WHEN sum(n_cart_adds) <> 0 THEN 100.0 * sum(n_purchased) / sum(n_cart_adds) END::DOUBLE
         AS overall_cart_to_purchase_pct
FROM ({PRODUCT_FUNNEL_SQL})
"""

TOP_PURCHASED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_purchased DESC, product_id) AS INT) AS purchase_rank,
       product_id, page_name, n_purchased
FROM ({PRODUCT_FUNNEL_SQL}) WHERE n_purchased > 0
ORDER BY n_purchased DESC, product_id LIMIT 3
"""

VISIT_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM page_events),
owners AS (SELECT DISTINCT user_id, cookie_id FROM visitors
           WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL),
j AS (SELECT o.user_id, e.*, c.page_name AS product_name
      FROM e JOIN owners o ON e.cookie_id = o.cookie_id
      LEFT JOIN page_catalog c ON c.page_id = e.page_id AND c.product_id IS NOT NULL),
v AS (
  SELECT user_id, visit_id, min(event_time) AS visit_start,
         count(*) FILTER (WHERE event_type = 1) AS page_views,
         count(*) FILTER (WHERE event_type = 2) AS cart_adds,
         CAST(max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INT) AS purchase,
         count(*) FILTER (WHERE event_type = 4) AS impressions,
         count(*) FILTER (WHERE event_type = 5) AS clicks,
         string_agg(CASE WHEN event_type = 2 THEN product_name END, ', '
                    ORDER BY sequence_number, event_time) AS cart_products
  FROM j GROUP BY user_id, visit_id)
SELECT user_id, visit_id, visit_start, page_views, cart_adds, purchase, impressions, clicks,
       CASE WHEN visit_start >= TIMESTAMP '2020-03-01' AND visit_start < TIMESTAMP '2020-04-06'
              THEN 'Cocoa Season'
            WHEN visit_start >= TIMESTAMP '2020-01-27' AND visit_start < TIMESTAMP '2020-02-17'
              THEN 'Roast Week'
            WHEN visit_start >= TIMESTAMP '2020-01-06' AND visit_start < TIMESTAMP '2020-02-03'
              THEN 'Spring Leaf Days' END AS campaign_name,
       cart_products
FROM v
"""

EVENTS_CLEAN_SQL = """
SELECT DISTINCT e.*, CAST(e.event_time AS DATE) AS event_date
FROM page_events e
WHERE e.visit_id IS NOT NULL AND e.cookie_id IS NOT NULL AND e.page_id IS NOT NULL
  AND e.event_type BETWEEN 1 AND 5 AND e.sequence_number IS NOT NULL
  AND e.event_time IS NOT NULL
  AND e.page_id IN (SELECT page_id FROM page_catalog)
"""

CAMPAIGN_REPORT_SQL = """
WITH v AS (SELECT visit_id, min(event_time) AS began, bool_or(event_type = 3) AS bought,
                  CASE WHEN bool_or(event_type = 5) THEN 2 WHEN bool_or(event_type = 4) THEN 1 ELSE 0 END AS ads
           FROM page_events GROUP BY visit_id)
SELECT c.campaign_id, any_value(c.campaign_name) AS campaign_name, count(v.visit_id) AS n_visits,
       count(*) FILTER (WHERE ads = 0) AS n_unseen, count(*) FILTER (WHERE ads = 1) AS n_seen,
       count(*) FILTER (WHERE ads = 2) AS n_clicked,
       100.0 * avg(bought::INT) FILTER (WHERE ads = 0) AS unseen_purchase_pct,
       100.0 * avg(bought::INT) FILTER (WHERE ads = 1) AS seen_purchase_pct,
       100.0 * avg(bought::INT) FILTER (WHERE ads = 2) AS clicked_purchase_pct
FROM campaigns c LEFT JOIN v ON v.began BETWEEN c.start_date AND c.end_date GROUP BY c.campaign_id
"""

PROMOTION_EFFECT_SQL = """
WITH t AS (SELECT *, regexp_replace(products, '\\s', '', 'g') AS list FROM campaigns),
p AS (SELECT DISTINCT product_id FROM page_catalog WHERE product_id IS NOT NULL),
c AS (SELECT campaign_id, product_id, start_date, end_date FROM t JOIN p ON product_id BETWEEN
      TRY_CAST(split_part(list, '-', 1) AS INT) AND TRY_CAST(split_part(list, '-', -1) AS INT)
      WHERE regexp_full_match(list, '\\d+(-\\d+)?')),
e AS (SELECT e.*, g.product_id, visit_id IN (SELECT visit_id FROM page_events WHERE event_type = 3) AS bought
      FROM (SELECT DISTINCT * FROM page_events WHERE event_time IS NOT NULL) e JOIN page_catalog g USING (page_id)
      WHERE g.product_id IS NOT NULL),
m AS (SELECT c.campaign_id, e.product_id, e.event_type, e.bought FROM e LEFT JOIN c
      ON c.product_id = e.product_id AND e.event_time BETWEEN c.start_date AND c.end_date),
r AS (SELECT campaign_id, product_id FROM c UNION ALL SELECT NULL, product_id FROM p)
SELECT r.campaign_id, r.product_id, count(*) FILTER (event_type = 1) AS n_views,
       count(*) FILTER (event_type = 2) AS n_cart_adds, count(*) FILTER (event_type = 2 AND bought) AS n_purchased,
       CASE WHEN n_views > 0 THEN 100.0 * n_purchased / n_views END::DOUBLE AS view_to_purchase_pct
FROM r LEFT JOIN m ON m.product_id = r.product_id AND m.campaign_id IS NOT DISTINCT FROM r.campaign_id GROUP BY 1, 2
"""

PURCHASE_TIMES_SQL = """
WITH v AS (SELECT visit_id, min(event_time) AS began, min(event_time) FILTER (event_type = 3) AS bought,
                  CASE WHEN bool_or(event_type = 5) THEN 'clicked' WHEN bool_or(event_type = 4) THEN 'seen'
                       ELSE 'unseen' END AS ad_group
           FROM page_events WHERE event_time IS NOT NULL GROUP BY visit_id),
t AS (SELECT ad_group, date_diff('microsecond', began, bought) / 1e6 AS s FROM v WHERE bought IS NOT NULL)
SELECT ad_group, count(*) AS n_visits, quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.8) AS p80,
       quantile_cont(s, 0.95) AS p95 FROM t GROUP BY ad_group
"""

ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT event_time::DATE AS day, user_id FROM page_events JOIN visitors USING (cookie_id)
           WHERE event_time IS NOT NULL),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM a),
f AS (SELECT user_id, min(day) AS day FROM a GROUP BY user_id)
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       (SELECT count(*) FROM f WHERE f.day = d.day) AS new_users
FROM d LEFT JOIN a ON a.day > d.day - 30 AND a.day <= d.day GROUP BY d.day
"""

AD_CREDIT_SQL = """
WITH e AS (SELECT * FROM page_events WHERE cookie_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT DISTINCT cookie_id, event_time AS t FROM e WHERE event_type = 3),
a AS (SELECT DISTINCT cookie_id, event_time AS t, page_id, event_type FROM e WHERE event_type IN (4, 5)),
m AS (SELECT p.cookie_id, p.t, max(a.t) AS seen FROM p LEFT JOIN a ON a.cookie_id = p.cookie_id AND a.t <= p.t
      GROUP BY p.cookie_id, p.t)
SELECT a.page_id AS ad_page_id, a.event_type AS ad_event_type, count(*) AS n_purchases,
       avg(date_sub('second', a.t, m.t)) AS avg_seconds
FROM m LEFT JOIN a ON a.cookie_id = m.cookie_id AND a.t = m.seen GROUP BY ALL
"""
