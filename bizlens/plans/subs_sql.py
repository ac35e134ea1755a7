"""Subscription results stated in SQL (DuckDB dialect), over the raw tables by name."""

_NAMES = ("CASE {c} WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' "
          "WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END")

CLEAN = """
clean AS (SELECT DISTINCT * FROM plan_changes
          WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL)
"""

JOURNEYS_SQL = f"""
WITH {CLEAN}
SELECT customer_id, plan_id, {_NAMES.format(c='plan_id')} AS plan_name, start_date,
  lead(plan_id) OVER w AS next_plan_id, lead(start_date) OVER w AS next_start_date,
  CAST(date_diff('day', start_date, lead(start_date) OVER w) AS INT) AS days_held
FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
"""

CUSTOMERS_SQL = f"""
WITH r AS (SELECT * FROM plan_changes WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL)
SELECT plan_id, {_NAMES.format(c='plan_id')} AS plan_name, count(DISTINCT customer_id) AS n_customers,
       (SELECT count(DISTINCT customer_id) FROM r) AS n_all_customers
FROM r GROUP BY plan_id
"""

TRIALS_BY_MONTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM plan_changes
           WHERE plan_id = 0 AND start_date IS NOT NULL AND customer_id IS NOT NULL)
SELECT CAST(year(start_date) AS INT) AS year, CAST(month(start_date) AS INT) AS month,
       monthname(start_date) AS month_name, count(*) AS n_trials,
       count(DISTINCT customer_id) AS n_customers
FROM r GROUP BY 1, 2, 3
"""

STARTS_AFTER_SQL = f"""
SELECT plan_id, {_NAMES.format(c='plan_id')} AS plan_name, count(*) AS n_starts
FROM (SELECT DISTINCT * FROM plan_changes WHERE start_date > DATE '2020-12-31'
      AND plan_id IS NOT NULL) GROUP BY plan_id
"""

CHURN_RATE_SQL = """
WITH c AS (SELECT customer_id, bool_or(coalesce(plan_id = 4, false)) AS ch FROM plan_changes
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) AS n_customers, count(*) FILTER (WHERE ch) AS n_churned,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE ch) / count(*) END::DOUBLE
         AS churn_pct
FROM c
"""

TRIAL_CHURN_SQL = f"""
WITH j AS ({JOURNEYS_SQL}),
c AS (SELECT customer_id, bool_or(coalesce(plan_id = 0 AND next_plan_id = 4, false)) AS h
      FROM j GROUP BY customer_id)
SELECT count(*) AS n_customers, count(*) FILTER (WHERE h) AS n_trial_churn,
       (100.0 * count(*) FILTER (WHERE h) / count(*))::DOUBLE AS trial_churn_pct
FROM c
"""

TRIAL_CONVERSION_SQL = f"""
WITH j AS ({JOURNEYS_SQL}),
f AS (SELECT customer_id, arg_min(next_plan_id, start_date) AS next_plan_id
      FROM j WHERE plan_id = 0 GROUP BY customer_id)
SELECT next_plan_id, {_NAMES.format(c='next_plan_id')} AS plan_name, count(*) AS n_customers,
       (100.0 * count(*) / (SELECT count(*) FROM f))::DOUBLE AS pct
FROM f GROUP BY next_plan_id
"""

PLAN_SNAPSHOT_SQL = f"""
WITH {CLEAN},
s AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
      FROM clean WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id)
SELECT plan_id, {_NAMES.format(c='plan_id')} AS plan_name, count(*) AS n_customers,
       (100.0 * count(*) / (SELECT count(*) FROM s))::DOUBLE AS pct
FROM s GROUP BY plan_id
"""

ANNUAL_UPGRADES_SQL = """
SELECT count(DISTINCT customer_id) AS n_customers FROM plan_changes
WHERE plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

_DAYS = f"""
WITH {CLEAN},
t AS (SELECT customer_id, min(start_date) AS trial_date FROM clean WHERE plan_id = 0
      GROUP BY customer_id),
a AS (SELECT t.customer_id, t.trial_date, min(c.start_date) AS annual_date
      FROM t JOIN clean c ON c.customer_id = t.customer_id AND c.plan_id = 3
                          AND c.start_date >= t.trial_date
      GROUP BY t.customer_id, t.trial_date),
d AS (SELECT customer_id, date_diff('day', trial_date, annual_date) AS days FROM a)
"""

DAYS_TO_ANNUAL_SQL = _DAYS + """
SELECT count(*) AS n_customers, avg(days)::DOUBLE AS avg_days FROM d
"""

UPGRADE_HISTOGRAM_SQL = _DAYS + """,
b AS (SELECT CAST(CASE WHEN days <= 30 THEN 1 ELSE ceil(days / 30.0) END AS INT) AS bucket FROM d)
SELECT bucket,
  CASE WHEN bucket = 1 THEN '0 - 30 days'
       ELSE CAST(30 * (bucket - 1) + 1 AS VARCHAR) || ' - ' || CAST(30 * bucket AS VARCHAR) || ' days'
  END AS bucket_label,
  count(*) AS n_customers
FROM b GROUP BY bucket
"""

DOWNGRADES_SQL = f"""
WITH j AS ({JOURNEYS_SQL})
SELECT count(DISTINCT customer_id) AS n_customers FROM j
WHERE plan_id = 2 AND next_plan_id = 1
  AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  AND next_start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

PAYMENTS_SQL = f"""
WITH {CLEAN},
p AS (SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev FROM clean),
s AS (SELECT customer_id, plan_id, start_date,
             coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) - 1,
                      (SELECT max(start_date) FROM clean)) AS last_day
      FROM p WHERE prev IS DISTINCT FROM plan_id),
c AS (SELECT customer_id, plan_id, last_day,
             CAST(start_date + to_months(CAST(k * CASE plan_id WHEN 3 THEN 12 ELSE 1 END AS INT)) AS DATE) AS payment_date
      FROM s, range(0, 60) r(k) WHERE plan_id IN (1, 2, 3))
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INT) AS payment_number,
       plan_id, {_NAMES.format(c='plan_id')} AS plan_name, payment_date,
       CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199 END AS DECIMAL(10,2)) AS amount
FROM c WHERE payment_date <= last_day
"""

_MONTHS = f"""
WITH {CLEAN},
m AS (SELECT unnest(generate_series(min(date_trunc('month', start_date)), max(start_date), INTERVAL 1 MONTH))::DATE AS month
      FROM clean),
o AS (SELECT DISTINCT ON (customer_id, start_date) * FROM clean ORDER BY customer_id, start_date, plan_id DESC),
c AS (SELECT DISTINCT customer_id FROM clean),
e AS (SELECT c.customer_id, m.month, o.plan_id FROM c CROSS JOIN m ASOF LEFT JOIN o
      ON o.customer_id = c.customer_id AND last_day(m.month) >= o.start_date)"""

REVENUE_MOVEMENTS_SQL = f"""
{_MONTHS},
v AS (SELECT customer_id, month, CASE plan_id WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS v FROM e),
w AS (SELECT *, coalesce(lag(v) OVER k, 0) AS old, coalesce(max(v) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS top
      FROM v WINDOW k AS (PARTITION BY customer_id ORDER BY month))
SELECT month, sum(old)::DECIMAL(18,2) AS opening,
       coalesce(sum(v - old) FILTER (v > old AND top = 0), 0)::DECIMAL(18,2) AS won,
       coalesce(sum(v - old) FILTER (v > old AND old = 0 AND top > 0), 0)::DECIMAL(18,2) AS regained,
       coalesce(sum(v - old) FILTER (v > old AND old > 0), 0)::DECIMAL(18,2) AS upgraded,
       coalesce(sum(old - v) FILTER (v < old AND v > 0), 0)::DECIMAL(18,2) AS downgraded,
       coalesce(sum(old - v) FILTER (v < old AND v = 0), 0)::DECIMAL(18,2) AS lost,
       sum(v)::DECIMAL(18,2) AS closing, count(*) FILTER (v > 0) AS n_paying
FROM w GROUP BY month
"""

RETENTION_SQL = f"""
{_MONTHS},
f AS (SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month FROM clean
      WHERE plan_id IN (1, 2, 3) GROUP BY customer_id)
SELECT cohort_month, month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS n_customers,
       count(*) FILTER (plan_id IN (1, 2, 3)) AS n_paying, 100.0 * n_paying / count(*) AS retained_pct
FROM f JOIN e USING (customer_id) WHERE month >= cohort_month GROUP BY 1, 2
"""
