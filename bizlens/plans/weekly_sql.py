"""Weekly sales results stated in SQL (DuckDB dialect), over the raw tables by name."""

_RE = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$'"

CLEAN = f"""
p AS (
  SELECT *, trim(week_date, ' \t\n\r') AS w FROM weekly_raw),
q AS (
  SELECT *,
    TRY_CAST(
      CAST(CASE WHEN CAST(regexp_extract(w, {_RE}, 3) AS INT) < 70
                THEN 2000 ELSE 1900 END + CAST(regexp_extract(w, {_RE}, 3) AS INT) AS VARCHAR)
      || '-' || lpad(regexp_extract(w, {_RE}, 2), 2, '0')
      || '-' || lpad(regexp_extract(w, {_RE}, 1), 2, '0') AS DATE) AS d
  FROM p WHERE regexp_matches(w, {_RE})),
seg AS (
  SELECT *, CASE WHEN segment IS NULL OR lower(trim(segment, ' \t\n\r')) IN ('', 'null')
                 THEN 'unknown' ELSE trim(segment, ' \t\n\r') END AS s
  FROM q WHERE d IS NOT NULL),
clean AS (
  SELECT d AS week_date, CAST(weekofyear(d) AS INT) AS iso_week,
    CAST((dayofyear(d) - 1) // 7 + 1 AS INT) AS day_block_week,
    CAST(month(d) AS INT) AS month_number, CAST(year(d) AS INT) AS calendar_year,
    region, platform, s AS segment,
    CASE right(s, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                     WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
    CASE left(s, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END
      AS demographic,
    customer_type, transactions, sales,
    CASE WHEN transactions <> 0 THEN CAST(
      sign(sales) * sign(transactions) *
      floor((2 * abs(sales) * 100 + abs(transactions)) / (2 * abs(transactions))) / 100
      AS DECIMAL(18,2)) END AS avg_transaction
  FROM seg)
"""

CLEAN_SQL = f"WITH {CLEAN} SELECT * FROM clean"

WEEKDAY_SQL = f"WITH {CLEAN} SELECT dayname(week_date) AS weekday_name, count(*) AS n_rows " \
              "FROM clean GROUP BY 1"

MISSING_WEEKS_SQL = f"""
WITH {CLEAN}
SELECT CAST(w AS INT) AS week_number FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT iso_week FROM clean)
"""

TXNS_BY_YEAR_SQL = f"""
WITH {CLEAN}
SELECT calendar_year, sum(transactions)::BIGINT AS total_transactions,
       sum(sales)::BIGINT AS total_sales, count(*) AS n_rows
FROM clean GROUP BY calendar_year
"""

REGION_MONTH_SQL = f"""
WITH {CLEAN}
SELECT region, calendar_year, month_number, sum(sales)::BIGINT AS total_sales
FROM clean GROUP BY 1, 2, 3
"""

PLATFORM_SHARE_SQL = f"""
WITH {CLEAN}
SELECT calendar_year, month_number,
  CASE WHEN count(*) FILTER (WHERE platform = 'Retail') > 0 AND sum(sales) <> 0
       THEN 100.0 * sum(sales) FILTER (WHERE platform = 'Retail') / sum(sales) END::DOUBLE
    AS retail_pct,
  CASE WHEN count(*) FILTER (WHERE platform = 'Shopify') > 0 AND sum(sales) <> 0
       THEN 100.0 * sum(sales) FILTER (WHERE platform = 'Shopify') / sum(sales) END::DOUBLE
    AS shopify_pct
FROM clean GROUP BY 1, 2
"""

DEMOGRAPHIC_SHARE_SQL = f"""
WITH {CLEAN}
SELECT calendar_year,
  (100.0 * sum(sales) FILTER (WHERE demographic = 'Couples') / sum(sales))::DOUBLE AS couples_pct,
  (100.0 * sum(sales) FILTER (WHERE demographic = 'Families') / sum(sales))::DOUBLE AS families_pct,
  (100.0 * sum(sales) FILTER (WHERE demographic = 'unknown') / sum(sales))::DOUBLE AS unknown_pct
FROM clean GROUP BY 1
"""

CONTRIBUTION_SQL = f"""
WITH {CLEAN},
r AS (SELECT age_band, demographic, sum(sales)::BIGINT AS retail_sales FROM clean
      WHERE platform = 'Retail' GROUP BY 1, 2)
SELECT age_band, demographic, retail_sales,
       (100.0 * retail_sales / (SELECT sum(retail_sales) FROM r))::DOUBLE AS contrib_pct
FROM r
"""

TXN_SIZE_SQL = f"""
WITH {CLEAN}
SELECT calendar_year, platform,
  avg(CASE WHEN transactions <> 0 THEN sales / transactions END)::DOUBLE AS mean_of_row_avgs,
  CASE WHEN sum(transactions) <> 0 THEN sum(sales) / sum(transactions) END::DOUBLE AS ratio_of_sums
FROM clean GROUP BY 1, 2
"""

_IMPACT = """
SELECT {by} CAST(n AS INT) AS weeks,
  coalesce(sum(sales) FILTER (WHERE week_date >= b - 7 * n AND week_date < b), 0)::BIGINT
    AS sales_before,
  coalesce(sum(sales) FILTER (WHERE week_date >= b AND week_date < b + 7 * n), 0)::BIGINT
    AS sales_after
FROM {source}, (VALUES (4), (12)) w(n)
GROUP BY {by} n
"""

IMPACT_SQL = f"""
WITH {CLEAN},
t AS ({_IMPACT.format(by='', source="clean, (SELECT DATE '2020-06-15' AS b)")})
SELECT weeks, sales_before, sales_after, sales_after - sales_before AS change,
  CASE WHEN sales_before <> 0 THEN 100.0 * (sales_after - sales_before) / sales_before END::DOUBLE
    AS change_pct
FROM t
"""

IMPACT_BY_YEAR_SQL = f"""
WITH {CLEAN},
years AS (SELECT DISTINCT calendar_year AS y FROM clean),
bases AS (SELECT y AS calendar_year,
  make_date(y, 1, 4) - CAST((isodow(make_date(y, 1, 4)) - 1) AS INT) + 7 * 24 AS b FROM years),
t AS ({_IMPACT.format(by='calendar_year,', source="bases, (SELECT week_date, sales FROM clean)")})
SELECT calendar_year, weeks, sales_before, sales_after, sales_after - sales_before AS change,
  CASE WHEN sales_before <> 0 THEN 100.0 * (sales_after - sales_before) / sales_before END::DOUBLE
    AS change_pct
FROM t
"""

PLATFORM_TOTALS_SQL = f"""
WITH {CLEAN}
SELECT platform, count(*) AS n_rows, sum(transactions)::BIGINT AS total_transactions,
       sum(sales)::BIGINT AS total_sales
FROM clean GROUP BY platform
"""

IMPACT_AREAS_SQL = f"""
WITH {CLEAN},
u AS (UNPIVOT (SELECT week_date, sales, platform, region, segment, customer_type FROM clean
               WHERE week_date >= DATE '2020-03-23' AND week_date < DATE '2020-09-07')
      ON platform, region, segment, customer_type INTO NAME area VALUE value),
s AS (SELECT area, value, coalesce(sum(sales) FILTER (WHERE week_date < DATE '2020-06-15'), 0)::BIGINT AS sales_before,
             coalesce(sum(sales) FILTER (WHERE week_date >= DATE '2020-06-15'), 0)::BIGINT AS sales_after
      FROM u GROUP BY area, value),
c AS (SELECT *, sales_after - sales_before AS change,
             CASE WHEN sales_before <> 0 THEN 100.0::DOUBLE * (sales_after - sales_before) / sales_before END AS change_pct FROM s)
SELECT *, CASE WHEN change_pct IS NOT NULL THEN
  CAST(rank() OVER (PARTITION BY area ORDER BY change_pct NULLS LAST) AS INT) END AS impact_rank FROM c
"""
