"""Retail basket results stated in SQL (DuckDB dialect), over the raw tables by name."""

_GROSS = "(CAST(qty AS BIGINT) * price)"
_DISC = f"CAST({_GROSS} * discount AS DECIMAL(38,4)) / 100"

TOTALS_SQL = f"""
SELECT sum(qty)::BIGINT AS total_qty, CAST(sum({_GROSS}) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum({_DISC}) AS DECIMAL(20,4)) AS total_discount,
       count(DISTINCT txn_id) AS n_txns
FROM basket_lines
"""

BASKET_SIZE_SQL = """
WITH t AS (SELECT txn_id, count(DISTINCT prod_id) AS n FROM basket_lines
           WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL GROUP BY txn_id)
SELECT count(*) AS n_txns, avg(n)::DOUBLE AS avg_products,
       CAST(floor((2 * sum(n) + count(*)) / (2 * count(*))) AS BIGINT) AS avg_products_rounded
FROM t
"""

_TXN = f"SELECT txn_id, sum({_GROSS}) AS g FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY 1"

REVENUE_QUARTILES_SQL = f"""
SELECT quantile_cont(g, 0.25)::DOUBLE AS p25, quantile_cont(g, 0.5)::DOUBLE AS p50,
       quantile_cont(g, 0.75)::DOUBLE AS p75 FROM ({_TXN})
"""

DISCOUNT_PER_TXN_SQL = f"""
SELECT count(*) AS n_txns, avg(d)::DOUBLE AS avg_discount FROM (
  SELECT txn_id, sum({_DISC}) AS d FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY 1)
"""

MEMBER_SPLIT_SQL = """
WITH r AS (SELECT * FROM basket_lines WHERE txn_id IS NOT NULL)
SELECT member, count(DISTINCT txn_id) AS n_txns,
       (100.0 * count(DISTINCT txn_id) / (SELECT count(DISTINCT txn_id) FROM basket_lines))::DOUBLE AS pct,
       count(*) AS n_lines
FROM r GROUP BY member
"""

MEMBER_REVENUE_SQL = f"""
SELECT member, count(*) AS n_txns, avg(g)::DOUBLE AS avg_gross FROM (
  SELECT txn_id, member, sum({_GROSS}) AS g FROM basket_lines GROUP BY txn_id, member)
GROUP BY member
"""

_PROD = f"""
p AS (SELECT prod_id, sum(qty)::BIGINT AS total_qty, sum({_GROSS})::BIGINT AS gross_revenue,
             sum({_DISC}) AS total_discount
      FROM basket_lines GROUP BY prod_id),
k AS (SELECT p.*, c.product_name, c.segment_name, c.category_name
      FROM p JOIN product_catalog c ON c.product_id = p.prod_id)
"""

TOP_PRODUCTS_SQL = f"""
WITH {_PROD}
SELECT CAST(row_number() OVER (ORDER BY gross_revenue DESC, p.prod_id) AS INT) AS revenue_rank,
       p.prod_id, c.product_name, gross_revenue
FROM p LEFT JOIN product_catalog c ON c.product_id = p.prod_id
WHERE p.prod_id IS NOT NULL
ORDER BY gross_revenue DESC, p.prod_id LIMIT 3
"""

SEGMENT_TOTALS_SQL = f"""
WITH {_PROD}
SELECT category_name, segment_name, sum(total_qty)::BIGINT AS total_qty,
       sum(gross_revenue)::BIGINT AS gross_revenue,
       CAST(sum(total_discount) AS DECIMAL(20,4)) AS total_discount
FROM k GROUP BY 1, 2
"""

CATEGORY_TOTALS_SQL = f"""
WITH {_PROD}
SELECT category_name, sum(total_qty)::BIGINT AS total_qty,
       sum(gross_revenue)::BIGINT AS gross_revenue,
       CAST(sum(total_discount) AS DECIMAL(20,4)) AS total_discount
FROM k GROUP BY 1
"""

SEGMENT_LEADERS_SQL = f"""
WITH {_PROD}
SELECT segment_name, prod_id, product_name, total_qty FROM k
WHERE total_qty = (SELECT max(total_qty) FROM k k2 WHERE k2.segment_name = k.segment_name)
"""

CATEGORY_LEADERS_SQL = f"""
WITH {_PROD}
SELECT category_name, prod_id, product_name, total_qty FROM k
WHERE total_qty = (SELECT max(total_qty) FROM k k2 WHERE k2.category_name = k.category_name)
"""

PRODUCT_SHARE_SQL = f"""
WITH {_PROD}
SELECT prod_id, product_name, segment_name, gross_revenue,
  (100.0 * gross_revenue / sum(gross_revenue) OVER (PARTITION BY segment_name))::DOUBLE
    AS segment_pct,
  (100.0 * gross_revenue / sum(gross_revenue) OVER ())::DOUBLE AS overall_pct
FROM k
"""

SEGMENT_SHARE_SQL = f"""
WITH {_PROD},
s AS (SELECT category_name, segment_name, sum(gross_revenue)::BIGINT AS gross_revenue
      FROM k GROUP BY 1, 2)
SELECT category_name, segment_name, gross_revenue,
  (100.0 * gross_revenue / sum(gross_revenue) OVER (PARTITION BY category_name))::DOUBLE
    AS category_pct,
  (100.0 * gross_revenue / sum(gross_revenue) OVER ())::DOUBLE AS overall_pct
FROM s
"""

CATEGORY_SHARE_SQL = f"""
WITH {_PROD},
s AS (SELECT category_name, sum(gross_revenue)::BIGINT AS gross_revenue FROM k GROUP BY 1)
SELECT category_name, gross_revenue,
       (100.0 * gross_revenue / sum(gross_revenue) OVER ())::DOUBLE AS overall_pct
FROM s
"""

PENETRATION_SQL = """
WITH r AS (SELECT * FROM basket_lines
           WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL AND qty >= 1)
SELECT r.prod_id, c.product_name, count(DISTINCT txn_id) AS n_txns,
       (100.0 * count(DISTINCT txn_id) / (SELECT count(DISTINCT txn_id) FROM basket_lines))::DOUBLE
         AS penetration_pct
FROM r LEFT JOIN product_catalog c ON c.product_id = r.prod_id
GROUP BY r.prod_id, c.product_name
"""

_BASKETS = """
b AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines
      WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL AND qty >= 1)
"""

TOP_TRIPLES_SQL = f"""
WITH {_BASKETS},
t AS (SELECT x.prod_id AS prod_1, y.prod_id AS prod_2, z.prod_id AS prod_3, count(*) AS n_txns
      FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id
               JOIN b z ON y.txn_id = z.txn_id AND y.prod_id < z.prod_id
      GROUP BY 1, 2, 3)
SELECT prod_1, prod_2, prod_3, c1.product_name AS name_1, c2.product_name AS name_2,
       c3.product_name AS name_3, n_txns
FROM t LEFT JOIN product_catalog c1 ON c1.product_id = prod_1
LEFT JOIN product_catalog c2 ON c2.product_id = prod_2
LEFT JOIN product_catalog c3 ON c3.product_id = prod_3
WHERE n_txns = (SELECT max(n_txns) FROM t)
"""

EXACT_TRIPLES_SQL = f"""
WITH {_BASKETS},
s AS (SELECT txn_id, list_sort(list(prod_id)) AS items FROM b GROUP BY txn_id HAVING count(*) = 3),
c AS (SELECT items[1] AS prod_1, items[2] AS prod_2, items[3] AS prod_3, count(*) AS n_txns
      FROM s GROUP BY 1, 2, 3)
SELECT * FROM c WHERE n_txns = (SELECT max(n_txns) FROM c)
"""

FREQUENT_SETS_SQL = f"""
WITH {_BASKETS},
n AS (SELECT count(DISTINCT txn_id) AS n FROM b),
s1 AS (SELECT [prod_id] AS items, count(*) AS c FROM b GROUP BY prod_id),
s2 AS (SELECT [x.prod_id, y.prod_id] AS items, count(*) AS c
       FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id GROUP BY 1),
s3 AS (SELECT [x.prod_id, y.prod_id, z.prod_id] AS items, count(*) AS c
       FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id
                JOIN b z ON y.txn_id = z.txn_id AND y.prod_id < z.prod_id GROUP BY 1),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT CAST(len(items) AS INT) AS set_size, items, c AS n_txns, (c / n.n)::DOUBLE AS support
FROM a, n WHERE c >= 0.01 * n.n
"""

INGEST_LINES_SQL = f"""
SELECT l.txn_id, l.prod_id, c.product_name, c.segment_name, c.category_name, l.qty, l.price,
       l.discount, l.member, l.start_txn_time,
       CAST(CAST(l.qty AS BIGINT) * l.price AS DECIMAL(18,2)) AS gross,
       CAST(CAST(l.qty AS BIGINT) * l.price * l.discount AS DECIMAL(38,4)) / 100
         AS discount_value
FROM basket_lines l JOIN product_catalog c ON c.product_id = l.prod_id
WHERE l.txn_id IS NOT NULL AND l.qty > 0 AND l.price >= 0 AND l.discount BETWEEN 0 AND 100
"""

REVENUE_HISTOGRAM_SQL = f"""
WITH t AS (SELECT CASE WHEN g < 0 THEN 0 WHEN g >= 1000 THEN 21 ELSE g // 50 + 1 END AS bin FROM ({_TXN})),
b AS (SELECT unnest(range(22))::INT AS bin),
c AS (SELECT b.bin, count(t.bin) AS n FROM b LEFT JOIN t USING (bin) GROUP BY b.bin)
SELECT bin, CASE WHEN bin > 0 THEN 50 * (bin - 1) END AS from_gross, CASE WHEN bin < 21 THEN 50 * bin END AS to_gross,
       n AS n_txns, 100.0::DOUBLE * n / nullif(sum(n) OVER (), 0) AS pct,
       100.0::DOUBLE * sum(n) OVER (ORDER BY bin) / nullif(sum(n) OVER (), 0) AS cumulative_pct FROM c
"""

MONTHLY_REPORT_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', start_txn_time) AS DATE) AS month FROM ({INGEST_LINES_SQL})),
g AS (SELECT month, CASE grouping(category_name, segment_name, prod_id) WHEN 7 THEN 'all' WHEN 3 THEN 'category'
                    WHEN 1 THEN 'segment' ELSE 'product' END AS level, category_name, segment_name, prod_id,
             sum(qty)::BIGINT AS total_qty, sum(gross) AS gross_revenue, sum(discount_value) AS total_discount,
             count(DISTINCT txn_id) AS n_txns, count(DISTINCT txn_id) FILTER (WHERE member) AS members
      FROM l WHERE month IS NOT NULL
      GROUP BY GROUPING SETS ((month), (month, category_name), (month, category_name, segment_name),
                              (month, category_name, segment_name, prod_id)))
SELECT g.month, g.level, g.category_name, g.segment_name, g.prod_id, g.total_qty, g.gross_revenue, g.total_discount,
       g.n_txns, g.gross_revenue::DOUBLE / g.n_txns AS avg_txn_revenue, 100.0 * g.members / g.n_txns AS member_pct,
       100.0 * g.gross_revenue::DOUBLE / nullif(a.gross_revenue::DOUBLE, 0) AS revenue_pct,
       100.0 * g.n_txns / a.n_txns AS penetration_pct
FROM g JOIN g a ON a.month = g.month AND a.level = 'all'
"""

CROSS_SELL_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines
                     WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL AND qty >= 1),
s AS (SELECT txn_id, [prod_id] AS items, prod_id AS last FROM p
      UNION ALL SELECT s.txn_id, list_append(s.items, p.prod_id), p.prod_id FROM s JOIN p
                ON p.txn_id = s.txn_id AND p.prod_id > s.last),
c AS (SELECT items, count(*) AS n FROM s GROUP BY items),
b AS (SELECT count(DISTINCT txn_id) AS n FROM p),
r AS (SELECT items, n, unnest(items) AS offer FROM c WHERE len(items) > 1 AND n >= 0.01 * (SELECT n FROM b))
SELECT h.items AS basket_items, r.offer, r.n AS n_txns, r.n / (SELECT n FROM b) AS support, r.n / h.n AS confidence,
       (r.n / h.n) / (o.n / (SELECT n FROM b)) AS lift
FROM r JOIN c h ON h.items = list_filter(r.items, lambda x: x <> r.offer) JOIN c o ON o.items = [r.offer]
"""
