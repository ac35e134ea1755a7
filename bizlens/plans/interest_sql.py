"""Interest metric results stated in SQL (DuckDB dialect), over the raw tables by name."""

_RE = "'^([0-9]{1,2})-([0-9]{4}|[0-9]{2})$'"

PARSED = f"""
p0 AS (
  SELECT *, trim(month_year, ' \t\n\r') AS my,
         nullif(trim(interest_id, ' \t\n\r'), '') AS id_text
  FROM interest_raw),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(my, {_RE}) THEN TRY_CAST(
      CAST(CASE WHEN length(regexp_extract(my, {_RE}, 2)) = 2
                THEN 2000 + CAST(regexp_extract(my, {_RE}, 2) AS INT)
                ELSE CAST(regexp_extract(my, {_RE}, 2) AS INT) END AS VARCHAR)
      || '-' || lpad(regexp_extract(my, {_RE}, 1), 2, '0') || '-01' AS DATE) END AS month,
    CASE WHEN regexp_matches(id_text, '^[+-]?[0-9]+$') THEN TRY_CAST(id_text AS BIGINT) END
      AS iid
  FROM p0),
clean AS (
  SELECT month, iid AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM p
  WHERE id_text IS NOT NULL
    AND NOT ((my IS NOT NULL AND my <> '' AND month IS NULL)
             OR iid IS NULL)),
dated AS (SELECT * FROM clean WHERE month IS NOT NULL)
"""

CLEAN_SQL = f"WITH {PARSED} SELECT * FROM clean"

ROWS_BY_MONTH_SQL = f"WITH {PARSED} SELECT month, count(*) AS n_rows FROM p GROUP BY month"

NULL_MONTHS_SQL = f"""
WITH {PARSED}
SELECT count(*) FILTER (WHERE month IS NULL) AS null_month_before,
       count(*) FILTER (WHERE month IS NULL AND id_text IS NOT NULL) AS null_month_after,
       count(*) AS n_rows_before, count(*) FILTER (WHERE id_text IS NOT NULL) AS n_rows_after
FROM p
"""

KEY_AUDIT_SQL = f"""
WITH {PARSED},
m AS (SELECT DISTINCT interest_id AS k FROM clean WHERE interest_id IS NOT NULL),
d AS (SELECT DISTINCT id AS k FROM interest_map WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM m) AS n_metric_ids, (SELECT count(*) FROM d) AS n_map_ids,
       (SELECT count(*) FROM m JOIN d USING (k)) AS n_both,
       (SELECT count(*) FROM m WHERE k NOT IN (SELECT k FROM d)) AS n_metrics_only,
       (SELECT count(*) FROM d WHERE k NOT IN (SELECT k FROM m)) AS n_map_only,
       (SELECT count(*) FROM interest_map) AS n_map_rows
"""

JOINED_SQL = f"""
WITH {PARSED}
SELECT c.month, c.interest_id, m.interest_name, m.interest_summary, m.created_at,
       m.last_modified, c.composition, c.index_value, c.ranking, c.percentile_ranking
FROM dated c JOIN interest_map m ON m.id = c.interest_id
"""

CREATED_AUDIT_SQL = f"""
WITH j AS ({JOINED_SQL})
SELECT count(*) FILTER (WHERE CAST(month AS TIMESTAMP) < created_at) AS n_early,
       count(*) FILTER (WHERE CAST(month AS TIMESTAMP) < created_at
                        AND date_trunc('month', created_at) = month) AS n_same_month,
       count(*) FILTER (WHERE CAST(month AS TIMESTAMP) < created_at
                        AND date_trunc('month', created_at) <> month) AS n_earlier_month
FROM j
"""

_COVERAGE = f"""
WITH {PARSED},
cov AS (SELECT interest_id, count(DISTINCT month) AS n_months FROM dated GROUP BY interest_id)
"""

FULL_COVERAGE_SQL = _COVERAGE + """
SELECT interest_id, n_months,
       n_months = (SELECT count(DISTINCT month) FROM dated) AS in_all_months
FROM cov
"""

CUMULATIVE = _COVERAGE + """,
h AS (SELECT n_months, count(*) AS n_interests FROM cov GROUP BY n_months),
c AS (SELECT n_months, n_interests,
        (100.0 * sum(n_interests) OVER (ORDER BY n_months DESC) / sum(n_interests) OVER ())::DOUBLE
          AS cumulative_pct
      FROM h),
t AS (SELECT max(n_months) AS t FROM c WHERE cumulative_pct > 90)
"""

CUMULATIVE_SQL = CUMULATIVE + """
SELECT n_months, n_interests, cumulative_pct, coalesce(n_months = (SELECT t FROM t), false)
         AS is_threshold
FROM c
"""

REMOVAL_SQL = CUMULATIVE + """
SELECT (SELECT t FROM t) AS threshold,
       count(DISTINCT interest_id) FILTER (WHERE n_months < (SELECT t FROM t))
         AS n_interests_removed,
       count(*) FILTER (WHERE n_months < (SELECT t FROM t)) AS n_rows_removed
FROM dated JOIN cov USING (interest_id)
"""

LOOKUP_SQL = f"""
WITH j AS ({JOINED_SQL})
SELECT * FROM j WHERE interest_id = (SELECT min(interest_id) FROM j)
"""

TOP_BY_MONTH_SQL = f"""
WITH {PARSED},
m AS (SELECT d.month, d.interest_id, i.interest_name, max(d.composition) AS composition
      FROM dated d JOIN interest_map i ON i.id = d.interest_id GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY composition DESC) AS INT) AS composition_rank FROM m)
SELECT *, count(*) OVER (PARTITION BY interest_id) AS n_top_months FROM r WHERE composition_rank <= 10
"""
