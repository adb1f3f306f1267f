-- Median salary figure of the offers that ask for a term, per role and currency, and its ratio to that of all offers (DuckDB).
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM result_pages
), v AS (
  SELECT load_day, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS it
  FROM p
  WHERE http_status = 200 AND body_type = 'OBJECT' AND json_type(body, '$.pages') IN ('BIGINT', 'UBIGINT')
    AND json_type(body, '$.items') = 'ARRAY'
    AND page_no < least(25, greatest(CAST(json_extract(body, '$.pages') AS INTEGER), 1))
), i AS (
  SELECT load_day, TRY_CAST(it->>'$.id' AS INTEGER) AS id, it->>'$.name' AS name,
    TRY_CAST(left(it->>'$.published_at', 19) AS TIMESTAMP) AS published_at, it->>'$.snippet.requirement' AS requirement,
    CAST(it->>'$.salary.from' AS DECIMAL(18, 2)) AS low, CAST(it->>'$.salary.to' AS DECIMAL(18, 2)) AS high,
    it->>'$.salary.currency' AS currency
  FROM v
), r AS (
  SELECT id, requirement, currency, CAST(coalesce(low, 0) AS DOUBLE) + CAST(coalesce(high, 0) AS DOUBLE) / 2 AS value, CASE
      WHEN name LIKE '%Data Engineer%' OR name LIKE '%Инженер данных%' OR name LIKE '%Дата Инженер%' THEN 'Data Engineer'
      WHEN name LIKE '%Data Analyst%' OR name LIKE '%Аналитик данных%' THEN 'Data Analyst'
      WHEN name LIKE '%Data Scientist%' THEN 'Data Scientist' END AS type
  FROM i
  WHERE id IS NOT NULL AND requirement IS NOT NULL AND (low IS NOT NULL OR high IS NOT NULL)
    AND published_at >= load_day - to_days(CASE WHEN load_day = (SELECT min(load_day) FROM result_pages) THEN 30 ELSE 1 END)
), t AS (
  SELECT DISTINCT type, currency, id, value, unnest(regexp_extract_all(lower(requirement), '[\p{L}\p{Nd}+#]+')) AS term
  FROM r WHERE type IS NOT NULL
), n AS (
  SELECT type, currency, median(value) AS usual FROM (SELECT DISTINCT type, currency, id, value FROM r) GROUP BY type, currency
)
SELECT t.type, t.currency, term, count(*) AS offers, median(value) AS median_pay, median(value) / nullif(any_value(usual), 0) AS premium
FROM t JOIN n ON t.type = n.type AND t.currency IS NOT DISTINCT FROM n.currency
GROUP BY t.type, t.currency, term
