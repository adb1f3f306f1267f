-- Daily landing quality: repeats, failed and invalid fetches, empty pages, late arrivals (DuckDB).
WITH f AS (
  SELECT page_uid, count(*) AS copies, any_value(load_day) AS load_day, any_value(http_status) AS status,
         any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM result_pages GROUP BY page_uid
), t AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM f
), v AS (
  SELECT *,
    status = 200 AND coalesce(body_type = 'OBJECT' AND json_type(body, '$.pages') IN ('BIGINT', 'UBIGINT'), false) AS valid,
    CASE WHEN body_type = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END AS n_items
  FROM t
)
SELECT load_day,
  CAST(sum(copies) AS BIGINT) AS rows,
  CAST(count(*) AS BIGINT) AS files,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
  CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 200 AND NOT valid) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE valid AND n_items = 0) AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE epoch(fetched_at) > epoch(CAST(load_day AS TIMESTAMP)) + 9 * 3600) AS BIGINT) AS late
FROM v GROUP BY load_day
