-- Valid landed pages once each, with the counts their bodies report (DuckDB).
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM result_pages
), v AS (
  SELECT *, CASE WHEN body_type = 'OBJECT' THEN json_type(body, '$.pages') END AS pages_type,
            CASE WHEN body_type = 'OBJECT' THEN json_type(body, '$.items') END AS items_type
  FROM p
)
SELECT DISTINCT page_uid, search_id, load_day, page_no,
  CAST(json_extract(body, '$.pages') AS INTEGER) AS pages,
  CAST(json_extract(body, '$.found') AS BIGINT) AS found,
  CAST(CASE WHEN items_type = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END AS INTEGER) AS n_items
FROM v
WHERE http_status = 200 AND pages_type IN ('BIGINT', 'UBIGINT')
