-- Valid pages with the paging cap applied: page 0 up to the last reported page, at most 25 (DuckDB).
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM result_pages
), v AS (
  SELECT DISTINCT page_uid, search_id, load_day, page_no, CAST(json_extract(body, '$.pages') AS INTEGER) AS pages
  FROM p
  WHERE http_status = 200 AND body_type = 'OBJECT' AND json_type(body, '$.pages') IN ('BIGINT', 'UBIGINT')
)
SELECT page_uid, search_id, load_day, page_no, pages, page_no < least(25, greatest(pages, 1)) AS kept FROM v
