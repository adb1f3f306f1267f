-- Look-back period of the next load: 30 days before the first load, then 1 (DuckDB).
SELECT CAST(CASE WHEN count(*) FILTER (WHERE name = 'is_init') > 0 THEN 1 ELSE 30 END AS INTEGER) AS period_days
FROM load_settings
