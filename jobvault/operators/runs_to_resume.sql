-- Load days still to run: from the first day without a successful attempt to the last day (DuckDB).
WITH b AS (SELECT min(load_day) AS lo, max(load_day) AS hi FROM result_pages),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS load_day FROM b),
r AS (
  SELECT load_day, count(DISTINCT run_id) AS attempts, bool_or(lower(trim(state)) = 'success') AS done
  FROM load_runs GROUP BY load_day
),
x AS (SELECT d.load_day, coalesce(r.attempts, 0) AS attempts, coalesce(r.done, false) AS done FROM d LEFT JOIN r USING (load_day))
SELECT CAST(row_number() OVER (ORDER BY load_day) AS INTEGER) AS seq, load_day, CAST(attempts AS BIGINT) AS attempts
FROM x WHERE load_day >= (SELECT min(load_day) FROM x WHERE NOT done)
