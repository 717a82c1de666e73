WITH f AS (SELECT DISTINCT audit, rule, source, row_id, run_id FROM findings_log
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY audit, rule ORDER BY run_id) AS n, count(*) OVER (PARTITION BY audit, rule) AS n_runs
  FROM (SELECT audit, rule, run_id FROM f UNION SELECT audit, rule, run_id FROM audit_runs WHERE rows_checked IS DISTINCT FROM 0)
), seen AS (
  SELECT *, n - lag(n) OVER (PARTITION BY audit, rule, source, row_id ORDER BY n) AS step FROM f JOIN runs USING (audit, rule, run_id)
)
SELECT audit, rule, source, row_id, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS times_found,
  count(*) FILTER (step > 1) AS times_back, max(n) = max(n_runs) AS is_open
FROM seen GROUP BY 1, 2, 3, 4
