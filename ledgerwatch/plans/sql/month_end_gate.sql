WITH s AS (
  SELECT extract_date, year((CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END)) AS year, month((CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END)) AS month, coalesce((CASE WHEN regexp_full_match(trim(reserve), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(reserve) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(reserve), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(reserve), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS r
  FROM ledger_rows WHERE ledger = 'assignments' AND extract_date IN (DATE '2025-06-30', DATE '2025-05-31') AND (CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END) > DATE '2024-12-31' AND (CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END) < DATE '2025-05-30'
), c AS (
  SELECT year, month, sum(r)::DECIMAL(18,2) AS t, count(*) AS n FROM s WHERE extract_date = DATE '2025-06-30' GROUP BY ALL
), p AS (
  SELECT year, month, sum(r)::DECIMAL(18,2) AS t, count(*) AS n FROM s WHERE extract_date = DATE '2025-05-31' GROUP BY ALL
)
SELECT coalesce(c.year, p.year) AS year, coalesce(c.month, p.month) AS month, c.t AS current_total, p.t AS previous_total,
  c.n AS current_rows, p.n AS previous_rows, coalesce(c.t = p.t, false) AS matches
FROM c FULL OUTER JOIN p ON c.year = p.year AND c.month = p.month
