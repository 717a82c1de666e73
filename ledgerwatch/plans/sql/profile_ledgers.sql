WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (source, row_id, sheet) FROM ledger_rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ledger, extract_date))))
), n AS (
  SELECT ledger, extract_date, column_name, value, count(*) AS n FROM long GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ledger, extract_date, column_name ORDER BY value IS NULL, n DESC, value) AS place FROM n
)
SELECT ledger, extract_date, column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled,
  count(value) AS distinct_values, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
  max(value) FILTER (place = 1) AS top_value, coalesce(max(n) FILTER (place = 1 AND value IS NOT NULL), 0) AS top_count
FROM ranked GROUP BY 1, 2, 3
