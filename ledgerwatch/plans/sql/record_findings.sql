SELECT 'r2025-06' AS run_id, 'reserve_digits' AS rule, source, row_id, 'AI' || (row_id + 2)::VARCHAR AS cell
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(regexp_full_match(replace(replace(reserve, ',', ''), '.', ''), '[0-9]+'), false)
