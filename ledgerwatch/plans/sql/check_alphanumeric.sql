SELECT source, row_id, credit_id AS value
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(credit_id IS NULL OR regexp_full_match(credit_id, '[A-Za-z0-9]*'), false)
