SELECT source, row_id, amount, reserve
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(amount IS NOT DISTINCT FROM reserve, false)
