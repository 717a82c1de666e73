SELECT source, row_id, reactivated AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(reactivated IS NULL, false)
