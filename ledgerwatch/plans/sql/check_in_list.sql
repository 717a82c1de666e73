SELECT source, row_id, coinsurer AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(coinsurer IS NULL OR (coinsurer IN (SELECT value FROM reference_lists WHERE list_name = 'coinsurers' AND value IS NOT NULL)), false)
