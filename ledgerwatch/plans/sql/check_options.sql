SELECT source, row_id, event_flag AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(event_flag IS NULL OR event_flag IN ('SI', 'NO'), false)
