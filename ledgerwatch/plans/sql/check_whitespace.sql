SELECT source, row_id, holder AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(holder IS NULL OR NOT regexp_matches(holder, '[ \t\n\r\v\f\x{00A0}][ \t\n\r\v\f\x{00A0}]'), false)
