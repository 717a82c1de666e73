SELECT source, row_id, amount AS value
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(regexp_full_match(replace(replace(amount, ';', ''), '.', ''), '[0-9]+'), false)
