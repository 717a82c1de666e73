SELECT source, row_id, line, expiry
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(CASE WHEN coalesce(trim(line) = 'DESEMPLEO', false) THEN regexp_full_match(expiry, '[0-9]{2}/[0-9]{2}/[0-9]{4};[0-9]{1,12}') ELSE expiry IS NULL END, false)
