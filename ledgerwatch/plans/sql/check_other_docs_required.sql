SELECT source, row_id, line_code, other_docs
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(CASE WHEN coalesce(line_code = '334', false) THEN other_docs IN ('SI', 'NO', 'NA') ELSE other_docs IS NULL END, false)
