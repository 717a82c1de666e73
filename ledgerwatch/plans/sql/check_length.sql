SELECT source, row_id, filing_id AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(length(filing_id) = 18, false)
