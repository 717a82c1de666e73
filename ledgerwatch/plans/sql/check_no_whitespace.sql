SELECT source, row_id, filing_id AS value
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce(filing_id IS NULL OR NOT regexp_matches(filing_id, '[ \t\n\r\v\f\x{00A0}]'), false)
