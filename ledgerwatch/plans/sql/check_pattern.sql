SELECT source, row_id, filing_id AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(regexp_full_match(filing_id, '[0-9]{4}[ \t\n\r\v\f\x{00A0}][0-9]{2}[ \t\n\r\v\f\x{00A0}][0-9]{3}[ \t\n\r\v\f\x{00A0}][0-9]{6}'), false)
