SELECT source, row_id, payment_ref AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce((payment_ref IS NOT NULL AND NOT regexp_matches(payment_ref, '^[ \t\n\r\v\f\x{00A0}]|[ \t\n\r\v\f\x{00A0}]$|[ \t\n\r\v\f\x{00A0}][ \t\n\r\v\f\x{00A0}]')) OR (payment_ref IS NULL AND (trim(filing_id) IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'payment_ref' AND key_1 IS NOT NULL))), false)
