SELECT source, row_id, filing_id, bank_key, bank_value
FROM ledger_rows l WHERE ledger = 'payments'
  AND NOT coalesce(bank_key IS NULL OR EXISTS (SELECT 1 FROM bank_master b WHERE b.bank_key = l.bank_key AND b.bank_value = l.bank_value), false)
  AND NOT coalesce((trim(filing_id) IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'banks' AND key_1 IS NOT NULL)), false)
