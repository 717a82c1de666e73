SELECT source, row_id, aml_flag, aml_done, aml_waived
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(coalesce(aml_flag = 'SI' AND aml_done = 'X', false) OR coalesce(aml_flag = 'NO' AND aml_done IS NULL AND aml_waived = 'X', false), false)
