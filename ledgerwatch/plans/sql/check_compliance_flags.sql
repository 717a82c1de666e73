SELECT source, row_id, aml_flag, aml_done
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(coalesce(aml_flag = 'SI' AND aml_done = 'X', false) OR (NOT coalesce(aml_flag = 'SI', false) AND aml_done IS NULL), false)
