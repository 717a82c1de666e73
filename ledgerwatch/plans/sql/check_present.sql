SELECT source, row_id, insured_doc AS value
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce(insured_doc IS NOT NULL, false)
