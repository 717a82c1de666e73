SELECT source, row_id, line, concept
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(CASE WHEN coalesce(trim(line) = 'OTROS GASTOS', false) THEN (concept IN (SELECT value FROM reference_lists WHERE list_name = 'concepts' AND value IS NOT NULL)) ELSE concept IS NULL END, false)
