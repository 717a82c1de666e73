SELECT source, row_id, erp_no AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(regexp_full_match(erp_no, '[+-]?[0-9]+') OR (erp_no IN (SELECT value FROM reference_lists WHERE list_name = 'erp_allowed' AND value IS NOT NULL)), false)
