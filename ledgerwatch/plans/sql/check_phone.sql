SELECT source, row_id, phone AS value
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(regexp_full_match(phone, '[0-9]+') OR (phone IN (SELECT value FROM reference_lists WHERE list_name = 'phone_allowed' AND value IS NOT NULL)), false)
