SELECT source, row_id, holder AS value
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(holder IS NULL OR holder IN (SELECT value FROM reference_lists WHERE list_name = 'name_exempt_values' AND value IS NOT NULL) OR (regexp_full_match(holder, '[A-Za-z0-9ñÑ \t\n\r\v\f\x{00A0}]*') AND NOT regexp_matches(holder, '[ \t\n\r\v\f\x{00A0}][ \t\n\r\v\f\x{00A0}]') AND NOT regexp_matches(holder, '^[ \t\n\r\v\f\x{00A0}]') AND NOT regexp_matches(holder, '[ \t\n\r\v\f\x{00A0}]$')), false)
