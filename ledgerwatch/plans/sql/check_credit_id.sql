SELECT source, row_id, credit_id, holder, policy_no
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(coalesce(regexp_full_match(trim(credit_id), '[0-9]+'), false) OR (credit_id IS NULL AND NOT ((trim(holder) IN (SELECT value FROM reference_lists WHERE list_name = 'mandatory_holders' AND value IS NOT NULL)) AND NOT (trim(policy_no) IN (SELECT value FROM reference_lists WHERE list_name = 'exempt_policies' AND value IS NOT NULL)))) OR (coalesce(regexp_full_match(trim(credit_id), '[A-Za-z0-9]+'), false) AND (trim(holder) IN (SELECT value FROM reference_lists WHERE list_name = 'alphanumeric_holders' AND value IS NOT NULL))), false)
