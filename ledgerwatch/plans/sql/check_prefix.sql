SELECT source, row_id, policy_no AS value
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce(EXISTS (SELECT 1 FROM reference_lists r WHERE r.list_name = 'policy_prefixes' AND r.value IS NOT NULL AND starts_with(policy_no, r.value)), false)
