SELECT source, row_id, policy_no, holder, holder_doc, issuance_type
FROM ledger_rows l WHERE ledger = 'payments'
  AND NOT coalesce(EXISTS (SELECT 1 FROM policy_master m WHERE trim(m.policy_no) = trim(l.policy_no) AND trim(m.holder) IS NOT DISTINCT FROM trim(l.holder) AND trim(m.holder_doc) IS NOT DISTINCT FROM trim(l.holder_doc) AND trim(m.issuance_type) IS NOT DISTINCT FROM trim(l.issuance_type)), false)
