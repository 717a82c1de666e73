SELECT source, row_id, policy_no, lead_share
FROM ledger_rows l WHERE ledger = 'payments'
  AND NOT coalesce(NOT coalesce(trim(issuance_type) <> 'DIRECTO', false) OR EXISTS (SELECT 1 FROM policy_master m WHERE trim(m.policy_no) = trim(l.policy_no) AND (CASE WHEN regexp_full_match(trim(m.lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(m.lead_share) AS DECIMAL(9,6)) END) = (CASE WHEN regexp_full_match(trim(l.lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(l.lead_share) AS DECIMAL(9,6)) END)), false)
