SELECT source, row_id, policy_no, amount
FROM ledger_rows l WHERE ledger = 'proposals'
  AND NOT coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END) IS NOT NULL AND EXISTS (SELECT 1 FROM policy_master m WHERE trim(m.policy_no) = trim(l.policy_no)) AND NOT EXISTS (SELECT 1 FROM policy_master m WHERE trim(m.policy_no) = trim(l.policy_no) AND NOT coalesce((CASE WHEN regexp_full_match(trim(l.amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(l.amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(l.amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(l.amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END) * (CASE WHEN regexp_full_match(trim(m.lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(m.lead_share) AS DECIMAL(9,6)) END) > 0, false)), false)
