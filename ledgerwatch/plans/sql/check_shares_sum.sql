SELECT source, row_id, lead_share, partner_share
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce((CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END) + (CASE WHEN regexp_full_match(trim(partner_share), '-?\d+(\.\d+)?') THEN try_cast(trim(partner_share) AS DECIMAL(9,6)) END) = 1, false)
