SELECT source, row_id, lead_share, partner_amount
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END) = 1, false) THEN partner_amount IS NULL ELSE regexp_full_match(replace(replace(replace(partner_amount, ';', ''), ',', ''), '.', ''), '[0-9]+') END, false)
