SELECT source, row_id, lead_share, coinsurer
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce(coalesce((CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END) = 1, false) OR coalesce((coinsurer IN (SELECT value FROM reference_lists WHERE list_name = 'coinsurers' AND value IS NOT NULL)), false), false)
