SELECT source, row_id, amount, lead_share, lead_amount
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(round_even((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END) * (CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END), 2) = round_even((CASE WHEN regexp_full_match(trim(lead_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(lead_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(lead_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(lead_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 2), false)
