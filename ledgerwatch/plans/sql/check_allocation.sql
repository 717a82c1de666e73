SELECT source, row_id, amount, lead_share, partner_share
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(coalesce(round_even((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END) * (CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END), 2), 0) + coalesce(round_even((CASE WHEN partner_share IS NULL THEN NULL WHEN regexp_full_match(replace(replace(partner_share, '%', ''), ' ', ''), '\d+;\d+') THEN coalesce(try_cast((split_part(replace(replace(partner_share, '%', ''), ' ', ''), ';', 1)::DECIMAL(20,0) + split_part(replace(replace(partner_share, '%', ''), ' ', ''), ';', 2)::DECIMAL(20,0)) / 100 AS DECIMAL(9,6)), 0) WHEN regexp_full_match(replace(replace(partner_share, '%', ''), ' ', ''), '-?\d+(\.\d+)?') THEN coalesce(try_cast(replace(replace(partner_share, '%', ''), ' ', '') AS DECIMAL(9,6)), 0) ELSE 0::DECIMAL(9,6) END) * round_even((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 2), 2), 0) = round_even((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 2), false)
