SELECT source, row_id, (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) AS movement_day,
  CASE WHEN amount IS NOT NULL THEN coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) END AS amount_value,
  (CASE WHEN regexp_full_match(trim(lead_share), '-?\d+(\.\d+)?') THEN try_cast(trim(lead_share) AS DECIMAL(9,6)) END) AS lead_share_value,
  (CASE WHEN partner_share IS NULL THEN NULL WHEN regexp_full_match(replace(replace(partner_share, '%', ''), ' ', ''), '\d+;\d+') THEN coalesce(try_cast((split_part(replace(replace(partner_share, '%', ''), ' ', ''), ';', 1)::DECIMAL(20,0) + split_part(replace(replace(partner_share, '%', ''), ' ', ''), ';', 2)::DECIMAL(20,0)) / 100 AS DECIMAL(9,6)), 0) WHEN regexp_full_match(replace(replace(partner_share, '%', ''), ' ', ''), '-?\d+(\.\d+)?') THEN coalesce(try_cast(replace(replace(partner_share, '%', ''), ' ', '') AS DECIMAL(9,6)), 0) ELSE 0::DECIMAL(9,6) END) AS partner_share_value,
  CASE WHEN regexp_full_match(voucher_no, '[0-9]+') THEN try_cast(voucher_no AS BIGINT) END AS voucher
FROM ledger_rows
