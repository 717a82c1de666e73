SELECT source, row_id,
  coalesce(claim_no, '') || '|' || coalesce(filing_id, '') || '|' || coalesce(policy_no, '') || '|'
  || coalesce(strftime((CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END), '%d/%m/%Y'), '') || '|'
  || coalesce(replace(printf('%.2f', (CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END)), '.', ','), '') AS text
FROM ledger_rows WHERE ledger = 'payments'
