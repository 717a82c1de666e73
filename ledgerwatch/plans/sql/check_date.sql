SELECT source, row_id, movement_date AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce((CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) IS NOT NULL, false)
