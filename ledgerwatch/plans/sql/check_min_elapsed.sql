SELECT source, row_id, concept, loss_date, movement_date
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(NOT coalesce(upper(trim(concept)) = 'PRESCRIPCION', false) OR date_diff('day', (CASE WHEN regexp_full_match(loss_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(loss_date, 1, 10) AS DATE) WHEN regexp_full_match(loss_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(loss_date, '/', 3), split_part(loss_date, '/', 2)::INT, split_part(loss_date, '/', 1)::INT) AS DATE) END), (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END)) IS NULL OR date_diff('day', (CASE WHEN regexp_full_match(loss_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(loss_date, 1, 10) AS DATE) WHEN regexp_full_match(loss_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(loss_date, '/', 3), split_part(loss_date, '/', 2)::INT, split_part(loss_date, '/', 1)::INT) AS DATE) END), (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END)) / 365.25 >= 2, false)
