SELECT source, row_id, notice_date, sent_date
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(date_diff('day', (CASE WHEN regexp_full_match(notice_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(notice_date, 1, 10) AS DATE) WHEN regexp_full_match(notice_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(notice_date, '/', 3), split_part(notice_date, '/', 2)::INT, split_part(notice_date, '/', 1)::INT) AS DATE) END), (CASE WHEN regexp_full_match(sent_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(sent_date, 1, 10) AS DATE) WHEN regexp_full_match(sent_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(sent_date, '/', 3), split_part(sent_date, '/', 2)::INT, split_part(sent_date, '/', 1)::INT) AS DATE) END)) IS NULL OR date_diff('day', (CASE WHEN regexp_full_match(notice_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(notice_date, 1, 10) AS DATE) WHEN regexp_full_match(notice_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(notice_date, '/', 3), split_part(notice_date, '/', 2)::INT, split_part(notice_date, '/', 1)::INT) AS DATE) END), (CASE WHEN regexp_full_match(sent_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(sent_date, 1, 10) AS DATE) WHEN regexp_full_match(sent_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(sent_date, '/', 3), split_part(sent_date, '/', 2)::INT, split_part(sent_date, '/', 1)::INT) AS DATE) END)) / 365.25 <= 2, false)
