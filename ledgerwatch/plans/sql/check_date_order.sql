SELECT source, row_id, filing_id, loss_date, notice_date
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce((CASE WHEN regexp_full_match(loss_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(loss_date, 1, 10) AS DATE) WHEN regexp_full_match(loss_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(loss_date, '/', 3), split_part(loss_date, '/', 2)::INT, split_part(loss_date, '/', 1)::INT) AS DATE) END) <= (CASE WHEN regexp_full_match(notice_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(notice_date, 1, 10) AS DATE) WHEN regexp_full_match(notice_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(notice_date, '/', 3), split_part(notice_date, '/', 2)::INT, split_part(notice_date, '/', 1)::INT) AS DATE) END), false)
  AND NOT coalesce((trim(filing_id) IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'dates' AND key_1 IS NOT NULL)), false)
