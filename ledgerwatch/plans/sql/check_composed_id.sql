SELECT source, row_id, claim_no, insured_doc, loss_date
FROM ledger_rows WHERE ledger = 'proposals'
  AND NOT coalesce(claim_no = insured_doc || strftime((CASE WHEN regexp_full_match(loss_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(loss_date, 1, 10) AS DATE) WHEN regexp_full_match(loss_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(loss_date, '/', 3), split_part(loss_date, '/', 2)::INT, split_part(loss_date, '/', 1)::INT) AS DATE) END), '%d%m%Y'), false)
  AND NOT coalesce((trim(claim_no) IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'composed_id' AND key_1 IS NOT NULL)), false)
