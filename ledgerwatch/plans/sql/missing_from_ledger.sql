SELECT DISTINCT sheet, trim(claim_key) AS claim_key
FROM partner_feed
WHERE (CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END) BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
  AND regexp_full_match(trim(claim_key), '[0-9]+')
  AND trim(claim_key) NOT IN (
    SELECT trim(claim_no) FROM ledger_rows
    WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30' AND claim_no IS NOT NULL)
