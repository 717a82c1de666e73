WITH r AS (
  SELECT ledger, trim(claim_no) AS claim_no,
    (CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END) AS assigned,
    (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) AS moved
  FROM ledger_rows
  WHERE (ledger = 'payments' OR (ledger IN ('assignments', 'objections') AND extract_date IN (DATE '2024-12-31', DATE '2025-06-30')))
    AND trim(claim_no) <> ''
), a AS (SELECT claim_no, min(assigned) AS assigned_on FROM r WHERE ledger = 'assignments' GROUP BY 1
), p AS (SELECT claim_no, min(moved) AS first_paid, true AS is_paid FROM r WHERE ledger = 'payments' GROUP BY 1
), o AS (SELECT claim_no, min(moved) AS first_objected, true AS is_objected FROM r WHERE ledger = 'objections' GROUP BY 1)
SELECT claim_no,
  CASE WHEN is_paid AND is_objected THEN 'both' WHEN is_paid THEN 'paid' WHEN is_objected THEN 'objected' ELSE 'open' END AS outcome,
  assigned_on, first_paid, first_objected,
  (CASE WHEN is_paid OR is_objected THEN least(first_paid, first_objected) ELSE DATE '2025-06-30' END - assigned_on)::INT AS days
FROM a LEFT JOIN p USING (claim_no) LEFT JOIN o USING (claim_no)
