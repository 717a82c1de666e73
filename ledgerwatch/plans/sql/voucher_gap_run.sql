WITH used AS (
  SELECT DISTINCT try_cast(voucher_no AS BIGINT) AS v FROM ledger_rows
  WHERE ledger = 'payments' AND regexp_full_match(voucher_no, '[0-9]+')
    AND (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), st AS (
  SELECT * FROM voucher_state WHERE ledger = 'payments' AND as_of = (SELECT max(as_of) FROM voucher_state WHERE ledger = 'payments' AND as_of < DATE '2025-06-30')
), b AS (
  SELECT series_id, min(first_no) AS first_no, max(last_no) AS last_no FROM st WHERE last_no IS NOT NULL GROUP BY series_id
), top AS (
  SELECT series_id, max(voucher_no) AS top FROM voucher_register GROUP BY series_id
), exp AS (
  SELECT b.series_id, unnest(range(b.last_no + 1, top.top + 1)) AS v FROM b JOIN top USING (series_id)
), gaps AS (
  SELECT e.series_id, e.v FROM exp e LEFT JOIN voucher_register r ON r.voucher_no = e.v
  WHERE e.v NOT IN (SELECT v FROM used) AND upper(trim(r.owner)) IS DISTINCT FROM 'RED PROVEEDORES'
), pend AS (
  SELECT series_id, pending_no FROM st WHERE pending_no IS NOT NULL AND pending_no NOT IN (SELECT v FROM used)
  UNION
  SELECT series_id, v FROM gaps
)
SELECT series_id, 'payments' AS ledger, DATE '2025-06-30' AS as_of, pending_no, NULL::BIGINT AS first_no, NULL::BIGINT AS last_no FROM pend
UNION ALL
SELECT b.series_id, 'payments', DATE '2025-06-30', NULL,
  CASE WHEN top.top > b.last_no THEN b.last_no + 1 ELSE b.first_no END,
  CASE WHEN top.top > b.last_no THEN top.top ELSE b.last_no END
FROM b LEFT JOIN top USING (series_id)
