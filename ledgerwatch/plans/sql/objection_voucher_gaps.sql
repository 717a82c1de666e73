WITH used AS (
  SELECT DISTINCT try_cast(voucher_no AS BIGINT) AS v FROM ledger_rows
  WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30' AND regexp_full_match(voucher_no, '[0-9]+')
    AND (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), st AS (
  SELECT * FROM voucher_state WHERE ledger = 'objections' AND as_of = (SELECT max(as_of) FROM voucher_state WHERE ledger = 'objections' AND as_of < DATE '2025-06-30')
), b AS (
  SELECT series_id, min(first_no) AS first_no, max(last_no) AS last_no FROM st WHERE last_no IS NOT NULL GROUP BY series_id
), newly AS (
  SELECT b.series_id, count(*) AS k, min(u.v) AS lo, max(u.v) AS hi
  FROM used u JOIN voucher_register r ON r.voucher_no = u.v JOIN b ON b.series_id = r.series_id
  WHERE u.v > b.last_no GROUP BY b.series_id
), exp AS (
  SELECT b.series_id, unnest(range(b.last_no + 1, b.last_no + coalesce(n.k, 0) + 1)) AS v FROM b LEFT JOIN newly n USING (series_id)
)
SELECT e.series_id, 'gap' AS kind, e.v AS voucher_no, NULL::BIGINT AS first_no, NULL::BIGINT AS last_no
FROM exp e LEFT JOIN voucher_register r ON r.voucher_no = e.v
WHERE e.v NOT IN (SELECT v FROM used) AND upper(trim(r.owner)) IS DISTINCT FROM 'RED PROVEEDORES'
UNION ALL
SELECT b.series_id, 'bounds', NULL, CASE WHEN n.k > 0 THEN n.lo ELSE b.first_no END, CASE WHEN n.k > 0 THEN n.hi ELSE b.last_no END
FROM b LEFT JOIN newly n USING (series_id)
