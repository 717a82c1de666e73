WITH r AS (
  SELECT trim(line) AS line, month((CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END)) AS m, * EXCLUDE (line) FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
), cells AS (
  SELECT line, m, count(reserve) AS cell FROM r WHERE line IS NOT NULL AND m IS NOT NULL GROUP BY line, m
), body AS (
  SELECT line, false AS is_total,
  coalesce(sum(CASE WHEN m = 1 THEN cell END), 0)::BIGINT AS enero,
  coalesce(sum(CASE WHEN m = 2 THEN cell END), 0)::BIGINT AS febrero,
  coalesce(sum(CASE WHEN m = 3 THEN cell END), 0)::BIGINT AS marzo,
  coalesce(sum(CASE WHEN m = 4 THEN cell END), 0)::BIGINT AS abril,
  coalesce(sum(CASE WHEN m = 5 THEN cell END), 0)::BIGINT AS mayo,
  coalesce(sum(CASE WHEN m = 6 THEN cell END), 0)::BIGINT AS junio,
  coalesce(sum(CASE WHEN m = 7 THEN cell END), 0)::BIGINT AS julio,
  coalesce(sum(CASE WHEN m = 8 THEN cell END), 0)::BIGINT AS agosto,
  coalesce(sum(CASE WHEN m = 9 THEN cell END), 0)::BIGINT AS septiembre,
  coalesce(sum(CASE WHEN m = 10 THEN cell END), 0)::BIGINT AS octubre,
  coalesce(sum(CASE WHEN m = 11 THEN cell END), 0)::BIGINT AS noviembre,
  coalesce(sum(CASE WHEN m = 12 THEN cell END), 0)::BIGINT AS diciembre
  FROM cells GROUP BY line
)
SELECT * FROM body
UNION ALL
SELECT 'TOTAL', true, sum(enero)::BIGINT, sum(febrero)::BIGINT, sum(marzo)::BIGINT, sum(abril)::BIGINT, sum(mayo)::BIGINT, sum(junio)::BIGINT, sum(julio)::BIGINT, sum(agosto)::BIGINT, sum(septiembre)::BIGINT, sum(octubre)::BIGINT, sum(noviembre)::BIGINT, sum(diciembre)::BIGINT FROM body
