WITH r AS (
  SELECT trim(line) AS line, month((CASE WHEN regexp_full_match(sent_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(sent_date, 1, 10) AS DATE) WHEN regexp_full_match(sent_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(sent_date, '/', 3), split_part(sent_date, '/', 2)::INT, split_part(sent_date, '/', 1)::INT) AS DATE) END)) AS m, * EXCLUDE (line) FROM ledger_rows WHERE ledger = 'payments'
), cells AS (
  SELECT line, m, round_even(sum(coalesce((CASE WHEN regexp_full_match(trim(lead_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(lead_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(lead_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(lead_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2))), 2) AS cell FROM r WHERE line IS NOT NULL AND m IS NOT NULL GROUP BY line, m
), body AS (
  SELECT line, false AS is_total,
  coalesce(sum(CASE WHEN m = 1 THEN cell END), 0)::DECIMAL(18,2) AS enero,
  coalesce(sum(CASE WHEN m = 2 THEN cell END), 0)::DECIMAL(18,2) AS febrero,
  coalesce(sum(CASE WHEN m = 3 THEN cell END), 0)::DECIMAL(18,2) AS marzo,
  coalesce(sum(CASE WHEN m = 4 THEN cell END), 0)::DECIMAL(18,2) AS abril,
  coalesce(sum(CASE WHEN m = 5 THEN cell END), 0)::DECIMAL(18,2) AS mayo,
  coalesce(sum(CASE WHEN m = 6 THEN cell END), 0)::DECIMAL(18,2) AS junio,
  coalesce(sum(CASE WHEN m = 7 THEN cell END), 0)::DECIMAL(18,2) AS julio,
  coalesce(sum(CASE WHEN m = 8 THEN cell END), 0)::DECIMAL(18,2) AS agosto,
  coalesce(sum(CASE WHEN m = 9 THEN cell END), 0)::DECIMAL(18,2) AS septiembre,
  coalesce(sum(CASE WHEN m = 10 THEN cell END), 0)::DECIMAL(18,2) AS octubre,
  coalesce(sum(CASE WHEN m = 11 THEN cell END), 0)::DECIMAL(18,2) AS noviembre,
  coalesce(sum(CASE WHEN m = 12 THEN cell END), 0)::DECIMAL(18,2) AS diciembre
  FROM cells GROUP BY line
)
SELECT * FROM body
UNION ALL
SELECT 'TOTAL', true, sum(enero)::DECIMAL(18,2), sum(febrero)::DECIMAL(18,2), sum(marzo)::DECIMAL(18,2), sum(abril)::DECIMAL(18,2), sum(mayo)::DECIMAL(18,2), sum(junio)::DECIMAL(18,2), sum(julio)::DECIMAL(18,2), sum(agosto)::DECIMAL(18,2), sum(septiembre)::DECIMAL(18,2), sum(octubre)::DECIMAL(18,2), sum(noviembre)::DECIMAL(18,2), sum(diciembre)::DECIMAL(18,2) FROM body
