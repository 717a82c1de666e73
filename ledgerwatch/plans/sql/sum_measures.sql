WITH r AS (
  SELECT trim(line) AS line, coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS a, coalesce((CASE WHEN regexp_full_match(trim(lead_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(lead_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(lead_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(lead_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS l, coalesce((CASE WHEN regexp_full_match(trim(partner_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(partner_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(partner_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(partner_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS p
  FROM ledger_rows WHERE ledger = 'payments' AND line IS NOT NULL
)
SELECT line, false AS is_total, sum(a)::DECIMAL(18,2) AS amount_total, sum(l)::DECIMAL(18,2) AS lead_total, sum(p)::DECIMAL(18,2) AS partner_total
FROM r GROUP BY line
UNION ALL
SELECT NULL, true, sum(a)::DECIMAL(18,2), sum(l)::DECIMAL(18,2), sum(p)::DECIMAL(18,2) FROM r
