WITH s AS (
  SELECT coalesce(sum(round_even(coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)), 2)), 0)::DECIMAL(18,2) AS total,
         (coalesce(sum(round_even(coalesce((CASE WHEN regexp_full_match(trim(lead_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(lead_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(lead_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(lead_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)), 2)), 0) + coalesce(sum(round_even(coalesce((CASE WHEN regexp_full_match(trim(partner_amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(partner_amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(partner_amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(partner_amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)), 2)), 0))::DECIMAL(18,2) AS parts
  FROM ledger_rows WHERE ledger = 'payments'
)
SELECT total, parts, total = parts AS balanced FROM s
