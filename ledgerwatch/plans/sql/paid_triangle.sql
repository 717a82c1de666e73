WITH p AS (
  SELECT DISTINCT * EXCLUDE (source, row_id) FROM ledger_rows WHERE ledger = 'payments'
), d AS (
  SELECT trim(line) AS line, (CASE WHEN regexp_full_match(loss_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(loss_date, 1, 10) AS DATE) WHEN regexp_full_match(loss_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(loss_date, '/', 3), split_part(loss_date, '/', 2)::INT, split_part(loss_date, '/', 1)::INT) AS DATE) END) AS loss,
    (CASE WHEN regexp_full_match(movement_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(movement_date, 1, 10) AS DATE) WHEN regexp_full_match(movement_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(movement_date, '/', 3), split_part(movement_date, '/', 2)::INT, split_part(movement_date, '/', 1)::INT) AS DATE) END) AS moved,
    coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0) AS amount
  FROM p WHERE line IS NOT NULL
), c AS (
  SELECT line, date_trunc('quarter', loss)::DATE AS loss_quarter, datediff('quarter', loss, moved)::INT AS lag, amount
  FROM d WHERE moved <= DATE '2025-06-30' AND datediff('quarter', loss, moved) >= 0
), g AS (
  SELECT line, loss_quarter, unnest(range(0, datediff('quarter', loss_quarter, DATE '2025-06-30') + 1))::INT AS lag
  FROM (SELECT DISTINCT line, loss_quarter FROM c)
)
SELECT line, loss_quarter, g.lag, coalesce(sum(amount) FILTER (c.lag = g.lag), 0)::DECIMAL(38,2) AS paid,
  coalesce(sum(amount) FILTER (c.lag <= g.lag), 0)::DECIMAL(38,2) AS paid_to_date
FROM g JOIN c USING (line, loss_quarter) GROUP BY 1, 2, 3
