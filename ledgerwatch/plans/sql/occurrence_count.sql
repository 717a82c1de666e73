WITH p AS (
  SELECT source, row_id, filing_id, filing_id || ' ' || amount AS key
  FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL
)
SELECT source, row_id, filing_id,
  count(*) OVER (PARTITION BY filing_id) AS id_count,
  CASE WHEN key IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY key) END AS key_count
FROM p
