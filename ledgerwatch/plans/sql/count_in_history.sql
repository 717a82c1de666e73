WITH p AS (
  SELECT source, row_id, filing_id, filing_id || ' ' || amount AS key,
    CASE WHEN regexp_full_match(substr(filing_id, 1, 4), '[0-9]{4}') THEN substr(filing_id, 1, 4)::INT END AS y
  FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL
), h AS (
  SELECT year, replace(filing_id, ' -', '') AS fid, replace(key, ' -', '') AS k FROM filing_history
)
SELECT source, row_id, filing_id,
  CASE WHEN y IS NULL THEN NULL WHEN y >= 2025 THEN 0
       ELSE (SELECT count(*) FROM h WHERE h.fid = p.filing_id AND h.year BETWEEN p.y AND 2025) END AS id_history,
  CASE WHEN y IS NULL THEN NULL WHEN y >= 2025 THEN 0
       ELSE (SELECT count(*) FROM h WHERE h.k = p.key AND h.year BETWEEN p.y AND 2025) END AS key_history
FROM p
