WITH s AS (
  SELECT source, min(row_id) AS seed_row FROM ledger_rows WHERE coverage IS NOT NULL GROUP BY source
), v AS (
  SELECT l.source, s.seed_row, l.coverage AS seed_cov FROM s JOIN ledger_rows l ON l.source = s.source AND l.row_id = s.seed_row
)
SELECT l.source, l.row_id, CASE WHEN l.row_id > v.seed_row THEN v.seed_cov ELSE l.coverage END AS coverage
FROM ledger_rows l LEFT JOIN (SELECT DISTINCT * FROM v) v ON v.source = l.source
