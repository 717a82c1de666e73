WITH a AS (
  SELECT source, row_id, claim_no, coverage FROM ledger_rows
  WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
    AND (claim_no IS NULL OR trim(claim_no) NOT IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'dependency' AND key_1 IS NOT NULL))
), f AS (
  SELECT *, first_value(coverage) OVER (PARTITION BY claim_no ORDER BY source, row_id) AS first_cov FROM a
), d AS (
  SELECT *, coverage IS DISTINCT FROM first_cov AS differs FROM f
)
SELECT source, row_id, claim_no, coverage, differs FROM d
QUALIFY bool_or(differs) OVER (PARTITION BY claim_no)
