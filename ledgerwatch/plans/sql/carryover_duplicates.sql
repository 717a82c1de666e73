WITH cur AS (
  SELECT source, row_id, claim_no, filing_id,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') AS k1,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') AS k2,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k3,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(loss_date, '') AS k4,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k5,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k6,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k7
  FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30' AND starts_with(filing_id, '2024')
), prior AS (
  SELECT coalesce(claim_no, '') || '-' || coalesce(filing_id, '') AS k1,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') AS k2,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k3,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(loss_date, '') AS k4,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k5,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k6,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k7
  FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2024-12-31'
), ex AS (
  SELECT trim(key_1) AS key_1, trim(key_2) AS key_2, trim(key_3) AS key_3, trim(key_4) AS key_4, trim(key_5) AS key_5, trim(key_6) AS key_6, trim(key_7) AS key_7 FROM exemptions WHERE rule = 'duplicates'
)
SELECT source, row_id, claim_no, filing_id FROM cur c
WHERE c.k1 IN (SELECT k1 FROM prior) AND c.k2 IN (SELECT k2 FROM prior) AND c.k3 IN (SELECT k3 FROM prior) AND c.k4 IN (SELECT k4 FROM prior) AND c.k5 IN (SELECT k5 FROM prior) AND c.k6 IN (SELECT k6 FROM prior) AND c.k7 IN (SELECT k7 FROM prior)
  AND NOT (trim(c.k1) IN (SELECT key_1 FROM ex WHERE key_1 IS NOT NULL) AND trim(c.k2) IN (SELECT key_2 FROM ex WHERE key_2 IS NOT NULL) AND trim(c.k3) IN (SELECT key_3 FROM ex WHERE key_3 IS NOT NULL) AND trim(c.k4) IN (SELECT key_4 FROM ex WHERE key_4 IS NOT NULL) AND trim(c.k5) IN (SELECT key_5 FROM ex WHERE key_5 IS NOT NULL) AND trim(c.k6) IN (SELECT key_6 FROM ex WHERE key_6 IS NOT NULL) AND trim(c.k7) IN (SELECT key_7 FROM ex WHERE key_7 IS NOT NULL))
