WITH rows AS (
  SELECT source, row_id, claim_no, filing_id,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') AS k1,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') AS k2,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k3,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(loss_date, '') AS k4,
    coalesce(claim_no, '') || '-' || coalesce(filing_id, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k5,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(reserve, '') AS k6,
    coalesce(insured_doc, '') || '-' || coalesce(coverage, '') || '-' || coalesce(credit_id, '0') AS k7
  FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
), ex AS (
  SELECT trim(key_1) AS key_1, trim(key_2) AS key_2, trim(key_3) AS key_3, trim(key_4) AS key_4, trim(key_5) AS key_5, trim(key_6) AS key_6, trim(key_7) AS key_7 FROM exemptions WHERE rule = 'duplicates'
)
SELECT source, row_id, claim_no, filing_id FROM rows r
WHERE (SELECT count(*) FROM rows x WHERE x.k1 = r.k1) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k2 = r.k2) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k3 = r.k3) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k4 = r.k4) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k5 = r.k5) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k6 = r.k6) >= 2 AND (SELECT count(*) FROM rows x WHERE x.k7 = r.k7) >= 2
  AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.key_1 = trim(r.k1) OR ex.key_2 = trim(r.k2) OR ex.key_3 = trim(r.k3) OR ex.key_4 = trim(r.k4) OR ex.key_5 = trim(r.k5) OR ex.key_6 = trim(r.k6) OR ex.key_7 = trim(r.k7))
