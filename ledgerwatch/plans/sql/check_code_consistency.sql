SELECT source, row_id, claim_no, policy_no, line_code, insured_doc
FROM ledger_rows WHERE ledger = 'objections' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(coalesce(starts_with(claim_no, right(line_code, 2)) AND starts_with(policy_no, right(line_code, 2)), false) OR coalesce(claim_no = insured_doc, false), false)
