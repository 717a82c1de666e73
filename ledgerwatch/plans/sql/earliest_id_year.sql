SELECT min(CASE WHEN regexp_full_match(substr(filing_id, 1, 4), '[0-9]{4}') THEN substr(filing_id, 1, 4)::INT END) AS earliest_year
FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL
