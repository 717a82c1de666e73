SELECT year, filing_id, amount, key, batch FROM filing_history
WHERE NOT coalesce(year = 2025 AND batch IN (SELECT source FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL), false)
UNION ALL
SELECT 2025, filing_id, amount, filing_id || ' ' || amount, source FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL
