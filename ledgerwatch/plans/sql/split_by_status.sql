SELECT source, row_id, coalesce(contains(lower(trim(status)), 'procesado'), false) AS processed
FROM ledger_rows WHERE ledger = 'proposals'
