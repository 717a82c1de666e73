SELECT source, row_id, partner_share AS value
FROM ledger_rows WHERE ledger = 'payments'
  AND NOT coalesce(partner_share IS NULL OR regexp_full_match(replace(partner_share, ' ', ''), '[0-9]+\.[0-9]{1,2}') OR regexp_full_match(replace(partner_share, ' ', ''), '[0-9]{2}%;[0-9]{2}%'), false)
