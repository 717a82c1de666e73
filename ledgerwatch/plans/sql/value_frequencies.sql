SELECT b.bank_key, c.n AS rows
FROM bank_master b LEFT JOIN (
  SELECT bank_key, count(*) AS n FROM ledger_rows WHERE ledger = 'payments' GROUP BY bank_key
) c ON c.bank_key = b.bank_key
