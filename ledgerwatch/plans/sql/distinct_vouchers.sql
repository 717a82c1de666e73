SELECT voucher_no, arg_min(source, (source, row_id)) AS first_source, arg_min(row_id, (source, row_id)) AS first_row_id,
  count(*) AS uses
FROM ledger_rows WHERE ledger = 'payments' AND voucher_no IS NOT NULL
GROUP BY voucher_no
