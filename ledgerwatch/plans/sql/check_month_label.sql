SELECT source, row_id, assigned_date, assigned_month
FROM ledger_rows WHERE ledger = 'assignments' AND extract_date = DATE '2025-06-30'
  AND NOT coalesce(assigned_month = ['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SEPTIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE'][month((CASE WHEN regexp_full_match(assigned_date, '(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN try_cast(substr(assigned_date, 1, 10) AS DATE) WHEN regexp_full_match(assigned_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d', split_part(assigned_date, '/', 3), split_part(assigned_date, '/', 2)::INT, split_part(assigned_date, '/', 1)::INT) AS DATE) END))], false)
  AND NOT coalesce((trim(filing_id) IN (SELECT trim(key_1) FROM exemptions WHERE rule = 'month_label' AND key_1 IS NOT NULL)), false)
