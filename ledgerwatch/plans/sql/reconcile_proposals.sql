WITH rep AS (
  SELECT d.report_file, d.row_no,
    CASE WHEN h.c1 = 'RADICADO' THEN d.c1 WHEN h.c2 = 'RADICADO' THEN d.c2 WHEN h.c3 = 'RADICADO' THEN d.c3 WHEN h.c4 = 'RADICADO' THEN d.c4 WHEN h.c5 = 'RADICADO' THEN d.c5 END AS filing_id,
    CASE WHEN h.c1 = 'PREFIJO FACTURA' THEN d.c1 WHEN h.c2 = 'PREFIJO FACTURA' THEN d.c2 WHEN h.c3 = 'PREFIJO FACTURA' THEN d.c3 WHEN h.c4 = 'PREFIJO FACTURA' THEN d.c4 WHEN h.c5 = 'PREFIJO FACTURA' THEN d.c5 END AS invoice_prefix,
    CASE WHEN h.c1 = 'NUMERO FACTURA' THEN d.c1 WHEN h.c2 = 'NUMERO FACTURA' THEN d.c2 WHEN h.c3 = 'NUMERO FACTURA' THEN d.c3 WHEN h.c4 = 'NUMERO FACTURA' THEN d.c4 WHEN h.c5 = 'NUMERO FACTURA' THEN d.c5 END AS invoice_no,
    CASE WHEN h.c1 = 'VALOR APROBADO' THEN d.c1 WHEN h.c2 = 'VALOR APROBADO' THEN d.c2 WHEN h.c3 = 'VALOR APROBADO' THEN d.c3 WHEN h.c4 = 'VALOR APROBADO' THEN d.c4 WHEN h.c5 = 'VALOR APROBADO' THEN d.c5 END AS approved,
    CASE WHEN h.c1 = 'VALOR LIQUIDADO' THEN d.c1 WHEN h.c2 = 'VALOR LIQUIDADO' THEN d.c2 WHEN h.c3 = 'VALOR LIQUIDADO' THEN d.c3 WHEN h.c4 = 'VALOR LIQUIDADO' THEN d.c4 WHEN h.c5 = 'VALOR LIQUIDADO' THEN d.c5 END AS settled,
    CASE WHEN regexp_matches(d.report_file, '^[^(]*\([^)]*\)')
         THEN replace(regexp_extract(d.report_file, '^[^(]*\(([^)]*)\)', 1), '-', '/') END AS batch_date
  FROM audit_report_raw d JOIN audit_report_raw h ON h.report_file = d.report_file AND h.row_no = 4
  WHERE d.row_no > 4
), p AS (
  SELECT source, row_id, filing_id, amount FROM ledger_rows WHERE ledger = 'proposals' AND filing_id IS NOT NULL
), j AS (
  SELECT p.*, coalesce((CASE WHEN regexp_full_match(trim(rep.approved), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(rep.approved) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(rep.approved), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(rep.approved), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS approved, coalesce((CASE WHEN regexp_full_match(trim(rep.settled), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(rep.settled) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(rep.settled), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(rep.settled), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2)) AS settled
  FROM p LEFT JOIN rep ON trim(rep.filing_id) = trim(p.filing_id)
)
SELECT source, row_id, filing_id, amount, approved, settled, (approved - settled)::DECIMAL(18,2) AS difference,
  trunc(coalesce((CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?') THEN try_cast(trim(amount) AS DECIMAL(18,2)) WHEN regexp_full_match(trim(amount), '\d{1,3}(\.\d{3})*,\d{2}') THEN try_cast(replace(replace(trim(amount), '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0::DECIMAL(18,2))) = trunc(approved) AS amount_ok
FROM j
