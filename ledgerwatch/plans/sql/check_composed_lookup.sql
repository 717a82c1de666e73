WITH rep AS (
  SELECT trim(filing_id) AS fid, coalesce(invoice_prefix, '') || coalesce(invoice_no, '') AS expected FROM (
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
  )
)
SELECT source, row_id, filing_id, remarks
FROM ledger_rows l WHERE ledger = 'proposals'
  AND NOT coalesce(
    EXISTS (SELECT 1 FROM rep WHERE rep.fid = trim(l.filing_id) AND rep.expected = l.remarks)
    OR (NOT EXISTS (SELECT 1 FROM rep WHERE rep.fid = trim(l.filing_id)) AND coalesce(l.remarks, '') = ''), false)
  AND NOT coalesce(l.filing_id IN (SELECT key_1 FROM exemptions WHERE rule = 'remarks' AND key_1 IS NOT NULL), false)
