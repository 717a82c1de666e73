"""Report headers, workbook decoding and the streaming date check on hand-built inputs."""

import io
import tempfile
import zipfile

from pyspark.sql import functions as F

from ledgerwatch.sources.audit_report import REPORT_COLUMNS, load_audit_report, promote_header
from ledgerwatch.sources.tables import LEDGER_CELLS, LEDGER_SCHEMA
from ledgerwatch.sources.workbooks import NS, _plain_rows, column_index, ingest_workbooks, read_workbook


def test_header_found_per_file(spark):
    rows = [
        ("a (01-02-2025).xlsx", 4, None, "RADICADO", "VALOR APROBADO", "NUMERO FACTURA", None, None),
        ("a (01-02-2025).xlsx", 5, None, "1", "10", "77", None, None),
        ("b.xlsx", 0, None, "banner", None, None, None, None),
        ("b.xlsx", 4, None, "NUMERO FACTURA", "RADICADO", "VALOR LIQUIDADO", "PREFIJO FACTURA", "VALOR APROBADO"),
        ("b.xlsx", 5, "x", "88", "2", "5", "FE", "6"),
    ]
    raw = spark.createDataFrame(rows, "report_file string, row_no long, c0 string, c1 string, c2 string, "
                                      "c3 string, c4 string, c5 string")
    got = {r.report_file: r.asDict() for r in load_audit_report(raw).collect()}
    assert got["a (01-02-2025).xlsx"]["filing_id"] == "1" and got["a (01-02-2025).xlsx"]["invoice_no"] == "77"
    assert got["a (01-02-2025).xlsx"]["settled"] is None and got["a (01-02-2025).xlsx"]["batch_date"] == "01/02/2025"
    assert got["b.xlsx"]["filing_id"] == "2" and got["b.xlsx"]["invoice_prefix"] == "FE"
    assert got["b.xlsx"]["approved"] == "6" and got["b.xlsx"]["batch_date"] is None
    assert len(got) == 2
    assert promote_header(raw, "report_file", "row_no", 4, ["c1"], REPORT_COLUMNS).count() == 2


def tiny_workbook(comment: str = "", cells: str = "") -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>PEÑA</t></si><si><r><t>A</t></r>'
                                           f'<r><t>B</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>3400004306</v></c></row>'
                   '<row r="3"><c r="B3" t="inlineStr"><is><t> x </t></is></c><c r="D3" t="b"><v>1</v></c>'
                   '<c r="E3"><f>1+1</f><v>2</v></c></row>'
                   f'<row r="4"><c r="A4" t="s"><v>1</v></c>{cells}</row>{comment}'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_read_workbook_values():
    rows = list(read_workbook("f.xlsx", tiny_workbook()))
    assert rows == [
        ("f.xlsx", "Hoja1", 0, ["PEÑA", None, "3400004306"]),
        ("f.xlsx", "Hoja1", 2, [None, " x ", None, "TRUE", "2"]),
        ("f.xlsx", "Hoja1", 3, ["AB"]),
    ]
    assert [column_index(c) for c in ("A", "Z", "AA", "AI", "DG")] == [0, 25, 26, 34, 110]


def test_plain_sheets_are_read_without_a_tree():
    cells = ('<c r="B4" s="3"/><c r="C4" t="inlineStr"><is><t></t></is></c><c r="D4" s="1"><v>a &amp;lt; b&gt;\r\n&quot;</v></c>'
             '<c r="AB4" t="b"><v>0</v></c></row><row r="5" ht="15"/><row r="7" spans="1:2"><c r="A7"><v></v></c>')
    # a comment makes the reader build the tree
    plain, tree = (list(read_workbook("f", tiny_workbook(comment, cells))) for comment in ("", "<!-- -->"))
    assert plain == tree and plain[2][3] == ["AB", None, "", 'a &lt; b>\n"', *[None] * 23, "FALSE"]
    sheet = f'<worksheet xmlns="{NS["m"]}"><sheetData><row r="2"><c r="A2" t="inlineStr"><is><t>x</t></is></c>%s</row></sheetData></worksheet>'
    assert _plain_rows((sheet % "").encode(), []) == [(1, ["x"])]
    assert _plain_rows((sheet % '<c r="B2" t="inlineStr"><is><r><t>y</t></r></is></c>').encode(), []) is None
    assert _plain_rows(b'<?xml version="1.0" encoding="latin-1"?>' + (sheet % "").encode(), []) is None


def test_ingest_folder(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for name in ("one.xlsx", "two.xlsx"):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(tiny_workbook())
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a workbook")
    rows = ingest_workbooks(spark, folder)
    assert rows.count() == 6
    assert rows.where(F.col("row_no") == 3).select("source").distinct().count() == 2
    assert ingest_workbooks(spark, folder, sheets=["Other"]).count() == 0


def ledger_part(spark, rows):
    import datetime as dt

    data = []
    for source, row_id, movement in rows:
        cells = {c: (movement if c == "movement_date" else None) for c in LEDGER_CELLS}
        data.append((source, row_id, "payments", "BASE", dt.date(2025, 6, 30), *[cells[c] for c in LEDGER_CELLS]))
    return spark.createDataFrame(data, LEDGER_SCHEMA)
