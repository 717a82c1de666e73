"""Reading a folder of spreadsheet workbooks into one sheet-row table.

Each workbook is a zip of XML parts. Spark lists and reads the files
(``binaryFile``), and a small decoder runs inside the tasks through
``mapInArrow``: it resolves shared strings, reads each sheet's stored cell
values (formulas give their cached value) and emits one row per sheet row.
A workbook cannot be split, so the parallelism comes from having many files;
files are spread over tasks by Spark's file partitioning.

Output columns: ``source`` (file name), ``sheet``, ``row_no`` (zero-based
sheet row), ``cells`` (array of text, one per column up to the row's last
non-empty cell, null for an empty cell). Empty rows are not stored in a
workbook and do not appear.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
SHEET_ROWS_SCHEMA = "source string, sheet string, row_no long, cells array<string>"
SHEET_ROWS = pa.schema([("source", pa.string()), ("sheet", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
BATCH_ROWS = 2_000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_PLAIN_ROW = re.compile(r'<row r="(\d+)"[^/>]*(?:/>|>(.*?)</row>)', re.DOTALL)
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="\d+")?(?:/>| t="(inlineStr)"><is><t(?: xml:space="preserve")?>([^<]*)</t></is></c>'
    r'|(?: t="(s|b|n|str|e|d)")?>(?:<f>[^<]*</f>)?<v>([^<]*)</v></c>)')
_OTHER_ENCODING = re.compile(rb"""encoding=["'](?!utf-8["'])""", re.IGNORECASE)
_BOOLEANS = ("FALSE", "TRUE")


@cache
def column_index(letters: str) -> int:
    """Zero-based position of spreadsheet column letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", NS)]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(PKG_REL)}
    out = []
    for s in wb.find("m:sheets", NS).findall("m:sheet", NS):
        target = targets[s.get(REL_NS)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find("m:is", NS)
        return _text(is_) if is_ is not None else None
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def _plain_rows(content: bytes, shared: list[str]) -> list[tuple[int, list]] | None:
    """(row_no, cells) of a sheet in the form in which nearly all writers store rows; None if anything in it differs.

    Searching the text takes a fraction of the time of building a tree with several elements per cell.
    """
    head = content[:max(0, content.find(b"<sheetData"))]
    if f'xmlns="{NS["m"]}"'.encode() not in head or _OTHER_ENCODING.search(head) or b"<!" in content or b"&#" in content:
        return None
    xml = content.decode().replace("\r\n", "\n").replace("\r", "\n")
    found = _PLAIN_ROW.findall(xml)
    if len(found) != xml.count("<row ") + xml.count("<row>"):
        return None
    rows = []
    for number, row in found:
        cells = _PLAIN_CELL.findall(row)
        if len(cells) != row.count("<c"):
            return None
        values = {}
        for letters, inline, text, kind, stored in cells:
            value = text if inline else stored
            if "&" in value:
                value = unescape(value, {"&quot;": '"', "&apos;": "'"})
            if inline or value:
                values[column_index(letters)] = shared[int(value)] if kind == "s" else _BOOLEANS[value == "1"] if kind == "b" else value
        if values:
            rows.append((int(number) - 1, [values.get(i) for i in range(max(values) + 1)]))
    return rows


def read_workbook(name: str, content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """(source, sheet, row_no, cells) for every stored row of the chosen sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for sheet, part in _sheet_parts(z):
            if sheets is not None and sheet not in sheets:
                continue
            xml = z.read(part)
            rows = _plain_rows(xml, shared)
            if rows is not None:
                yield from ((name, sheet, row_no, cells) for row_no, cells in rows)
                continue
            root = ET.fromstring(xml)
            data = root.find("m:sheetData", NS)
            if data is None:
                continue
            for r in data.findall("m:row", NS):
                values: dict[int, str | None] = {}
                for c in r.findall("m:c", NS):
                    m = _CELL_REF.fullmatch(c.get("r", ""))
                    col = column_index(m.group(1)) if m else (max(values) + 1 if values else 0)
                    values[col] = _cell_value(c, shared)
                filled = [k for k, v in values.items() if v is not None]
                if not filled:
                    continue
                cells = [values.get(i) for i in range(max(filled) + 1)]
                yield name, sheet, int(r.get("r")) - 1, cells


def ingest_workbooks(spark: SparkSession, folder: str, sheets: list[str] | None = None,
                     pattern: str = "*.xlsx", source: Column | None = None) -> DataFrame:
    """Every workbook under ``folder`` as one sheet-row table; one sheet list or all sheets.

    ``source`` names a file's source from its ``path``, so that several files can be parts of one; by
    default it is the file name.
    """
    wanted = set(sheets) if sheets else None
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select((F.regexp_extract("path", r"([^/]+)$", 1) if source is None else source).alias("name"), "content")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = read_workbook(name.as_py(), content.as_py(), wanted)
                while some := list(islice(rows, BATCH_ROWS)):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), SHEET_ROWS.types, strict=True)],
                                          schema=SHEET_ROWS)

    return files.mapInArrow(decode, SHEET_ROWS_SCHEMA)


def cells_to_columns(sheet_rows: DataFrame, names: list[str], first_row: int = 1) -> DataFrame:
    """Sheet rows from ``first_row`` on, with cell ``i`` named ``names[i]`` (missing cells null)."""
    return sheet_rows.where(F.col("row_no") >= first_row).select(
        "source", "sheet", (F.col("row_no") - first_row).alias("row_id"),
        *[F.try_element_at("cells", F.lit(i + 1)).alias(n) for i, n in enumerate(names)],
    )
