"""External audit reports: from raw sheet rows to one typed report table.

A report sheet starts with a banner; one row holds the header, later rows hold
data, and the first column is unused. Columns are found by their header text
in each file, since their order varies between files. Each file's header row
is joined to its own data rows, so files are handled in parallel and no file
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report header texts and the names the report table gives them.
REPORT_COLUMNS = {
    "RADICADO": "filing_id",
    "PREFIJO FACTURA": "invoice_prefix",
    "NUMERO FACTURA": "invoice_no",
    "VALOR APROBADO": "approved",
    "VALOR LIQUIDADO": "settled",
}


def batch_date_of(file_name: Column) -> Column:
    """Text between the first ``(`` and the next ``)``, with ``-`` turned into ``/``; null if none."""
    inner = F.regexp_extract(file_name, r"^[^(]*\(([^)]*)\)", 1)
    found = file_name.rlike(r"^[^(]*\([^)]*\)")
    return F.when(found, F.translate(inner, "-", "/"))


def tag_batch_date(df: DataFrame, name_col: str, out: str = "batch_date") -> DataFrame:
    """Adds the batch date found in each row's file name."""
    return df.withColumn(out, batch_date_of(F.col(name_col)))


def promote_header(raw: DataFrame, file_col: str, row_col: str, header_row: int,
                   cell_cols: list[str], wanted: dict[str, str]) -> DataFrame:
    """Data rows of each file with cells named by that file's header row.

    ``wanted`` maps header text to output name; cells whose header is missing
    come out null. Rows above the header are the banner and are dropped.
    """
    cells = F.array(*[F.col(c) for c in cell_cols])
    header = raw.where(F.col(row_col) == header_row).select(
        F.col(file_col).alias("__file"), cells.alias("__header")
    )
    data = raw.where(F.col(row_col) > header_row).join(header, F.col(file_col) == F.col("__file"), "inner")
    out = []
    for text, name in wanted.items():
        pos = F.array_position(F.col("__header"), text)
        out.append(F.when(pos > 0, F.element_at(cells, pos.cast("int"))).alias(name))
    return data.select(F.col(file_col), F.col(row_col), *out)


def load_audit_report(raw: DataFrame) -> DataFrame:
    """One row per data row of every report file, values kept as stored text.

    Columns: report_file, row_no, filing_id, invoice_prefix, invoice_no,
    approved, settled, batch_date.
    """
    report = promote_header(raw, "report_file", "row_no", 4, ["c1", "c2", "c3", "c4", "c5"], REPORT_COLUMNS)
    return tag_batch_date(report, "report_file")
