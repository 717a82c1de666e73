"""Text helpers shared by rules, reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the ledgers mean it: space, tab, line breaks, vertical tab,
# form feed and the no-break space. Real characters, so the class reads the
# same in Java and RE2 regular expressions.
WHITESPACE = "[ \t\n\r\x0b\x0c\u00a0]"

# Upper-case Spanish month names, January first; reports and month labels use them.
SPANISH_MONTHS = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: str | Column) -> Column:
    """Runs of whitespace become one space, then leading and trailing ones go."""
    squeezed = F.regexp_replace(_col(c), WHITESPACE + "+", " ")
    return F.regexp_replace(squeezed, "^ | $", "")


def remove_whitespace(c: str | Column) -> Column:
    """Removes every whitespace character."""
    return F.regexp_replace(_col(c), WHITESPACE, "")


def strip_tabs(c: str | Column) -> Column:
    """Removes tabs and no-break spaces, then trims spaces at both ends."""
    return F.trim(F.regexp_replace(_col(c), "[\t\u00a0]", ""))


def digits_only(c: str | Column) -> Column:
    """Keeps ASCII digits only; null stays null, text without digits gives ''."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def month_label(d: str | Column) -> Column:
    """Upper-case Spanish name of a date's month; null for a null date."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.try_element_at(names, F.month(_col(d)))


def column_letters(position: int) -> str:
    """Spreadsheet column letters of a zero-based position (bijective base 26)."""
    if position < 0:
        raise ValueError("column position must be zero or more")
    letters = ""
    n = position + 1
    while n:
        n, rem = divmod(n - 1, 26)
        letters = chr(ord("A") + rem) + letters
    return letters


def cell_address(position: int, row_id: str | Column = "row_id") -> Column:
    """A1-style address of a data cell: header on sheet row 1, row_id 0 on row 2."""
    return F.concat(F.lit(column_letters(position)), (_col(row_id) + 2).cast("string"))


def cell_addresses(columns: str | Column, positions: dict[str, int], row_id: str | Column = "row_id") -> Column:
    """A1-style addresses of the named cells of a row, in the order of ``columns`` (an array of names).

    ``positions`` maps a column name to its zero-based sheet position; names
    without a position give null.
    """
    letters = F.create_map(*[x for name, pos in positions.items() for x in (F.lit(name), F.lit(column_letters(pos)))])
    row_no = (_col(row_id) + 2).cast("string")
    return F.transform(_col(columns), lambda c: F.concat(F.try_element_at(letters, c), row_no))


def composite_key(cols: list[str | Column], sep: str = "-", fill: dict | None = None) -> Column:
    """Joins cells with ``sep``; nulls become ``fill[name]`` or the empty text."""
    fill = fill or {}
    parts = []
    for c in cols:
        name = c if isinstance(c, str) else None
        parts.append(F.coalesce(_col(c), F.lit(fill.get(name, ""))))
    return F.concat_ws(sep, *parts)
