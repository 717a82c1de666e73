"""Typed values from sheet cells stored as text.

Every parser here is a plain Spark ``Column`` expression: it runs inside
whole-stage code generation, never throws on dirty input (ANSI mode is on, so
only ``try_*`` functions and regex guards are used) and returns null where the
text is not a value of the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
SHARE = DecimalType(19, 12)  # times MONEY this still fits a decimal without rounding

# An ISO date, optionally followed by a time of day.
ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\z"
# A day-first date with one- or two-digit day and month.
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# Plain amount: optional minus, digits, optional one or two decimals.
PLAIN_AMOUNT = r"^-?\d+(\.\d{1,2})?\z"
# Grouped amount as typed in local sheets: 1.234.567,89
GROUPED_AMOUNT = r"^\d{1,3}(\.\d{3})*,\d{2}\z"

# Plain decimal number, used for shares such as 1 or 0.6.
PLAIN_NUMBER = r"^-?\d+(\.\d+)?\z"
# Two co-insurer percentages typed as a;b after removing % and spaces.
PAIRED_PERCENT = r"^(\d+);(\d+)\z"

DIGITS = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, to) -> Column:
    """Cast that gives null instead of failing on values of the wrong shape."""
    return _col(c).try_cast(to)


def parse_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` (a time may follow), ``dd/MM/yyyy`` or ``d/M/yyyy``.

    Dates that do not exist (``2024-02-30``), Excel serial numbers, dashes in
    day-first dates and any other text give null.
    """
    s = _col(c)
    iso = F.regexp_extract(s, ISO_DATE, 1)
    return (
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(s.rlike(DAY_FIRST_DATE), F.try_to_date(s, "d/M/yyyy"))
    )


def parse_amount(c: str | Column) -> Column:
    """Money as ``decimal(18,2)``; null stays null, unparsable text gives null.

    Accepted after trimming: ``-1234``, ``1234.5``, ``1234.56`` and the grouped
    form ``1.234.567,89``. Use :func:`amount_or_zero` where bad text counts 0.
    """
    s = F.trim(_col(c))
    grouped = F.translate(F.translate(s, ".", ""), ",", ".")
    return (
        F.when(s.rlike(PLAIN_AMOUNT), try_cast(s, MONEY))
        .when(s.rlike(GROUPED_AMOUNT), try_cast(grouped, MONEY))
    )


def amount_or_zero(c: str | Column) -> Column:
    """:func:`parse_amount`, with null and unparsable text counted as 0."""
    return F.coalesce(parse_amount(c), F.lit(0).cast(MONEY))


def amount_keep_null(c: str | Column) -> Column:
    """:func:`parse_amount`; unparsable text gives 0 but null stays null."""
    s = _col(c)
    return F.when(s.isNotNull(), amount_or_zero(s))


def parse_share(c: str | Column) -> Column:
    """A share typed as a plain decimal number (``1``, ``0.6``); other text gives null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(PLAIN_NUMBER), try_cast(s, SHARE))


def parse_partner_share(c: str | Column) -> Column:
    """Partner share value of a co-insured row.

    ``%`` and spaces are removed. ``a;b`` gives ``(a + b) / 100`` from the two
    integers; a plain number is taken as written, so ``30%`` gives 30; any
    other text gives 0 and null stays null.
    """
    s = F.translate(_col(c), "% ", "")
    a = try_cast(F.regexp_extract(s, PAIRED_PERCENT, 1), "decimal(20,0)")
    b = try_cast(F.regexp_extract(s, PAIRED_PERCENT, 2), "decimal(20,0)")
    paired = try_cast((a + b) / F.lit(100), SHARE)
    plain = try_cast(s, SHARE)
    return (
        F.when(s.isNull(), F.lit(None).cast(SHARE))
        .when(s.rlike(PAIRED_PERCENT), F.coalesce(paired, F.lit(0).cast(SHARE)))
        .when(s.rlike(PLAIN_NUMBER), F.coalesce(plain, F.lit(0).cast(SHARE)))
        .otherwise(F.lit(0).cast(SHARE))
    )


def parse_long(c: str | Column) -> Column:
    """A whole number typed with digits only, as ``long``; other text gives null."""
    s = _col(c)
    return F.when(s.rlike(DIGITS), try_cast(s, "long"))


def round_cents(c: Column) -> Column:
    """Round to cents, half to even, keeping a money type."""
    return F.bround(c, 2).cast(MONEY)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (dates at midnight)."""
    return F.date_diff(end, start)
