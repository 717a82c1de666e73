"""Parsers and text helpers on hand-made cells, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    cell_address, collapse_spaces, column_letters, digits_only, month_label, parse_amount,
    parse_date, parse_long, parse_partner_share, parse_share, strip_tabs,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_date(spark):
    values = ["2024-03-05 00:00:00", "2024-03-05", "05/03/2024", "5/3/2024", "1/10/2023", "2024-02-30",
              "31/02/2024", "15-06-2024", "45123", "SIN FECHA", None, "2024-03-05\n", " 2024-03-05", "2024-13-01"]
    got = one_column(spark, values, parse_date)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, dt.date(2023, 10, 1), None, None, None, None, None, None, None, None, None]


def test_parse_amount(spark):
    values = ["1234567", "1234567.89", "1.234.567,89", "-5", "-5.5", " 12 ", "$ 100", "N/A", "#REF!", "0-0",
              "0,00", "1.5.6", None, "12.345"]
    got = one_column(spark, values, parse_amount)
    assert got == [Decimal("1234567.00"), Decimal("1234567.89"), Decimal("1234567.89"), Decimal("-5.00"),
                   Decimal("-5.50"), Decimal("12.00"), None, None, None, None, Decimal("0.00"), None, None, None]


def test_parse_share_and_partner_share(spark):
    assert one_column(spark, ["1", "0.6", " 0.5 ", "0,6", "60%", None], parse_share) == [
        Decimal("1"), Decimal("0.6"), Decimal("0.5"), None, None, None]
    got = one_column(spark, ["30%;20%", "0.4", "30%", "abc", None, "40 %;10%", " 0.4 "], parse_partner_share)
    assert got == [Decimal("0.5"), Decimal("0.4"), Decimal("30"), Decimal("0"), None, Decimal("0.5"), Decimal("0.4")]


def test_parse_long(spark):
    assert one_column(spark, ["10000036", "12a", "", None, "99999999999999999999"], parse_long) == [
        10000036, None, None, None, None]


@pytest.mark.parametrize("position,letters", [(0, "A"), (25, "Z"), (26, "AA"), (34, "AI"), (110, "DG"), (701, "ZZ"),
                                              (702, "AAA")])
def test_column_letters(position, letters):
    assert column_letters(position) == letters


def test_cell_address(spark):
    df = spark.createDataFrame([(0,), (7,)], "row_id long")
    assert [r[0] for r in df.select(cell_address(34)).collect()] == ["AI2", "AI9"]
    first = df.where("row_id = 0").select(cell_address(0), cell_address(26), cell_address(110)).collect()[0]
    assert list(first) == ["A2", "AA2", "DG2"]


def test_text_helpers(spark):
    assert one_column(spark, ["  A \t B  ", "A  B", "x", None], collapse_spaces) == ["A B", "A B", "x", None]
    assert one_column(spark, ["CC 12.345-6", "abc", None], digits_only) == ["123456", "", None]
    assert one_column(spark, ["\t123 ", " 45 ", None], strip_tabs) == ["123", "45", None]


def test_month_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2024, 9, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(month_label("d")).collect()] == ["ENERO", "SEPTIEMBRE", None]


def test_cell_addresses(spark):
    from ledgerwatch.functions import cell_addresses

    df = spark.createDataFrame([(0, ["reserve", "claim_no", "nope"])], "row_id long, columns array<string>")
    got = df.select(cell_addresses("columns", {"claim_no": 0, "reserve": 34})).first()[0]
    assert got == ["AI2", "A2", None]
