"""Jobs over registers, and reruns, on small tables that the tests write; all values are made up."""

import datetime as dt
import glob
from decimal import Decimal

import pytest

from ledgerwatch.functions.parsing import parse_partner_share, parse_share
from ledgerwatch.operators import rules as R
from ledgerwatch.operators.engine import run_rules
from ledgerwatch.plans import jobs, registers
from ledgerwatch.sources.export import write_delimited
from ledgerwatch.sources.tables import LEDGER_SCHEMA

JUNE, DECEMBER = dt.date(2025, 6, 30), dt.date(2024, 12, 31)


def write_rows(spark, folder, rows):
    full = [tuple(r.get(f.name, "s" if f.name == "sheet" else None) for f in LEDGER_SCHEMA) for r in rows]
    spark.createDataFrame(full, LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/ledger_rows.parquet")


def test_findings_summary(spark, tmp_path):
    spark.createDataFrame([("r1", "payments", "a", 10), ("r1", "payments", "b", 4), ("r1", "payments", "z", 0)],
                          "run_id string, audit string, rule string, rows_checked long").write.parquet(f"{tmp_path}/audit_runs.parquet")
    log = [("r1", "payments", "a", "f", 1, "A1"), ("r1", "payments", "a", "f", 1, "B1"), ("r1", "payments", "a", "f", 2, "A2"),
           ("r1", "payments", "z", "f", 1, "A1"), ("r1", "payments", "c", "f", 1, None)]
    spark.createDataFrame(log, "run_id string, audit string, rule string, source string, row_id long, cell string").write.parquet(
        f"{tmp_path}/findings_log.parquet")
    got = {r.rule: (r.findings, r.rows_checked, r.failed_share) for r in registers.audit_findings_summary(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, 10, 0.2), "b": (0, 4, 0.0), "z": (1, 0, None), "c": (1, None, None)}


def test_holder_flag(spark, tmp_path):
    cells = [("ANA", "SI"), ("ANA", "si"), ("ANA", None), ("ana", None), ("ana", "NO"), (None, None), (None, "SI"), ("ANA", "NO")]
    write_rows(spark, tmp_path, [{"source": "f", "row_id": i, "ledger": "payments", "extract_date": JUNE, "holder": h}
                                 for i, (h, _) in enumerate(cells)])
    spark.createDataFrame([("f", i, f) for i, (_, f) in enumerate(cells) if i != 2],
                          "source string, row_id long, holder_flag string").write.parquet(f"{tmp_path}/ledger_cells.parquet")
    spark.createDataFrame([("mandatory_holders", "ANA"), ("mandatory_holders", "ANA"), ("mandatory_holders", None)],
                          "list_name string, value string").write.parquet(f"{tmp_path}/reference_lists.parquet")
    assert {r.row_id for r in registers.check_holder_flag(spark, str(tmp_path)).collect()} == {1, 2, 4, 6}


def test_agreement_range(spark, tmp_path):
    numbers = ["1", "30", "0", "31", None, "x"]
    write_rows(spark, tmp_path, [{"source": "f", "row_id": i, "ledger": "objections", "extract_date": JUNE} for i in range(7)])
    spark.createDataFrame([("f", i, n) for i, n in enumerate(numbers)], "source string, row_id long, agreement_no string").write.parquet(
        f"{tmp_path}/ledger_cells.parquet")
    assert {r.row_id for r in registers.check_agreement_range(spark, str(tmp_path)).collect()} == {2, 3, 4, 5, 6}


def test_claim_balance(spark, tmp_path):
    a, p = {"ledger": "assignments"}, {"ledger": "payments", "extract_date": JUNE}
    write_rows(spark, tmp_path, [
        a | {"source": "old", "row_id": 1, "extract_date": DECEMBER, "claim_no": "1", "filing_id": "x", "reserve": "900"},
        a | {"source": "new", "row_id": 1, "extract_date": JUNE, "claim_no": " 1", "filing_id": "x", "reserve": "1.000,50"},
        a | {"source": "new", "row_id": 2, "extract_date": JUNE, "claim_no": "1", "filing_id": "y", "reserve": "junk"},
        a | {"source": "may", "row_id": 2, "extract_date": dt.date(2025, 5, 31), "claim_no": "1", "filing_id": "z", "reserve": "7"},
        p | {"source": "p1", "row_id": 1, "claim_no": "1 ", "amount": "400.25"},
        p | {"source": "p2", "row_id": 9, "claim_no": "1 ", "amount": "400.25"},
        p | {"source": "p1", "row_id": 2, "claim_no": "2", "amount": "5"}, p | {"source": "p1", "row_id": 3, "amount": "5"}])
    got = {r.claim_no: (r.reserved, r.paid, r.balance) for r in registers.claim_balance(spark, str(tmp_path)).collect()}
    assert got == {"1": (Decimal("1000.50"), Decimal("400.25"), Decimal("600.25")), "2": (None, Decimal("5.00"), Decimal("-5.00"))}


@pytest.mark.parametrize("share, amount, valid", [("0.33333333", "333333.33", True), ("0.333333", "333333.33", False), ("1000", "1", False)])
def test_long_shares_keep_their_decimals(spark, share, amount, valid):
    df = spark.createDataFrame([("f", 1, "1000000", share, amount)], "source string, row_id long, amount string, lead_share string, lead_amount string")
    assert run_rules(df, [R.check_lead_amount("amount", "lead_share", "lead_amount")]).isEmpty() == valid


def test_share_values(spark):
    df = spark.createDataFrame([("0.33333333", "0.66666666"), ("1000", "1000")], "a string, b string")
    assert df.select(parse_share("a"), parse_partner_share("b")).collect() == [
        (Decimal("0.33333333"), Decimal("0.66666666")), (Decimal(1000), Decimal(1000))]
    assert run_rules(df.selectExpr("'f' source", "1L row_id", "a", "b"), [R.check_shares_sum("a", "b")]).count() == 2


def test_corrected_reserves_leave_the_log(spark, tmp_path):
    row = {"source": "f", "row_id": 0, "ledger": "assignments", "extract_date": JUNE}
    write_rows(spark, tmp_path, [row | {"reserve": "junk"}])
    assert [r.cell for r in jobs.record_findings(spark, str(tmp_path)).collect()] == ["AI2"]
    write_rows(spark, tmp_path, [row | {"reserve": "12"}])
    assert jobs.record_findings(spark, str(tmp_path)).collect() == []


def test_export_writes_fields_as_stored(spark, tmp_path):
    df = spark.createDataFrame([(" 12 ", "a|b", None), ('"q"', "", "x")], "a string, b string, c string").coalesce(1)
    write_delimited(df, f"{tmp_path}/out", "|")
    text = "".join(open(f).read() for f in glob.glob(f"{tmp_path}/out/part-*"))
    assert text == 'a|b|c\n 12 |a|b|\n"q"||x\n'
