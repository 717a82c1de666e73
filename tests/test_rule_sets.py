"""The payments, objections and assignments rule sets on rows made up for the tests: one sound row, and one fault in each other row."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import audits
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import LEDGER_SCHEMA

JUNE = dt.date(2025, 6, 30)
SOUND = {
    "sheet": "s", "source": "f", "extract_date": JUNE, "filing_id": "2025 06 001 000001", "claim_no": "34001", "policy_no": "34900",
    "line_code": "334", "line": "DESEMPLEO", "holder": "ANA", "payment_ref": "R 1", "bank_key": "k", "bank_value": "v", "erp_no": "-12",
    "other_docs": "NA", "concept": "HURTO", "expiry": "01/02/2025;12", "notice_date": "2025-06-02 00:00:00", "assigned_date": "3/6/2025",
    "loss_date": "2025-06-01", "movement_date": "2025-06-05", "sent_date": "2025-06-06", "assigned_month": "JUNIO", "reserve": "1.000,50",
    "amount": "1000", "issuance_type": "COASEGURO CEDIDO", "coinsurer": "OTRA SA", "lead_share": "0.6", "lead_amount": "600",
    "partner_share": "0.4", "partner_amount": "400"}

CASES = {
    audits.payments_row_audit: ("payments", [
        ({}, set()), ({"reactivated": "x"}, {"check_empty"}), ({"erp_no": "1.0"}, {"check_integer"}),
        ({"filing_id": "2025 06 001 00001"}, {"check_length", "check_pattern"}), ({"filing_id": "2025-06 001 000001"}, {"check_pattern"}),
        ({"holder": "SIN  NOMBRE"}, {"check_whitespace"}), ({"payment_ref": None}, {"check_trimmed_id"}),
        ({"event_flag": "si"}, {"check_options"}), ({"partner_share": "0.400"}, {"check_share_format"}),
        ({"line": "OTROS GASTOS", "expiry": None, "concept": "x"}, {"check_concept_required"}),
        ({"other_docs": None}, {"check_other_docs_required"}), ({"aml_done": "X"}, {"check_compliance_flags"}),
        ({"coinsurer": "NADIE"}, {"check_in_list", "check_counterparty"}), ({"coinsurer": None}, {"check_counterparty"}),
        ({"policy_no": "1"}, {"check_lead_share_master"}), ({"lead_amount": "601"}, {"check_lead_amount"}),
        ({"partner_amount": "401"}, {"check_partner_amount"}),
        ({"partner_share": "0.5", "partner_amount": "500"}, {"check_allocation"}),
        ({"loss_date": "2025-06-03"}, {"check_date_order"}), ({"sent_date": "2027-06-03"}, {"check_max_elapsed"}),
        ({"bank_value": "w"}, {"bank"}), ({"movement_date": "2025-02-30"}, {"movement_date"}),
        ({"notice_date": None}, {"notice_date", "check_date_order"}), ({"assigned_date": "x"}, {"assigned_date", "month_label"}),
        ({"loss_date": "x"}, {"loss_date", "check_date_order"}), ({"sent_date": None}, {"sent_date"}),
        ({"assigned_month": "Junio"}, {"month_label"}), ({"row_id": 101}, {"agreement"}), ({"row_id": 102}, {"agreement"}),
        ({"row_id": 103}, {"check_holder_flag"}), ({"row_id": 999}, {"agreement"}), ({"holder": "LIZ"}, {"holder", "check_holder_flag"}),
        ({"holder": "LIZ", "row_id": 104}, {"holder"}), ({"expiry": "junk"}, {"expiry"}), ({"line": "VIDA"}, {"expiry"}),
        ({"line": "EXENTA "}, set())]),
    audits.objections_row_audit: ("objections", [
        ({"filing_id": "2025  06 001 000001"}, {"filing_id"}), ({"filing_id": None}, {"filing_id"}),
        ({"filing_id": "2025 06\t001 000001"}, set()),
        ({"coinsurer": "OTRA SA "}, {"coinsurer"}), ({"coinsurer": None}, set()),
        ({"payment_ref": None}, {"payment_ref"}), ({"payment_ref": "R  1"}, {"payment_ref"}),
        ({"filing_id": " excused", "payment_ref": None, "bank_key": None, "expiry": "junk"}, {"filing_id"}),
        ({"bank_key": None}, {"bank"}), ({"bank_value": "w"}, {"bank"}), ({"erp_no": "listed"}, set()), ({"erp_no": "1.0"}, {"erp_no"}),
        ({"event_flag": "si"}, {"event_flag"}), ({"line_code": "335"}, {"other_docs"}), ({"other_docs": None}, {"other_docs"}),
        ({"concept": None}, {"concept"}), ({"holder": "EVA"}, {"holder"}), ({"holder": "SIN NOMBRE"}, set()), ({"holder": None}, {"holder"}),
        ({"expiry": "01/02/2025;"}, {"expiry"}), ({"expiry": "later"}, set()), ({"line": "VIDA"}, {"expiry"}),
        ({"line": None, "expiry": None}, set())]),
    audits.objections_date_audit: ("objections", [
        ({"sent_date": None}, {"sent_date"}), ({"movement_date": "2025-02-30"}, {"movement_date"}),
        ({"loss_date": "45000"}, {"loss_date", "date_order"}), ({"loss_date": "03/06/2025"}, {"date_order"}),
        ({"assigned_month": "Junio"}, {"month_label"}), ({"assigned_date": None}, {"assigned_date", "month_label"}),
        ({"sent_date": "2027-06-02"}, set()), ({"sent_date": "2027-06-03"}, {"late_sent"}),
        ({"filing_id": "excused", "assigned_month": None, "loss_date": "x", "sent_date": "2029-01-01"}, {"loss_date"})]),
    audits.objections_coinsurance_audit: ("objections", [
        ({"lead_share": "0.7"}, {"lead_amount", "allocation", "master_share"}), ({"lead_share": "0.60"}, set()),
        ({"lead_share": "60%"}, {"share_format", "lead_amount", "allocation", "master_share"}),
        ({"coinsurer": None}, {"counterparty"}), ({"partner_share": "60%;-20%"}, {"allocation", "partner_amount"}),
        ({"partner_share": "20%;20%"}, set()), ({"partner_amount": None}, {"partner_amount"}),
        ({"issuance_type": None, "policy_no": "none", "partner_amount": "1"}, set()),
        ({"issuance_type": "DIRECTO", "coinsurer": None, "lead_share": "1", "lead_amount": "1000", "partner_share": None,
          "partner_amount": None}, set())]),
    audits.assignments_row_audit: ("assignments", [
        ({"line": "OTROS GASTOS "}, set()), ({"line": "OTROS GASTOS", "concept": "x"}, {"concept"}), ({}, {"concept"}),
        ({"concept": None, "reserve": "-5"}, {"reserve"}), ({"concept": None, "reserve": ","}, {"reserve"}),
        ({"concept": None, "notice_date": "2025-06-04"}, {"date_order"}),
        ({"concept": None, "assigned_date": None}, {"assigned_date", "date_order"}),
        ({"concept": None, "claim_no": "35001"}, {"codes"}), ({"concept": None, "claim_no": "9", "insured_doc": "9"}, set()),
        ({"concept": None, "holder": " ANA"}, set()), ({"concept": None, "holder": "LUZ"}, {"holder"}),
        ({"concept": None, "holder": None, "policy_no": " 34777"}, {"codes"})]),
}


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    write("reference_lists", [("coinsurers", "OTRA SA"), ("erp_allowed", "listed"), ("concepts", "HURTO"), ("concepts", "HURTO"),
                              ("concepts", None), ("name_exempt_values", "SIN NOMBRE"), ("expiry_allowed", "later"),
                              ("exempt_policies", "34777"), ("mandatory_holders", "LIZ"), ("name_exempt_values", "SIN  NOMBRE"),
                              ("aml_exempt_lines", "EXENTA")], "list_name string, value string")
    write("exemptions", [(r, "excused ") for r in ("payment_ref", "banks", "dates", "month_label") * 2], "rule string, key_1 string")
    write("bank_master", [("k", "v")], "bank_key string, bank_value string")
    further = [("f", i, " 30 ", None) for i in range(60)] + [("f", 101, "30.5", None), ("f", 102, "1e1", None), ("f", 103, "1", "SI"), ("f", 104, "1.0", "NO")]
    write("ledger_cells", further * 2, "source string, row_id long, agreement_no string, holder_flag string")
    write("policy_master", [("34900 ", "ANA", "0.600"), ("34900", "ANA", None), ("1", "LUZ", "0.7")],
          "policy_no string, holder string, lead_share string")

    def write_ledger(rows):
        write("ledger_rows", [tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows], LEDGER_SCHEMA)
        return str(tmp_path)
    return write_ledger


@pytest.mark.parametrize("audit", CASES, ids=lambda a: a.__name__)
def test_each_rule(spark, tables, audit):
    ledger, cases = CASES[audit]
    sound = SOUND | {"ledger": ledger, "row_id": 0} | ({"concept": None} if ledger == "payments" else {})
    folder = tables([sound | {"row_id": i} | change for i, (change, _) in enumerate(cases)])
    found = [(r.row_id, r.rule) for r in audit(spark, folder).collect()]
    assert sorted(found) == sorted((change.get("row_id", i), rule) for i, (change, broken) in enumerate(cases) for rule in broken)
    # every rule is registered with the rows it checked and what it found
    register = spark.read.parquet(f"{sinks.run_folder(spark, folder)}/audit_runs").where(F.col("audit") == ledger).collect()
    assert {r.rows_checked for r in register if r.rule in dict(map(reversed, found))} == {len(cases)}
    assert {r.rule: r.findings for r in register if r.findings} == Counter(rule for _, rule in found)
    # once the rows are corrected, a rerun leaves no earlier finding
    sound["concept"] = sound["concept"] if ledger == "objections" else None
    assert audit(spark, tables([sound])).collect() == []
