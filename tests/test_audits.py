"""Audits against their parts and against brute-force pandas versions on small tables."""

import re

from ledgerwatch.plans import audits, checks, jobs
from ledgerwatch.plans.checks import CHECKS
from ledgerwatch.plans.period import JUNE_2025
from ledgerwatch.sources.tables import Tables


def keys_of(df):
    return sorted((r.source, r.row_id) for r in df.select("source", "row_id").collect())


def by_rule(df):
    out = {}
    for r in df.select("rule", "source", "row_id").collect():
        out.setdefault(r.rule, []).append((r.source, r.row_id))
    return {k: sorted(v) for k, v in out.items()}


def test_assignments_audit_is_its_parts(spark, data_root):
    folder = f"{data_root}/odd"
    got = by_rule(audits.audit_assignments(spark, folder))
    assert got.get("duplicate_keys", []) == keys_of(jobs.multi_key_duplicates(spark, folder))
    assert got.get("carried_over_duplicate", []) == keys_of(jobs.carryover_duplicates(spark, folder))
    assert got.get("coverage_dependency", []) == keys_of(jobs.check_dependency(spark, folder).where("differs"))
    assert got.get("month_label", []) == keys_of(checks.check_month_label(spark, folder))


def test_proposal_repeats_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = by_rule(audits.audit_proposals(spark, folder))
    rows = spark.read.parquet(f"{folder}/ledger_rows.parquet").where(
        "ledger = 'proposals' AND filing_id IS NOT NULL").select("source", "row_id", "filing_id", "amount").toPandas()
    hist = spark.read.parquet(f"{folder}/filing_history.parquet").select("year", "filing_id").toPandas()
    ex = spark.read.parquet(f"{folder}/exemptions.parquet").toPandas()
    exempt = {str(k).strip() for k in ex.loc[(ex["rule"] == "repeated_id") & ex["key_1"].notna(), "key_1"]}
    hist["fid"] = hist["filing_id"].str.replace(" -", "", regex=False)
    in_batch = rows["filing_id"].value_counts()
    expected = []
    for rec in rows.itertuples():
        head = rec.filing_id[:4]
        year = int(head) if re.fullmatch(r"[0-9]{4}", head) else None
        past = 0
        if year is not None and year < 2025:
            past = int(((hist["fid"] == rec.filing_id) & (hist["year"] >= year) & (hist["year"] <= 2025)).sum())
        if (in_batch[rec.filing_id] > 1 or past > 0) and rec.filing_id.strip() not in exempt:
            expected.append((rec.source, rec.row_id))
    assert got.get("repeated_id", []) == sorted(expected)
    key_exempt = {str(k).strip() for k in ex.loc[(ex["rule"] == "id_format") & ex["key_1"].notna(), "key_1"]}
    id_format = sorted(
        (r.source, r.row_id) for r in rows.itertuples()
        if not re.fullmatch(r"[0-9]+", r.filing_id)
        and not (isinstance(r.amount, str) and f"{r.filing_id} {r.amount}".strip() in key_exempt))
    assert got.get("id_format", []) == id_format


def test_payments_audit_rules_match_checks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = by_rule(audits.audit_payments(spark, folder))
    t = Tables(spark, folder)
    for check in CHECKS.values():
        if check.ledger != "payments":
            continue
        _, rule = check.build(t, JUNE_2025, check.rows(t, JUNE_2025))
        assert got.get(rule.name, []) == keys_of(check.run(spark, folder)), check.name
