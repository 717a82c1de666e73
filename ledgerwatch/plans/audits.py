"""The four ledger audits and the rule-suite runner.

An audit evaluates all of its ledger's row checks in one pass (lookups are
joined once, then one projection computes every verdict), adds the findings of
its set-based checks (duplicates, dependencies, reconciliations), logs them
partitioned by run and rule, and runs the ledger's period work: sequence state,
gates and reports. It returns the findings as one long table
``(rule, source, row_id, columns, cells, addresses)``, where ``addresses`` are
the spreadsheet cells (``AI12``) of the blamed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import cell_addresses
from ledgerwatch.operators.engine import failure_counts, run_rules
from ledgerwatch.operators.rules import Rule
from ledgerwatch.plans import jobs
from ledgerwatch.plans.checks import CHECKS
from ledgerwatch.plans.period import JUNE_2025, AuditPeriod
from ledgerwatch.plans.rule_sets import (
    RULE_SETS,
    RuleSet,
    assignment_rules,
    objection_coinsurance_rules,
    objection_date_rules,
    objection_row_rules,
    payment_rules,
)
from ledgerwatch.sources import sinks
from ledgerwatch.sources.findings import replace_findings
from ledgerwatch.sources.tables import Tables

LEDGERS = ("assignments", "payments", "objections", "proposals")
# Assignments and objections come monthly with earlier months' files; their audits read the current extract.
MONTHLY = ("assignments", "objections")
REGISTER = "run_id string, audit string, rule string, rows_checked long, findings long"


def suite(t: Tables, ledger: str, period: AuditPeriod) -> tuple[DataFrame, list[Rule]]:
    """The ledger's rows with every lookup its checks need, and the checks' rules."""
    df = t.ledger(ledger, period.cutoff if ledger in MONTHLY else None)
    rules = []
    for check in CHECKS.values():
        if check.ledger != ledger:
            continue
        df, rule = check.build(t, period, df)
        rules.append(rule)
    for build in RULE_SETS.get(ledger, ()):
        df, more = build(t, period, df)
        rules += more
    return df, rules


def rule_failure_counts(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Failing rows per rule of every ledger's suite, zero counts included."""
    t = Tables(spark, data_dir)
    out = None
    for ledger in LEDGERS:
        df, rules = suite(t, ledger, period)
        counts = failure_counts(df, rules).select(F.lit(ledger).alias("ledger"), "rule", "failures", "rows_checked")
        out = counts if out is None else out.unionByName(counts)
    return out


def _as_findings(df: DataFrame, rule: str, cells: list[str]) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), "source", "row_id",
        F.array(*[F.lit(c) for c in cells]).alias("columns"),
        F.array(*[F.col(c).cast("string") for c in cells]).alias("cells"),
    )


def _log(spark: SparkSession, data_dir: str, ledger: str, findings: DataFrame, rules: list[str],
         period: AuditPeriod, checked: Observation) -> DataFrame:
    """Replaces the run's findings of these rules in the ledger's audit log and returns them as logged.

    The pass that writes the findings also counts them, and each rule is registered with its findings and the rows
    it checked, also when it found nothing.
    """
    found = Observation()
    logged = findings.withColumns({
        "addresses": cell_addresses("columns", jobs.CELL_POSITIONS),
        "run_id": F.lit(period.tag),
    }).observe(found, *[F.count_if(F.col("rule") == r).alias(r) for r in rules])
    out_dir = sinks.run_folder(spark, data_dir)
    result = replace_findings(logged, f"{out_dir}/audit_findings/{ledger}", period.tag, rules).select(*findings.columns, "addresses")
    rows, counts = checked.get["rows_checked"], found.get
    register = spark.createDataFrame([(period.tag, ledger, r, rows, counts[r]) for r in rules], REGISTER).coalesce(1)
    sinks.overwrite_partitions(register, f"{out_dir}/audit_runs", ["run_id", "audit", "rule"])
    return result


def _row_findings(t: Tables, ledger: str, period: AuditPeriod) -> tuple[DataFrame, list[str], Observation]:
    df, rules = suite(t, ledger, period)
    checked = Observation()
    return run_rules(df, rules, checked), [r.name for r in rules], checked


def audit_payments(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Payments audit: row and co-insurance rules, voucher gaps and state, control totals and reports."""
    t = Tables(spark, data_dir)
    findings, names, checked = _row_findings(t, "payments", period)
    jobs.voucher_gap_run(spark, data_dir, period)
    jobs.publish_payment_reports(spark, data_dir)
    out_dir = sinks.run_folder(spark, data_dir)
    sinks.publish_table(jobs.sum_measures(spark, data_dir), f"{out_dir}/reports/payments_measures")
    sinks.publish_table(jobs.check_control_totals(spark, data_dir), f"{out_dir}/reports/payments_control_totals")
    return _log(spark, data_dir, "payments", findings, names, period, checked)


def audit_objections(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Objections audit: row rules with the time bar, voucher gaps and state, the monthly count gate and report."""
    t = Tables(spark, data_dir)
    findings, names, checked = _row_findings(t, "objections", period)
    jobs.objection_voucher_gaps(spark, data_dir, period)
    gate = jobs.objections_count_gate(spark, data_dir, period)
    if gate.where(~F.col("matches")).isEmpty():
        sinks.publish_table(jobs.objections_monthly_count(spark, data_dir, period),
                            f"{sinks.run_folder(spark, data_dir)}/reports/objections_monthly_count")
    return _log(spark, data_dir, "objections", findings, names, period, checked)


def audit_assignments(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Assignments audit: row rules, seven-key and carried-over duplicates, coverage dependency,
    partner-feed and snapshot checks; reports are published only when the closed months agree."""
    t = Tables(spark, data_dir)
    findings, names, checked = _row_findings(t, "assignments", period)
    dup = _as_findings(jobs.multi_key_duplicates(spark, data_dir, period), "duplicate_keys",
                       ["claim_no", "filing_id"])
    carried = _as_findings(jobs.carryover_duplicates(spark, data_dir, period), "carried_over_duplicate",
                           ["claim_no", "filing_id"])
    dep = _as_findings(jobs.check_dependency(spark, data_dir, period).where(F.col("differs")),
                       "coverage_dependency", ["claim_no", "coverage"])
    out_dir = sinks.run_folder(spark, data_dir)
    sinks.publish_table(jobs.missing_from_ledger(spark, data_dir, period),
                        f"{out_dir}/reconcile/{period.tag}/partner_claims_missing")
    sinks.publish_table(jobs.snapshot_diff(spark, data_dir, period),
                        f"{out_dir}/reconcile/{period.tag}/snapshot_diff")
    jobs.month_end_gate(spark, data_dir, period)
    extra = ["duplicate_keys", "carried_over_duplicate", "coverage_dependency"]
    return _log(spark, data_dir, "assignments", findings.unionByName(dup).unionByName(carried).unionByName(dep),
                names + extra, period, checked)


def audit_proposals(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Proposal batch audit: reconciliation with the audit report, amount mismatches, ids repeated
    in the batch or in history, id and amount formats, and the proposal row rules."""
    t = Tables(spark, data_dir)
    findings, names, checked = _row_findings(t, "proposals", period)
    recon = jobs.reconcile_proposals(spark, data_dir)
    counts = jobs.occurrence_count(spark, data_dir)
    hist = jobs.count_in_history(spark, data_dir, period)
    ex = t.exemptions

    def exempt(rule: str, key: str, df: DataFrame) -> DataFrame:
        keys = ex.where(F.col("rule") == rule).select(F.trim("key_1").alias("__k")).distinct()
        return df.join(keys, F.trim(F.col(key)) == F.col("__k"), "left_anti")

    rows = t.ledger("proposals").where(F.col("filing_id").isNotNull()).withColumn(
        "key", F.concat(F.col("filing_id"), F.lit(" "), F.col("amount")))
    mismatch = exempt("amounts", "filing_id", recon.where(~F.col("amount_ok")).join(
        rows.select("source", "row_id", "key"), ["source", "row_id"]))
    # Both repeat rules read the per-row counts; they are written once and read back.
    repeated = sinks.publish_table(
        counts.join(hist, ["source", "row_id", "filing_id"]).join(
            rows.select("source", "row_id", "key", "amount"), ["source", "row_id"]),
        f"{sinks.run_folder(spark, data_dir)}/work/{period.tag}/proposal_repeats")
    rep_id = exempt("repeated_id", "filing_id", repeated.where(
        (F.col("id_count") > 1) | (F.coalesce(F.col("id_history"), F.lit(0)) > 0)))
    rep_key = exempt("repeated_key", "key", repeated.where(
        (F.col("key_count") > 1) | (F.coalesce(F.col("key_history"), F.lit(0)) > 0)))
    id_fmt = exempt("id_format", "key", rows.where(~F.coalesce(F.col("filing_id").rlike(r"^[0-9]+\z"), F.lit(False))))
    amount_fmt = exempt("amount_format", "amount", rows.where(
        ~F.coalesce(F.translate("amount", ",.", "").rlike(r"^[0-9]+\z"), F.lit(False))))
    extra = [
        _as_findings(mismatch.dropDuplicates(["source", "row_id"]), "amount_mismatch", ["filing_id", "amount"]),
        _as_findings(rep_id, "repeated_id", ["filing_id"]),
        _as_findings(rep_key, "repeated_key", ["filing_id", "amount"]),
        _as_findings(id_fmt, "id_format", ["filing_id"]),
        _as_findings(amount_fmt, "amount_format", ["amount"]),
    ]
    jobs.append_history(spark, data_dir, period)
    all_findings = findings
    for e in extra:
        all_findings = all_findings.unionByName(e)
    return _log(spark, data_dir, "proposals", all_findings,
                names + ["amount_mismatch", "repeated_id", "repeated_key", "id_format", "amount_format"], period, checked)


def _run_rule_set(spark: SparkSession, data_dir: str, ledger: str, build: RuleSet, period: AuditPeriod) -> DataFrame:
    t = Tables(spark, data_dir)
    df, rules = build(t, period, t.ledger(ledger, period.cutoff if ledger in MONTHLY else None))
    checked = Observation()
    return _log(spark, data_dir, ledger, run_rules(df, rules, checked), [r.name for r in rules], period, checked).select(
        "source", "row_id", "rule")


def payments_row_audit(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Payment rows that break any rule of the payments ledger; logged by rule."""
    return _run_rule_set(spark, data_dir, "payments", payment_rules, period)


def objections_row_audit(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Objection rows that break an identity, bank, list or expiry rule; logged by rule."""
    return _run_rule_set(spark, data_dir, "objections", objection_row_rules, period)


def objections_date_audit(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Objection rows whose dates are unreadable, out of order or late; logged by rule."""
    return _run_rule_set(spark, data_dir, "objections", objection_date_rules, period)


def objections_coinsurance_audit(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Objection rows whose split between lead insurer and co-insurers does not add up; logged by rule."""
    return _run_rule_set(spark, data_dir, "objections", objection_coinsurance_rules, period)


def assignments_row_audit(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Assignment rows that break a number, date, code, concept or holder name rule; logged by rule."""
    return _run_rule_set(spark, data_dir, "assignments", assignment_rules, period)
