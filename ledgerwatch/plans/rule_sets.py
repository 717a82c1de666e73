"""Rules that the payments, objections and assignments ledgers must keep, besides the single checks.

A rule set takes the tables, the period and the ledger's rows; it returns the rows with the lookups that its rules
need, and the rules. A null cell breaks a rule unless the rule's comment allows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import lookups as L
from ledgerwatch.operators import rules as R
from ledgerwatch.plans.checks import CHECKS, co_insured, concept_rule, counterparty_rule, lead_share_master_rule, with_exemption
from ledgerwatch.plans.period import AuditPeriod
from ledgerwatch.sources.tables import Tables

RuleSet = Callable[[Tables, AuditPeriod, DataFrame], tuple[DataFrame, list[R.Rule]]]
ROW = ["source", "row_id"]


def valid_or_listed(t: Tables, name: str, key: Column, list_name: str, valid: Column, cells: tuple[str, ...]) -> R.Rule:
    """Valid as stated, or when the key is exactly a value of a reference list."""
    lookup = R.Lookup(f"_{name}_listed", key, t.reference_list(list_name))
    return R.Rule(name, F.coalesce(valid, F.lit(False)) | F.col(lookup.flag), cells, lookups=(lookup,))


def objection_row_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """Identity, bank, list and expiry rules of objections."""
    for rule in ("payment_ref", "banks", "dates"):
        df = with_exemption(t, df, rule, "filing_id", f"_{rule}_exempt")
    df = L.flag_matches(df, t.bank_master, [(F.col("bank_key"), "bank_key"), (F.col("bank_value"), "bank_value")], "_bank_known")
    df = L.flag_matches(df, t.policy_master, [(F.col("holder"), "holder")], "_holder_known", identity=ROW,
                        hot=t.hot_ledger_keys(F.col("holder")), size_bound=t.row_count("policy_master"))
    unemployment = F.coalesce(F.trim("line") == "DESEMPLEO", F.lit(False))
    allowed_expiry = R.Lookup("_expiry_listed", F.col("expiry"), t.reference_list("expiry_allowed"))
    expiry = F.when(unemployment, F.col("expiry").rlike(R.EXPIRY) | F.col(allowed_expiry.flag)).otherwise(F.col("expiry").isNull())
    return df, [
        R.check_pattern("filing_id", R.FILING_ID, "filing_id"),
        valid_or_listed(t, "coinsurer", F.col("coinsurer"), "coinsurers", F.col("coinsurer").isNull(), ("coinsurer",)),
        R.check_trimmed_id("payment_ref", F.col("_payment_ref_exempt"), "payment_ref"),
        R.Rule("bank", F.col("_bank_known"), ("bank_key", "bank_value"), exempt=F.col("_banks_exempt")),
        R.check_integer("erp_no", t.reference_list("erp_allowed"), "erp_no"),
        R.check_options("event_flag", ["SI", "NO"], "event_flag"),
        R.check_required_if(F.col("line_code") == "334", "other_docs", F.col("other_docs").isin("SI", "NO", "NA"),
                            ("line_code", "other_docs"), "other_docs"),
        valid_or_listed(t, "concept", F.col("concept"), "concepts", F.lit(False), ("concept",)),
        valid_or_listed(t, "holder", F.col("holder"), "name_exempt_values", F.col("_holder_known"), ("holder",)),
        R.Rule("expiry", expiry, ("line", "expiry"), exempt=F.col("_dates_exempt"), lookups=(allowed_expiry,)),
    ]


def objection_date_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """Dates of objections are readable, in order, and sent within two years (unknown delays pass)."""
    for rule in ("month_label", "dates"):
        df = with_exemption(t, df, rule, "filing_id", f"_{rule}_exempt")
    late = R.check_max_elapsed("notice_date", "sent_date", name="late_sent")
    late.exempt = F.col("_dates_exempt")
    return df, [
        *[R.check_date(c, c) for c in ("notice_date", "assigned_date", "loss_date", "movement_date", "sent_date")],
        R.check_month_label("assigned_date", "assigned_month", F.col("_month_label_exempt"), "month_label"),
        R.check_date_order("loss_date", "<=", "notice_date", F.col("_dates_exempt"), "date_order"),
        late,
    ]


def objection_coinsurance_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """Shares and amounts of lead insurer and co-insurers; the last two rules apply to co-insured rows only."""
    df, counterparty = counterparty_rule(t, period, df)
    df, master_share = lead_share_master_rule(t, period, df)
    master_share.name = "master_share"
    return df, [
        counterparty,
        R.check_share_format("lead_share", "share_format", required=True),
        R.check_lead_amount("amount", "lead_share", "lead_amount", "lead_amount"),
        R.check_allocation("amount", "lead_share", "partner_share", "allocation"),
        master_share,
        R.check_partner_amount("amount", "partner_share", "partner_amount", co_insured(), "partner_amount"),
    ]


def assignment_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """Number, date, code, concept and holder name rules of assignments."""
    df, concept = concept_rule(t, period, df)
    concept.name = "concept"
    policy = F.trim("policy_no")
    master = t.policy_master.select(F.trim("policy_no").alias("policy_no"), F.trim("holder").alias("holder"))
    df = L.flag_matches(df, master, [(policy, "policy_no"), (F.trim("holder"), "holder")], "_holder_agrees", identity=ROW,
                        hot=t.hot_ledger_keys(policy), size_bound=t.row_count("policy_master"))
    return df, [
        R.check_digits("reserve", ",.", "reserve"),
        *[R.check_date(c, c) for c in ("notice_date", "assigned_date", "loss_date")],
        R.check_date_order("notice_date", "<=", "assigned_date", name="date_order"),
        R.check_code_consistency("claim_no", "policy_no", "line_code", "insured_doc", "codes"),
        concept,
        valid_or_listed(t, "holder", policy, "exempt_policies", F.col("_holder_agrees"), ("policy_no", "holder")),
    ]


def payment_further_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """Date, month label, agreement, holder and expiry rules of payments, which no single check covers."""
    cells = t.read("ledger_cells").select(*ROW, "agreement_no", "holder_flag").dropDuplicates(ROW)
    df = with_exemption(t, df.join(cells, ROW, "left"), "month_label", "filing_id", "_month_label_exempt")
    df = L.flag_matches(df, t.policy_master, [(F.col("holder"), "holder")], "_holder_known", identity=ROW,
                        hot=t.hot_ledger_keys(F.col("holder")), size_bound=t.row_count("policy_master"))
    agreement = R.check_range("agreement_no", 1, 30, "agreement")
    agreement.valid = agreement.valid & F.trim("agreement_no").rlike(r"^[0-9]+(\.[0-9]+)?\z")
    flagged = R.Lookup("_holder_flagged", F.col("holder"), t.reference_list("mandatory_holders"))
    holder_flag = F.when(F.col(flagged.flag), F.col("holder_flag").isin("SI", "NO")).otherwise(F.col("holder_flag").isNull())
    # besides unemployment claims, those of exempt lines may state an expiry
    line = F.trim("line")
    exempt_line = R.Lookup("_expiry_exempt", line, t.reference_list("aml_exempt_lines"))
    expiry = F.when(F.coalesce(line == "DESEMPLEO", F.lit(False)), F.col("expiry").rlike(R.EXPIRY)).otherwise(
        F.col("expiry").isNull() | F.col(exempt_line.flag))
    return df, [
        *[R.check_date(c, c) for c in ("notice_date", "assigned_date", "loss_date", "sent_date")],
        R.check_month_label("assigned_date", "assigned_month", F.col("_month_label_exempt"), "month_label"),
        agreement,
        R.Rule("check_holder_flag", holder_flag, ("holder", "holder_flag"), lookups=(flagged,)),
        valid_or_listed(t, "holder", F.col("holder"), "name_exempt_values", F.col("_holder_known"), ("holder",)),
        R.Rule("expiry", expiry, ("line", "expiry"), lookups=(exempt_line,)),
    ]


# The single checks that belong to the payments rule set, and what their rules are called there if not as the check.
PAYMENT_CHECKS = {
    "check_empty": "", "check_integer": "", "check_length": "", "check_pattern": "", "check_whitespace": "",
    "check_trimmed_id": "", "check_options": "", "check_share_format": "", "check_concept_required": "",
    "check_other_docs_required": "", "check_compliance_flags": "", "check_in_list": "", "check_counterparty": "",
    "check_lead_share_master": "", "check_lead_amount": "", "check_partner_amount": "", "check_allocation": "",
    "check_date_order": "", "check_max_elapsed": "", "apply_exemptions": "bank", "check_date": "movement_date"}


def payment_rules(t: Tables, period: AuditPeriod, df: DataFrame) -> tuple[DataFrame, list[R.Rule]]:
    """All rules of payments in one set."""
    rules = []
    for check, name in PAYMENT_CHECKS.items():
        df, rule = CHECKS[check].build(t, period, df)
        rule.name = name or check
        rules.append(rule)
    df, further = payment_further_rules(t, period, df)
    return df, rules + further


RULE_SETS: dict[str, tuple[RuleSet, ...]] = {
    "payments": (payment_further_rules,),
    "objections": (objection_row_rules, objection_date_rules, objection_coinsurance_rules),
    "assignments": (assignment_rules,),
}
