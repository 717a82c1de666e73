"""The ledger's row checks, one job per check.

Each check names the ledger (and, for assignments and objections, the extract)
it reads, builds its :class:`~ledgerwatch.operators.rules.Rule` and, where it
needs them, joins the lists, exemptions or masters it looks values up in.
A job returns one row per failing ledger row: ``source``, ``row_id`` and the
checked cells exactly as stored (``value`` when one cell is checked).
Business rows loaded twice from two files are judged separately.

The same checks make up the audit suites in :mod:`ledgerwatch.plans.audits`,
where all of a ledger's checks run in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.operators import lookups as L
from ledgerwatch.operators import rules as R
from ledgerwatch.operators.engine import failing_rows
from ledgerwatch.operators.skew import lookup_join
from ledgerwatch.plans.period import JUNE_2025, AuditPeriod
from ledgerwatch.sources.audit_report import load_audit_report
from ledgerwatch.sources.tables import Tables

Builder = Callable[[Tables, AuditPeriod, DataFrame], tuple[DataFrame, R.Rule]]


@dataclass(frozen=True)
class Check:
    """A named row check over one ledger."""

    name: str
    ledger: str
    current_only: bool
    build: Builder
    one_cell: bool = False

    def rows(self, t: Tables, period: AuditPeriod) -> DataFrame:
        return t.ledger(self.ledger, period.cutoff if self.current_only else None)

    def run(self, spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
        t = Tables(spark, data_dir)
        df, rule = self.build(t, period, self.rows(t, period))
        return failing_rows(df, rule, value_name="value" if self.one_cell else None)


def _simple(make: Callable[[], R.Rule]) -> Builder:
    return lambda t, p, df: (df, make())


def with_exemption(t: Tables, df: DataFrame, rule_name: str, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether the trimmed key is exempt from a rule; rule sets that share a flag add it once."""
    if flag in df.columns:
        return df
    k = F.trim(F.col(key))
    return L.exemption_flag(df, k, t.exemption_keys(rule_name), flag, hot=t.hot_ledger_keys(k),
                            size_bound=t.row_count("exemptions"))


# --- one-cell shape checks -------------------------------------------------

def _phone(t, p, df):
    return df, R.check_digits_or_listed("phone", t.reference_list("phone_allowed"), name="phone")


def _erp(t, p, df):
    return df, R.check_integer("erp_no", t.reference_list("erp_allowed"), name="erp_integer")


def _clean_holder(t, p, df):
    return df, R.check_clean_text("holder", t.reference_list("name_exempt_values"), name="holder_clean_text")


def _payment_ref(t, p, df):
    df = with_exemption(t, df, "payment_ref", "filing_id", "_payment_ref_exempt")
    return df, R.check_trimmed_id("payment_ref", F.col("_payment_ref_exempt"), name="payment_ref_trimmed")


def _policy_prefix(t, p, df):
    return df, R.check_prefix("policy_no", t.reference_list("policy_prefixes"), name="policy_prefix")


def _coinsurer_listed(t, p, df):
    rule = R.Rule("coinsurer_listed", F.col("coinsurer").isNull() | F.col("_coinsurer_listed"), ("coinsurer",),
                  lookups=(R.Lookup("_coinsurer_listed", F.col("coinsurer"), t.reference_list("coinsurers")),))
    return df, rule


# --- multi-cell checks -----------------------------------------------------

def _date_order(t, p, df):
    df = with_exemption(t, df, "dates", "filing_id", "_dates_exempt")
    rule = R.check_date_order("loss_date", "<=", "notice_date", exempt=F.col("_dates_exempt"),
                              name="loss_before_notice")
    rule.cells = ("filing_id", "loss_date", "notice_date")
    return df, rule


def _min_elapsed(t, p, df):
    scope = F.upper(F.trim(F.col("concept"))) == "PRESCRIPCION"
    return df, R.check_min_elapsed("loss_date", "movement_date", scope, name="time_bar",
                                   cells=("concept", "loss_date", "movement_date"))


def _month_label(t, p, df):
    df = with_exemption(t, df, "month_label", "filing_id", "_month_label_exempt")
    return df, R.check_month_label("assigned_date", "assigned_month", exempt=F.col("_month_label_exempt"),
                                   name="month_label")


def _composed_id(t, p, df):
    df = with_exemption(t, df, "composed_id", "claim_no", "_composed_id_exempt")
    return df, R.check_composed_id("claim_no", "insured_doc", "loss_date", exempt=F.col("_composed_id_exempt"),
                                   name="composed_claim_id")


def concept_rule(t, p, df):
    flag = "_concept_listed"
    rule = R.check_required_if(F.trim(F.col("line")) == "OTROS GASTOS", "concept", F.col(flag),
                               ("line", "concept"), name="concept_required")
    rule.lookups = (R.Lookup(flag, F.col("concept"), t.reference_list("concepts")),)
    return df, rule


def _other_docs(t, p, df):
    allowed = F.col("other_docs").isin("SI", "NO", "NA")
    return df, R.check_required_if(F.col("line_code") == "334", "other_docs", allowed,
                                   ("line_code", "other_docs"), name="other_docs_required")


def _expiry(t, p, df):
    allowed = F.col("expiry").rlike(R.EXPIRY)
    return df, R.check_required_if(F.trim(F.col("line")) == "DESEMPLEO", "expiry", allowed,
                                   ("line", "expiry"), name="expiry_format")


def _credit_id(t, p, df):
    df = L.flag_matches(df, t.reference_list("mandatory_holders"), [(F.trim(F.col("holder")), "value")],
                        "_holder_mandatory")
    df = L.flag_matches(df, t.reference_list("alphanumeric_holders"), [(F.trim(F.col("holder")), "value")],
                        "_holder_alphanumeric")
    df = L.flag_matches(df, t.reference_list("exempt_policies"), [(F.trim(F.col("policy_no")), "value")],
                        "_policy_exempt")
    return df, R.check_credit_id("credit_id", F.col("_holder_mandatory"), F.col("_policy_exempt"),
                                 F.col("_holder_alphanumeric"), ("credit_id", "holder", "policy_no"),
                                 name="credit_id")


def counterparty_rule(t, p, df):
    df = L.flag_matches(df, t.reference_list("coinsurers"), [(F.col("coinsurer"), "value")], "_coinsurer_ok")
    return df, R.check_counterparty("lead_share", "coinsurer", F.col("_coinsurer_ok"), name="counterparty")


def _proposal_counterparty(t, p, df):
    df = L.flag_matches(df, t.reference_list("coinsurers"), [(F.col("coinsurer"), "value")], "_coinsurer_ok")
    full = F.coalesce(P.parse_share("lead_share") == 1, F.lit(False))
    return df, R.Rule("proposal_counterparty", full | F.col("_coinsurer_ok"), ("lead_share", "coinsurer"))


def co_insured() -> Column:
    return F.trim(F.col("issuance_type")) != "DIRECTO"


def _partner_amount(t, p, df):
    return df, R.check_partner_amount("amount", "partner_share", "partner_amount", co_insured(),
                                      name="partner_amount")


def _against_master(t, p, df):
    m = t.policy_master.select(
        F.trim("policy_no").alias("policy_no"), F.trim("holder").alias("holder"),
        F.trim("holder_doc").alias("holder_doc"), F.trim("issuance_type").alias("issuance_type"),
    )
    df = L.flag_matches(
        df, m,
        [(F.trim(F.col("policy_no")), "policy_no"), (F.trim(F.col("holder")), "holder"),
         (F.trim(F.col("holder_doc")), "holder_doc"), (F.trim(F.col("issuance_type")), "issuance_type")],
        "_master_agrees", null_safe=[False, True, True, True], identity=["source", "row_id"],
        hot=t.hot_ledger_keys(F.trim(F.col("policy_no"))), size_bound=t.row_count("policy_master"),
    )
    return df, R.Rule("policy_master_agrees", F.col("_master_agrees"),
                      ("policy_no", "holder", "holder_doc", "issuance_type"))


def lead_share_master_rule(t, p, df):
    m = t.policy_master.select(F.trim("policy_no").alias("policy_no"),
                               P.parse_share("lead_share").alias("share")).where(F.col("share").isNotNull())
    df = L.flag_matches(df, m, [(F.trim(F.col("policy_no")), "policy_no"), (P.parse_share("lead_share"), "share")],
                        "_share_agrees", identity=["source", "row_id"],
                        hot=t.hot_ledger_keys(F.trim(F.col("policy_no"))), size_bound=t.row_count("policy_master"))
    valid = ~F.coalesce(co_insured(), F.lit(False)) | F.col("_share_agrees")
    return df, R.Rule("lead_share_master", valid, ("policy_no", "lead_share"))


def _positive_product(t, p, df):
    m = L.master_by_key(t.policy_master, "policy_no", "lead_share")
    key = F.trim(F.col("policy_no"))
    df = lookup_join(df, m, key, "__master_key", "left", lambda: t.hot_ledger_keys(key), ["source", "row_id"],
                     size_bound=t.row_count("policy_master"))
    amount = P.parse_amount("amount")
    n = F.col("__master_rows")
    valid = (n >= 1) & (((amount > 0) & (F.col("__master_pos") == n)) | ((amount < 0) & (F.col("__master_neg") == n)))
    return df, R.Rule("positive_product", valid, ("policy_no", "amount"))


def _bank_pair(t, p, df):
    df = L.flag_matches(df, t.bank_master, [(F.col("bank_key"), "bank_key"), (F.col("bank_value"), "bank_value")],
                        "_bank_known")
    df = with_exemption(t, df, "banks", "filing_id", "_banks_exempt")
    valid = F.col("bank_key").isNull() | F.col("_bank_known")
    return df, R.Rule("bank_master_pair", valid, ("filing_id", "bank_key", "bank_value"),
                      exempt=F.col("_banks_exempt"))


def _composed_lookup(t, p, df):
    report = load_audit_report(t.audit_report_raw).select(
        F.trim("filing_id").alias("filing_id"),
        F.concat(F.coalesce("invoice_prefix", F.lit("")), F.coalesce("invoice_no", F.lit(""))).alias("expected"),
    )
    key = F.trim(F.col("filing_id"))
    ident = ["source", "row_id"]
    hot = t.hot_ledger_keys(key)
    report_rows = t.row_count("audit_report_raw")
    df = L.flag_matches(df, report, [(key, "filing_id"), (F.col("remarks"), "expected")], "_remarks_match",
                        identity=ident, hot=hot, size_bound=report_rows)
    df = L.flag_matches(df, report, [(key, "filing_id")], "_report_has_id", identity=ident, hot=hot,
                        size_bound=report_rows)
    df = L.exemption_flag(df, F.col("filing_id"), t.exemption_keys_exact("remarks"), "_remarks_exempt",
                          hot=t.hot_ledger_keys(F.col("filing_id")), size_bound=t.row_count("exemptions"))
    empty = F.coalesce(F.col("remarks"), F.lit("")) == ""
    valid = F.col("_remarks_match") | (~F.col("_report_has_id") & empty)
    return df, R.Rule("remarks_from_report", valid, ("filing_id", "remarks"), exempt=F.col("_remarks_exempt"))


CHECKS: dict[str, Check] = {c.name: c for c in [
    # one-cell checks
    Check("check_present", "proposals", False, _simple(lambda: R.check_present("insured_doc", "insured_doc_present")), True),
    Check("check_empty", "payments", False, _simple(lambda: R.check_empty("reactivated", "reactivated_empty")), True),
    Check("check_digits", "objections", True, _simple(lambda: R.check_digits("amount", ";.", "amount_digits")), True),
    Check("check_phone", "objections", True, _phone, True),
    Check("check_integer", "payments", False, _erp, True),
    Check("check_date", "payments", False, _simple(lambda: R.check_date("movement_date", "movement_date")), True),
    Check("check_length", "payments", False, _simple(lambda: R.check_length("filing_id", 18, "filing_id_length")), True),
    Check("check_pattern", "payments", False, _simple(lambda: R.check_pattern("filing_id", R.FILING_ID, "filing_id_format")),
          True),
    Check("check_alphanumeric", "assignments", True, _simple(lambda: R.check_alphanumeric("credit_id", "credit_id_chars")),
          True),
    Check("check_clean_text", "assignments", True, _clean_holder, True),
    Check("check_whitespace", "payments", False, _simple(lambda: R.check_whitespace("holder", "runs", "holder_spacing")), True),
    Check("check_no_whitespace", "proposals", False,
          _simple(lambda: R.check_whitespace("filing_id", "none", "filing_id_no_space")), True),
    Check("check_trimmed_id", "payments", False, _payment_ref, True),
    Check("check_options", "payments", False, _simple(lambda: R.check_options("event_flag", ["SI", "NO"], "event_flag")),
          True),
    Check("check_share_format", "payments", False, _simple(lambda: R.check_share_format("partner_share", "partner_share")),
          True),
    Check("check_prefix", "proposals", False, _policy_prefix, True),
    Check("check_in_list", "payments", False, _coinsurer_listed, True),
    # multi-cell checks
    Check("check_equal", "assignments", True, _simple(lambda: R.check_equal("amount", "reserve", "opening_equals_reserve"))),
    Check("check_date_order", "payments", False, _date_order),
    Check("check_max_elapsed", "payments", False,
          _simple(lambda: R.check_max_elapsed("notice_date", "sent_date", name="sent_within_two_years"))),
    Check("check_min_elapsed", "objections", True, _min_elapsed),
    Check("check_month_label", "assignments", True, _month_label),
    Check("check_code_consistency", "objections", True,
          _simple(lambda: R.check_code_consistency("claim_no", "policy_no", "line_code", "insured_doc", "code_prefixes"))),
    Check("check_composed_id", "proposals", False, _composed_id),
    Check("check_concept_required", "payments", False, concept_rule),
    Check("check_other_docs_required", "payments", False, _other_docs),
    Check("check_compliance_flags", "payments", False,
          _simple(lambda: R.check_compliance_flags("aml_flag", "aml_done", name="aml_flags"))),
    Check("check_compliance_flags_objections", "objections", True,
          _simple(lambda: R.check_compliance_flags("aml_flag", "aml_done", "aml_waived", name="aml_flags_objections"))),
    Check("check_pattern_if", "payments", False, _expiry),
    Check("check_credit_id", "assignments", True, _credit_id),
    Check("check_counterparty", "payments", False, counterparty_rule),
    Check("check_amount_if_shared", "objections", True,
          _simple(lambda: R.check_amount_if_shared("lead_share", "partner_amount", "partner_amount_if_shared"))),
    Check("check_lead_amount", "payments", False,
          _simple(lambda: R.check_lead_amount("amount", "lead_share", "lead_amount", "lead_amount"))),
    Check("check_partner_amount", "payments", False, _partner_amount),
    Check("check_allocation", "payments", False,
          _simple(lambda: R.check_allocation("amount", "lead_share", "partner_share", "allocation"))),
    Check("check_shares_sum", "proposals", False, _simple(lambda: R.check_shares_sum("lead_share", "partner_share",
                                                                             "shares_sum"))),
    Check("check_positive_product", "proposals", False, _positive_product),
    Check("check_against_master", "payments", False, _against_master),
    Check("check_lead_share_master", "payments", False, lead_share_master_rule),
    Check("check_composed_lookup", "proposals", False, _composed_lookup),
    Check("check_proposal_master", "proposals", False, _against_master),
    Check("check_proposal_counterparty", "proposals", False, _proposal_counterparty),
    Check("apply_exemptions", "payments", False, _bank_pair),
]}


def _job(name: str):
    check = CHECKS[name]

    def job(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
        return check.run(spark, data_dir, period)

    job.__name__ = name
    job.__doc__ = f"Failing rows of the ``{name}`` check on the {check.ledger} ledger."
    return job


check_present = _job("check_present")
check_empty = _job("check_empty")
check_digits = _job("check_digits")
check_phone = _job("check_phone")
check_integer = _job("check_integer")
check_date = _job("check_date")
check_length = _job("check_length")
check_pattern = _job("check_pattern")
check_alphanumeric = _job("check_alphanumeric")
check_clean_text = _job("check_clean_text")
check_whitespace = _job("check_whitespace")
check_no_whitespace = _job("check_no_whitespace")
check_trimmed_id = _job("check_trimmed_id")
check_options = _job("check_options")
check_share_format = _job("check_share_format")
check_prefix = _job("check_prefix")
check_in_list = _job("check_in_list")
check_equal = _job("check_equal")
check_date_order = _job("check_date_order")
check_max_elapsed = _job("check_max_elapsed")
check_min_elapsed = _job("check_min_elapsed")
check_month_label = _job("check_month_label")
check_code_consistency = _job("check_code_consistency")
check_composed_id = _job("check_composed_id")
check_concept_required = _job("check_concept_required")
check_other_docs_required = _job("check_other_docs_required")
check_compliance_flags = _job("check_compliance_flags")
check_compliance_flags_objections = _job("check_compliance_flags_objections")
check_pattern_if = _job("check_pattern_if")
check_credit_id = _job("check_credit_id")
check_counterparty = _job("check_counterparty")
check_amount_if_shared = _job("check_amount_if_shared")
check_lead_amount = _job("check_lead_amount")
check_partner_amount = _job("check_partner_amount")
check_allocation = _job("check_allocation")
check_shares_sum = _job("check_shares_sum")
check_positive_product = _job("check_positive_product")
check_against_master = _job("check_against_master")
check_lead_share_master = _job("check_lead_share_master")
check_composed_lookup = _job("check_composed_lookup")
apply_exemptions = _job("apply_exemptions")
check_proposal_master = _job("check_proposal_master")
check_proposal_counterparty = _job("check_proposal_counterparty")
