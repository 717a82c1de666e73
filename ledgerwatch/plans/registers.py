"""Jobs across ledgers and over the audit's own registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.operators.engine import failing_rows
from ledgerwatch.operators.rules import check_range
from ledgerwatch.plans.period import JUNE_2025, AuditPeriod
from ledgerwatch.sources.tables import LEDGER_CELLS, Tables

RULE_KEY = ["run_id", "audit", "rule"]
TOTAL = "decimal(38,2)"


def audit_findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each applied or logged rule found, and their share of the rows it checked.

    A row logged again, by a retry or for a second cell, counts once. The log is cut to distinct rows
    before it is counted, so a rule that reports most rows is spread over all tasks.
    """
    t = Tables(spark, data_dir)
    found = t.read("findings_log").select(*RULE_KEY, "source", "row_id").distinct().groupBy(*RULE_KEY).agg(
        F.count("*").alias("findings"))
    both = found.join(t.read("audit_runs").select(*RULE_KEY, "rows_checked"), RULE_KEY, "full_outer")
    findings = F.coalesce("findings", F.lit(0).cast("long"))
    share = F.when(F.col("rows_checked") != 0, findings / F.col("rows_checked"))
    return both.select(*RULE_KEY, findings.alias("findings"), "rows_checked", share.alias("failed_share"))


def with_further_cells(t: Tables, period: AuditPeriod, *cells: str) -> DataFrame:
    """Current payment and objection rows with their holder and some of the further cells; null where there are none."""
    rows = t.ledger_rows.where(F.col("ledger").isin("payments", "objections") & (F.col("extract_date") == F.lit(period.cutoff)))
    return rows.select("source", "row_id", "holder").join(
        t.read("ledger_cells").select("source", "row_id", *cells), ["source", "row_id"], "left")


def check_agreement_range(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Payment and objection rows whose agreement number is missing or not from 1 to 30."""
    rows = with_further_cells(Tables(spark, data_dir), period, "agreement_no")
    return failing_rows(rows, check_range("agreement_no", 1, 30))


def check_holder_flag(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Payment and objection rows whose listed holder has no SI or NO flag, or whose other holder has a flag."""
    t = Tables(spark, data_dir)
    listed = t.reference_list("mandatory_holders").select(F.col("value").alias("holder"), F.lit(True).alias("listed"))
    flagged = with_further_cells(t, period, "holder_flag").join(
        F.broadcast(listed), "holder", "left")  # the reference lists have a fixed size
    valid = F.when(F.col("listed"), F.coalesce(F.col("holder_flag").isin("SI", "NO"), F.lit(False))).otherwise(
        F.col("holder_flag").isNull())
    return flagged.where(~valid).select("source", "row_id", "holder", "holder_flag")


def claim_balance(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """What is reserved for each claim, what was paid on it, and the difference.

    Reserves come from last year's closing file and the current extract; of a claim's filing and coverage
    the latest row counts. Payments loaded from two files count once.
    """
    t = Tables(spark, data_dir)
    claim = F.trim("claim_no").alias("claim")
    opened = t.ledger("assignments").where(F.col("extract_date").isin(period.closing, period.cutoff))
    age = F.datediff(F.lit(period.cutoff), "extract_date").alias("age")
    newest = opened.select(claim, "filing_id", "coverage", F.struct(age, "source", "row_id", "reserve").alias("row")).groupBy(
        "claim", "filing_id", "coverage").agg(F.min("row").alias("row"))
    reserved = newest.groupBy("claim").agg(F.sum(P.amount_or_zero(F.col("row.reserve"))).cast(TOTAL).alias("reserved"))
    payments = t.ledger("payments").select("extract_date", "sheet", *LEDGER_CELLS).distinct()
    paid = payments.groupBy(claim).agg(F.sum(P.amount_or_zero("amount")).cast(TOTAL).alias("paid"))
    zero = F.lit(0).cast(TOTAL)
    return reserved.where("claim is not null").join(paid.where("claim is not null"), "claim", "full_outer").select(
        F.col("claim").alias("claim_no"), "reserved", "paid",
        (F.coalesce("reserved", zero) - F.coalesce("paid", zero)).cast(TOTAL).alias("balance"))
