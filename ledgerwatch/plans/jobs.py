"""Audit jobs other than single row checks.

Every job takes a Spark session and the folder holding the input tables, reads
the tables it needs, and returns its result as a DataFrame. Jobs that publish a
table, append a log or advance a sequence write under the session's output
folder (see :mod:`ledgerwatch.sources.sinks`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.functions.text import cell_address, collapse_spaces, digits_only, strip_tabs
from ledgerwatch.operators import duplicates as D
from ledgerwatch.operators import reconcile as C
from ledgerwatch.operators import reports as A
from ledgerwatch.operators import sequences as S
from ledgerwatch.operators.lookups import apply_exemptions
from ledgerwatch.operators.staging import filter_closed_period, filter_id_year, filter_month, stage, with_month
from ledgerwatch.operators.staging import fill_down as fill
from ledgerwatch.operators.staging import split_by_status as flag_processed
from ledgerwatch.plans.period import JUNE_2025, AuditPeriod
from ledgerwatch.sources import audit_report as AR
from ledgerwatch.sources import sinks
from ledgerwatch.sources.export import delimited_fields, number_text, write_delimited
from ledgerwatch.sources.findings import append_findings
from ledgerwatch.sources.findings import append_history as append
from ledgerwatch.sources.tables import LEDGER_SCHEMA, Tables, table_path

# Column position of each ledger cell that findings point at (zero-based).
CELL_POSITIONS = {
    "claim_no": 0, "filing_id": 2, "policy_no": 6, "line_code": 11, "line": 12, "holder": 15,
    "holder_doc": 16, "insured_doc": 18, "notice_date": 21, "assigned_date": 24, "assigned_month": 25,
    "loss_date": 27, "coverage": 32, "reserve": 34, "concept": 35, "issuance_type": 42,
    "movement_date": 44, "amount": 45, "coinsurer": 47, "lead_share": 48, "lead_amount": 49,
    "partner_share": 50, "partner_amount": 51, "phone": 58, "remarks": 62, "bank_key": 64,
    "bank_value": 65, "sent_date": 72, "voucher_no": 73, "payment_ref": 75, "erp_no": 77,
    "aml_flag": 85, "aml_done": 86, "aml_waived": 89, "doc_type": 92, "expiry": 97, "credit_id": 98,
    "reactivated": 100, "other_docs": 103, "event_flag": 110,
}


# Type of the share columns in the typed ledger; checks compute with the longer ``parsing.SHARE``.
SHARE_COLUMN = "decimal(9,6)"


def _in_closed_period(date_col: str, period: AuditPeriod):
    return filter_closed_period(P.parse_date(date_col), period.closing, period.cutoff)


# ---------------------------------------------------------------------------
# Duplicates and occurrence counts
# ---------------------------------------------------------------------------

def multi_key_duplicates(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Current assignment rows whose seven duplicate keys all repeat, unless any key is exempt."""
    t = Tables(spark, data_dir)
    rows = t.ledger("assignments", period.cutoff)
    found = D.multi_key_duplicates(rows)
    ex = t.exemptions.where(F.col("rule") == "duplicates").select(
        *[F.trim(F.col(f"key_{i}")).alias(f"key_{i}") for i in range(1, 8)])
    kept = apply_exemptions(found, ex, [F.trim(F.col(f"k{i}")) for i in range(1, 8)], mode="any")
    return kept.select("source", "row_id", "claim_no", "filing_id")


def carryover_duplicates(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Last year's filings in this extract whose seven keys all occur in last year's closing file."""
    t = Tables(spark, data_dir)
    current = t.ledger("assignments", period.cutoff).where(filter_id_year("filing_id", period.run_year - 1))
    prior = t.ledger("assignments", period.closing)
    found = D.carryover_duplicates(current, prior)
    ex = t.exemptions.where(F.col("rule") == "duplicates").select(
        *[F.trim(F.col(f"key_{i}")).alias(f"key_{i}") for i in range(1, 8)])
    kept = apply_exemptions(found, ex, [F.trim(F.col(f"k{i}")) for i in range(1, 8)], mode="all")
    return kept.select("source", "row_id", "claim_no", "filing_id")


def _proposal_keys(t: Tables) -> DataFrame:
    rows = t.ledger("proposals").where(F.col("filing_id").isNotNull())
    return rows.withColumn("key", F.concat(F.col("filing_id"), F.lit(" "), F.col("amount")))


def occurrence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the proposal batch sharing each row's filing id, and its id-plus-amount key."""
    base = _proposal_keys(Tables(spark, data_dir))
    rows = D.occurrence_count(base, F.col("filing_id"), "id_count")
    rows = D.occurrence_count(rows, F.col("key"), "key_count", base=base)
    return rows.select("source", "row_id", "filing_id", "id_count", "key_count")


def check_dependency(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Rows of claims whose coverage is not the same on every row, flagging rows that differ from the first."""
    t = Tables(spark, data_dir)
    rows = t.ledger("assignments", period.cutoff).select("source", "row_id", "claim_no", "coverage")
    exempt = t.exemption_keys("dependency")
    rows = rows.join(exempt, F.trim(F.col("claim_no")) == exempt["value"], "left_anti")
    out = D.check_dependency(rows, "claim_no", "coverage", ["source", "row_id"])
    return out.select("source", "row_id", "claim_no", "coverage", "differs")


def count_in_history(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Earlier-year history occurrences of each proposal's filing id and id-plus-amount key."""
    t = Tables(spark, data_dir)
    rows = _proposal_keys(t)
    hist = t.filing_history
    year = F.when(F.substring("filing_id", 1, 4).rlike(r"^[0-9]{4}\z"),
                  F.substring("filing_id", 1, 4).cast("int"))
    base = rows
    rows = C.count_in_history(rows, hist, F.col("filing_id"), _without_dash_marks("filing_id"), year, period.run_year,
                              "id_history", base=base)
    rows = C.count_in_history(rows, hist, F.col("key"), _without_dash_marks("key"), year, period.run_year,
                              "key_history", base=base)
    return rows.select("source", "row_id", "filing_id", "id_history", "key_history")


def _without_dash_marks(c: str):
    """History values lose every " -", so "id - 5" reads as "id 5"."""
    return F.replace(F.col(c), F.lit(" -"), F.lit(""))


def distinct_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voucher number used in payments, with its first (source, row) and number of uses."""
    rows = Tables(spark, data_dir).ledger("payments")
    out = D.first_positions(rows, "voucher_no", ["source", "row_id"])
    return out.select("voucher_no", "first_source", "first_row_id", "uses")


# ---------------------------------------------------------------------------
# Reports and gates
# ---------------------------------------------------------------------------

def objections_monthly_count(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Objection rows with a reserve by line and assignment month, with a total row."""
    rows = Tables(spark, data_dir).ledger("objections", period.cutoff)
    return A.monthly_matrix(rows, F.trim("line"), F.month(P.parse_date("assigned_date")),
                            F.count(F.col("reserve")))


def _payments_report(t: Tables) -> DataFrame:
    rows = t.ledger("payments")
    cell = F.sum(P.amount_or_zero("amount")).cast("long")
    return A.monthly_matrix(rows, F.trim("line"), F.month(P.parse_date("sent_date")), cell)


def payments_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amounts by line and month sent (truncated to whole units), with a total row; published."""
    t = Tables(spark, data_dir)
    path = f"{sinks.run_folder(spark, data_dir)}/reports/payments_monthly"
    published = sinks.publish_table(A.order_report(_payments_report(t)), path)
    return A.order_report(published)


def _payments_matrix(spark: SparkSession, data_dir: str, cell, cell_type: str, name: str) -> DataFrame:
    rows = Tables(spark, data_dir).ledger("payments")
    report = A.monthly_matrix(rows, F.trim("line"), F.month(P.parse_date("sent_date")), cell, cell_type=cell_type)
    published = sinks.publish_table(A.order_report(report), f"{sinks.run_folder(spark, data_dir)}/reports/{name}")
    return A.order_report(published)


PAYMENT_REPORTS = {
    # report name: (cell column of the shared monthly table, cell type)
    "payments_monthly": ("amount", "long"),
    "payments_lead_monthly": ("lead", "decimal(18,2)"),
    "payments_partner_monthly": ("partner", "decimal(18,2)"),
    "payments_monthly_count": ("rows_with_amount", "long"),
}


def publish_payment_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All monthly payment reports from one pass over the payments ledger.

    The line-by-month aggregate is computed and written once; each report is
    widened from that small written table and published.
    """
    rows = Tables(spark, data_dir).ledger("payments")
    long = A.monthly_long(rows, F.trim("line"), F.month(P.parse_date("sent_date")), {
        "amount": F.sum(P.amount_or_zero("amount")).cast("long"),
        "lead": P.round_cents(F.sum(P.amount_or_zero("lead_amount"))),
        "partner": P.round_cents(F.sum(P.amount_or_zero("partner_amount"))),
        "rows_with_amount": F.count(F.col("amount")),
    })
    folder = f"{sinks.run_folder(spark, data_dir)}/reports"
    written = sinks.publish_table(long, f"{folder}/payments_by_line_month")
    return {
        name: A.order_report(sinks.publish_table(A.order_report(A.widen(written, cell, cell_type=kind)), f"{folder}/{name}"))
        for name, (cell, kind) in PAYMENT_REPORTS.items()
    }


def payments_lead_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead insurer amounts by line and month sent, each cell rounded to cents, with a total row; published."""
    cell = P.round_cents(F.sum(P.amount_or_zero("lead_amount")))
    return _payments_matrix(spark, data_dir, cell, "decimal(18,2)", "payments_lead_monthly")


def payments_partner_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-insurer amounts by line and month sent, each cell rounded to cents, with a total row; published."""
    cell = P.round_cents(F.sum(P.amount_or_zero("partner_amount")))
    return _payments_matrix(spark, data_dir, cell, "decimal(18,2)", "payments_partner_monthly")


def payments_monthly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows with an amount by line and month sent, with a total row; published."""
    return _payments_matrix(spark, data_dir, F.count(F.col("amount")), "long", "payments_monthly_count")


def sum_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, lead and partner totals per payment line, with a total row."""
    rows = Tables(spark, data_dir).ledger("payments")
    return A.sum_measures(rows, F.trim("line"), {
        "amount_total": P.amount_or_zero("amount"),
        "lead_total": P.amount_or_zero("lead_amount"),
        "partner_total": P.amount_or_zero("partner_amount"),
    }).select("line", "is_total", *[F.col(c).cast(P.MONEY).alias(c)
                                    for c in ("amount_total", "lead_total", "partner_total")])


def check_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether total payments equal the lead total plus the partner total."""
    rows = Tables(spark, data_dir).ledger("payments")
    out = rows.agg(
        F.sum(P.round_cents(P.amount_or_zero("amount"))).alias("total"),
        F.sum(P.round_cents(P.amount_or_zero("lead_amount"))).alias("lead"),
        F.sum(P.round_cents(P.amount_or_zero("partner_amount"))).alias("partner"),
    )
    zero = F.lit(0).cast(P.MONEY)
    total = F.coalesce(F.col("total"), zero).cast(P.MONEY)
    parts = (F.coalesce(F.col("lead"), zero) + F.coalesce(F.col("partner"), zero)).cast(P.MONEY)
    return out.select(total.alias("total"), parts.alias("parts"), (total == parts).alias("balanced"))


def earliest_id_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest filing year among proposal filing ids."""
    rows = Tables(spark, data_dir).ledger("proposals")
    head = F.substring("filing_id", 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}\z"), head.cast("int"))
    return rows.agg(F.min(year).alias("earliest_year"))


def check_client_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: a principal exists, no tax id repeats, the client's own id is present."""
    roster = Tables(spark, data_dir).client_roster
    return A.group_assertions(roster, "client_id", F.col("role") == "9", strip_tabs("tax_id"),
                              strip_tabs("client_tax_id"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows per bank key of the bank master; null for keys never used."""
    t = Tables(spark, data_dir)
    return A.value_frequencies(t.ledger("payments"), "bank_key", t.bank_master)


def month_end_gate(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Closed-month reserve totals and row counts of this and last month's assignment extracts.

    When every month's totals agree, the unfiltered monthly reports of the
    current extract are published; otherwise the mismatching months are logged.
    """
    t = Tables(spark, data_dir)
    cmp = _period_comparison(t, "assignments", period, with_totals=True)
    cmp = cmp.withColumn("matches", F.coalesce(F.col("current_total") == F.col("previous_total"), F.lit(False)))
    out_dir = sinks.run_folder(spark, data_dir)
    gate = sinks.publish_table(cmp, f"{out_dir}/gates/assignments_month_end/{period.tag}")
    _log_mismatches(spark, gate, f"{out_dir}/logs/month_end_mismatches", period)
    if gate.where(~F.col("matches")).isEmpty():
        rows = t.ledger("assignments", period.cutoff)
        month = F.month(P.parse_date("assigned_date"))
        sinks.publish_table(A.monthly_matrix(rows, F.trim("line"), month, F.sum(P.amount_or_zero("reserve"))
                                             .cast("long")), f"{out_dir}/reports/assignments_reserve")
        sinks.publish_table(A.monthly_matrix(rows, F.trim("line"), month, F.count(F.col("reserve"))),
                            f"{out_dir}/reports/assignments_count")
    return gate


def objections_count_gate(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Closed-month objection row counts of this and last month's extracts; mismatches are logged."""
    t = Tables(spark, data_dir)
    cmp = _period_comparison(t, "objections", period, with_totals=False)
    cmp = cmp.withColumn("matches", F.coalesce(F.col("current_rows") == F.col("previous_rows"), F.lit(False)))
    out_dir = sinks.run_folder(spark, data_dir)
    _log_mismatches(spark, cmp, f"{out_dir}/logs/objections_count_mismatches", period)
    return cmp


def _log_mismatches(spark: SparkSession, months: DataFrame, log: str, period: AuditPeriod) -> None:
    """Makes the months that do not match all that the log holds for this run, besides a row without a month.

    That row replaces what an earlier run logged if no month differs any more.
    """
    mismatches = months.where(~F.col("matches")).unionByName(
        spark.range(1).select(F.lit(False).alias("matches")), allowMissingColumns=True)
    sinks.overwrite_partitions(mismatches.withColumn("run_id", F.lit(period.tag)), log, ["run_id"])


def _period_comparison(t: Tables, ledger: str, period: AuditPeriod, with_totals: bool) -> DataFrame:
    def side(extract):
        rows = t.ledger(ledger, extract).where(_in_closed_period("assigned_date", period))
        d = P.parse_date("assigned_date")
        return rows.withColumns({"year": F.year(d), "month": F.month(d)})

    measures = {"rows": F.count(F.lit(1))}
    if with_totals:
        measures = {"total": F.sum(P.amount_or_zero("reserve")).cast(P.MONEY), **measures}
    cmp = A.compare_period_totals(side(period.cutoff), side(period.previous), ["year", "month"], measures)
    cols = ["year", "month"]
    if with_totals:
        cols += ["current_total", "previous_total"]
    return cmp.select(*cols, "current_rows", "previous_rows")


# ---------------------------------------------------------------------------
# Reconciliations
# ---------------------------------------------------------------------------

def missing_from_ledger(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Partner-feed claims of the closed months that the assignments ledger lacks."""
    t = Tables(spark, data_dir)
    d = P.parse_date("assigned_date")
    feed = t.partner_feed.where((d >= F.lit(period.year_start)) & (d <= F.lit(period.previous))
                                & F.trim("claim_key").rlike(r"^[0-9]+\z"))
    ledger = t.ledger("assignments", period.cutoff)
    return C.missing_from(feed, F.trim("claim_key"), ledger, F.trim("claim_no"), ["sheet"], "claim_key")


def snapshot_diff(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Closed-period assignment tuples present in only one of this and last month's extracts."""
    t = Tables(spark, data_dir)
    closed = _in_closed_period("assigned_date", period)
    cur = t.ledger("assignments", period.cutoff).where(closed)
    prev = t.ledger("assignments", period.previous).where(closed)
    return C.snapshot_diff(cur, prev, ["claim_no", "filing_id", "coverage", "reserve"])


def load_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit report files as one typed table with each file's batch date."""
    return AR.load_audit_report(Tables(spark, data_dir).audit_report_raw)


def reconcile_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposal rows joined to the audit report: approved, settled, their difference, amount agreement."""
    t = Tables(spark, data_dir)
    rows = t.ledger("proposals").where(F.col("filing_id").isNotNull())
    report = AR.load_audit_report(t.audit_report_raw)
    out = C.reconcile_amounts(rows, report, F.trim(F.col("filing_id")), F.trim(F.col("filing_id")), "amount")
    return out.select("source", "row_id", "filing_id", "amount", "approved", "settled", "difference", "amount_ok")


# ---------------------------------------------------------------------------
# Derived columns and staging
# ---------------------------------------------------------------------------

def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date, money, share and voucher columns derived from the raw ledger cells."""
    rows = Tables(spark, data_dir).ledger_rows
    partner = P.parse_partner_share("partner_share")
    return rows.select(
        "source", "row_id",
        P.parse_date("movement_date").alias("movement_day"),
        P.amount_keep_null("amount").alias("amount_value"),
        P.try_cast(P.parse_share("lead_share"), SHARE_COLUMN).alias("lead_share_value"),
        F.when(partner.isNotNull(), F.coalesce(P.try_cast(partner, SHARE_COLUMN), F.lit(0).cast(SHARE_COLUMN)))
        .alias("partner_share_value"),
        P.parse_long("voucher_no").alias("voucher"),
    )


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's first non-empty coverage copied over the file's later rows."""
    rows = Tables(spark, data_dir).ledger_rows.select("source", "row_id", "coverage")
    return fill(rows, "coverage", "source", "row_id").select("source", "row_id", "coverage")


def clean_holder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy master holder names with whitespace runs collapsed and ends trimmed."""
    m = Tables(spark, data_dir).policy_master
    return m.select("policy_no", "holder", collapse_spaces("holder").alias("clean"))


def digits_only_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy master holder documents reduced to their digits."""
    m = Tables(spark, data_dir).policy_master
    return m.select("policy_no", "holder_doc", digits_only("holder_doc").alias("digits"))


def split_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposal rows split into processed and remaining by their typed status; both sides written."""
    flagged = flag_processed(Tables(spark, data_dir).ledger("proposals"), "status")
    out_dir = f"{sinks.run_folder(spark, data_dir)}/proposals_by_status"
    sinks.publish_table(flagged.where(F.col("processed")), f"{out_dir}/processed")
    sinks.publish_table(flagged.where(~F.col("processed")), f"{out_dir}/remaining")
    return flagged.select("source", "row_id", "processed")


def record_findings(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Assignment reserves that are not digits, logged with their cell addresses.

    The findings log is partitioned by run and rule; a rerun replaces its own
    partition and a run without findings writes nothing.
    """
    rows = Tables(spark, data_dir).ledger("assignments", period.cutoff)
    bad = ~F.coalesce(F.translate(F.col("reserve"), ",.", "").rlike(r"^[0-9]+\z"), F.lit(False))
    findings = rows.where(bad).select(
        F.lit(period.tag).alias("run_id"), F.lit("reserve_digits").alias("rule"), "source", "row_id",
        cell_address(CELL_POSITIONS["reserve"]).alias("cell"))
    log = f"{sinks.run_folder(spark, data_dir)}/findings"
    return append_findings(findings, log, period.tag, "reserve_digits")


def voucher_gap_run(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Missing payment voucher numbers of the month folded into the next sequence state, written as a new version."""
    t = Tables(spark, data_dir)
    used = _used_vouchers(t.ledger("payments"), period)
    earlier = earlier_states(spark, data_dir, "payments", period)
    state = S.payment_gaps_state(used, t.voucher_register, earlier, "payments", period.cutoff)
    return _write_state(spark, data_dir, state, "payments", period)


def objection_voucher_gaps(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """Missing objection voucher numbers of the month, and the new bounds; the next state is written."""
    t = Tables(spark, data_dir)
    used = _used_vouchers(t.ledger("objections", period.cutoff), period)
    earlier = earlier_states(spark, data_dir, "objections", period)
    found, bounds = S.newly_used_gaps(used, t.voucher_register, earlier, "objections", period.cutoff)
    state = S.objection_state_rows(found, bounds, used, earlier, "objections", period.cutoff)
    _write_state(spark, data_dir, state, "objections", period)
    g = found.select("series_id", F.lit("gap").alias("kind"), F.col("voucher_no").cast("long"),
                     F.lit(None).cast("long").alias("first_no"), F.lit(None).cast("long").alias("last_no"))
    b = bounds.select("series_id", F.lit("bounds").alias("kind"), F.lit(None).cast("long").alias("voucher_no"),
                      F.col("first_no").cast("long"), F.col("last_no").cast("long"))
    return g.unionByName(b)


def _used_vouchers(rows: DataFrame, period: AuditPeriod) -> DataFrame:
    return rows.where(filter_month(P.parse_date("movement_date"), period.cutoff)).select(P.parse_long("voucher_no").alias("voucher_no")).where(
        F.col("voucher_no").isNotNull()).distinct()


def earlier_states(spark: SparkSession, data_dir: str, ledger: str, period: AuditPeriod) -> DataFrame:
    """The ledger's sequence states from before the cutoff: what earlier runs wrote, and the input table for other dates.

    Later versions are never read, so an old month can be run again after newer ones.
    """
    before = (F.col("ledger") == ledger) & (F.col("as_of") < F.lit(period.cutoff))
    first = Tables(spark, data_dir).voucher_state.where(before)
    try:
        written = spark.read.schema(first.schema).parquet(f"{sinks.run_folder(spark, data_dir)}/voucher_state").where(before)
    except AnalysisException:  # no run has written a state yet
        return first
    return first.join(written.select("as_of").distinct(), "as_of", "left_anti").unionByName(written)


def _write_state(spark: SparkSession, data_dir: str, state: DataFrame, ledger: str, period: AuditPeriod) -> DataFrame:
    """Writes the state as the cutoff's version; other versions stay."""
    path = f"{sinks.run_folder(spark, data_dir)}/voucher_state"
    sinks.overwrite_partitions(state, path, ["ledger", "as_of"])
    written = spark.read.schema(state.schema).parquet(path)
    return written.where((F.col("ledger") == ledger) & (F.col("as_of") == F.lit(period.cutoff))).select(*state.columns)


def append_history(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """The filing history after adding the current proposal batch for the run year."""
    t = Tables(spark, data_dir)
    batch = _proposal_keys(t).select("filing_id", "amount", "key", F.col("source").alias("batch"))
    path = f"{sinks.run_folder(spark, data_dir)}/filing_history"
    return append(t.filing_history, batch, path, period.run_year)


def stage_ledger(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """The payments of the period stacked from every extract file into one published table.

    Rows need a claim number and a movement date inside the period (both ends
    included); repeated business rows from different files are all kept. The table is partitioned by
    month, so readers of a shorter period (``operators.staging.read_period``) open only its files.
    """
    raw = spark.read.schema(LEDGER_SCHEMA).parquet(table_path(data_dir, "ledger_rows"))
    payments = raw.where(F.col("ledger") == "payments")
    staged = stage([payments], payments.columns, "claim_no", "movement_date", period.year_start, period.cutoff).select(
        "source", "row_id", "claim_no", "filing_id", "policy_no", "line", "amount", "movement_day")
    path = f"{sinks.run_folder(spark, data_dir)}/staged/payments"
    return sinks.publish_table(with_month(staged), path, ["movement_month"]).select(*staged.columns)


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as pipe-delimited text with day-first dates and comma-decimal amounts; files written."""
    rows = Tables(spark, data_dir).ledger("payments")
    fields = delimited_fields(rows, {
        "claim_no": F.col("claim_no"),
        "filing_id": F.col("filing_id"),
        "policy_no": F.col("policy_no"),
        "movement_date": F.date_format(P.parse_date("movement_date"), "dd/MM/yyyy"),
        "amount": number_text(P.parse_amount("amount"), 2, ",", ""),
    })
    write_delimited(fields.drop("source", "row_id"), f"{sinks.run_folder(spark, data_dir)}/exports/payments", "|")
    return fields.select("source", "row_id", F.concat_ws("|", *fields.columns[2:]).alias("text"))
