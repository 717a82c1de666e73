"""Jobs whose results build on earlier months or batches: the voucher backlog and the cumulative proposals file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.operators.reconcile import reconcile_amounts
from ledgerwatch.operators.rules import DIGITS
from ledgerwatch.operators.skew import hot_keys, salted_join
from ledgerwatch.plans.jobs import append_history, voucher_gap_run
from ledgerwatch.plans.period import JUNE_2025, AuditPeriod, month_end, shift_months
from ledgerwatch.sources import sinks
from ledgerwatch.sources.audit_report import batch_date_of, load_audit_report
from ledgerwatch.sources.tables import Tables

BATCH_ORDER = ["undated", "batch_day", "source"]


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def voucher_fates(register: DataFrame, payments: DataFrame) -> DataFrame:
    """(series_id, voucher_no, issued, missing, cleared) per register number; issued and cleared are months.

    A number is missing if the month it was issued in does not use it, unless the provider network owns it.
    The first later month that uses a missing number clears it.
    """
    used = payments.select(P.parse_long("voucher_no").alias("voucher_no"), month_of(P.parse_date("movement_date")).alias("used")).where(
        "voucher_no is not null and used is not null").distinct()
    numbers = register.where("issued is not null").select("series_id", "voucher_no", "owner", month_of(F.col("issued")).alias("issued"))
    in_time = F.coalesce(F.bool_or(F.col("used") == F.col("issued")), F.lit(False))
    network = F.coalesce(F.upper(F.trim("owner")) == "RED PROVEEDORES", F.lit(False))
    fates = numbers.join(used, "voucher_no", "left").groupBy("series_id", "voucher_no", "issued", network.alias("network")).agg(
        in_time.alias("in_time"), F.min(F.when(F.col("used") > F.col("issued"), F.col("used"))).alias("later"))
    missing = ~F.col("in_time") & ~F.col("network")
    return fates.select("series_id", "voucher_no", "issued", missing.alias("missing"), F.when(missing, F.col("later")).alias("cleared"))


def write_backlog_state(fates: DataFrame, path: str, first: Column, last: dt.date) -> None:
    """Writes the numbers pending at the end of each month from ``first`` to ``last``, one partition per month.

    Each month also gets a row without a number, so that its partition is replaced when nothing is pending.
    """
    until = F.least(F.coalesce(F.add_months("cleared", -1), F.lit(last)), F.lit(last))
    since = F.greatest("issued", first)
    pending = fates.where(F.col("missing") & (since <= until)).select(
        "series_id", "voucher_no", F.explode(F.sequence(since, until, F.expr("interval 1 month"))).alias("month"))
    months = fates.agg(F.coalesce(first, F.min("issued")).alias("first")).where(F.col("first") <= F.lit(last)).select(
        F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    sinks.overwrite_partitions(pending.unionByName(months, allowMissingColumns=True).hint("rebalance", "month"), path, ["month"])


def voucher_backlog(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025, only_month: bool = False) -> DataFrame:
    """Payment vouchers expected, missing, cleared and still pending, per voucher book and month.

    The pending numbers are written as each month's state up to the period's month; with ``only_month``
    that month's state alone is replaced.
    """
    t = Tables(spark, data_dir)
    out_dir = sinks.run_folder(spark, data_dir)
    fates = sinks.publish_table(voucher_fates(t.voucher_register, t.ledger("payments")), f"{out_dir}/work/voucher_fates")
    write_backlog_state(fates, f"{out_dir}/voucher_backlog",
                        F.lit(period.month_start if only_month else None).cast("date"), period.month_start)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def event(month: str, expected: Column, missing: Column, cleared: Column) -> Column:
        return F.struct(F.col(month).alias("month"), expected.alias("expected"), missing.alias("missing"), cleared.alias("cleared"))
    events = F.array(event("issued", one, F.col("missing").cast("long"), none), event("cleared", none, none, one))
    months = fates.select("series_id", F.inline(events)).where("month is not null").groupBy("series_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("expected", "missing", "cleared")])
    so_far = Window.partitionBy("series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("pending", F.sum(F.col("missing") - F.col("cleared")).over(so_far))


def add_cumulative_count(rows: DataFrame, value: str, history: DataFrame, run_year: int, name: str) -> DataFrame:
    """Adds how often the row's value occurs in its batch and, for ids of earlier years, before it.

    Before it are the rows of earlier batches and the history from the id's year on, where " -" is removed
    from the stored values. Both are counted per value and batch or year first, so a value that many
    rows share is a few rows here.
    """
    def stored(c: str) -> Column:
        return F.replace(F.col(c), F.lit(" -"), F.lit(""))

    def seen(key: Column, own: int, entered: int) -> Column:
        return F.struct(key.alias("value"), F.lit(own).alias("own"), F.lit(entered).alias("entered"))
    before = Window.partitionBy("value").orderBy(*BATCH_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    batches = rows.where(F.col(value).isNotNull()).select(
        *BATCH_ORDER, F.inline(F.array(seen(F.col(value), 1, 0), seen(stored(value), 0, 1)))).groupBy("value", *BATCH_ORDER).agg(
        F.sum("own").alias("own"), F.sum("entered").alias("entered")).withColumn("before", F.coalesce(F.sum("entered").over(before), F.lit(0)))
    head = F.substring("value", 1, 4)
    year = F.when(head.rlike(DIGITS) & (F.length(head) == 4), head.cast("int"))
    batches = batches.where("own > 0").select("value", F.col("source").alias("batch"), "own", "before", year.alias("id_year"))
    past = history.where(F.col("year") <= run_year).groupBy(stored(value).alias("value"), "year").agg(F.count("*").alias("n"))
    past = batches.where(F.col("id_year") < run_year).select("value", "id_year").distinct().join(past, "value").where(
        "year >= id_year").groupBy("value").agg(F.sum("n").alias("past"))
    earlier = F.when(F.col("id_year") < run_year, F.col("before") + F.coalesce("past", F.lit(0))).otherwise(0)
    counts = batches.join(past, "value", "left").select("value", "batch", (F.col("own") + earlier).cast("long").alias(name))
    found = salted_join(rows, counts, F.col(value), "value", "left", hot_keys(rows, F.col(value)), ["source", "row_id"],
                        extra=F.col("source") == F.col("batch")).drop("value", "batch")
    return found.withColumn(name, F.coalesce(name, F.lit(0).cast("long")))


def cumulative_proposals(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """All proposal batches checked against the audit report and everything paid before them.

    Batches follow by the date in their file name, then by name, undated ones last. Each is written to the
    cumulative result and to the run year's history as a partition of its own, so a retry replaces it.
    """
    t = Tables(spark, data_dir)
    rows = t.ledger("proposals").where("filing_id is not null").select(
        "source", "row_id", "filing_id", "amount", F.concat_ws(" ", "filing_id", "amount").alias("key"),
        batch_date_of(F.col("source")).alias("batch_date"))
    rows = rows.withColumn("key", F.when(F.col("amount").isNotNull(), F.col("key"))).withColumn(
        "batch_day", F.try_to_date("batch_date", "dd/MM/yyyy")).withColumn("undated", F.col("batch_day").isNull())
    rows = add_cumulative_count(rows, "filing_id", t.filing_history, period.run_year, "id_count")
    rows = add_cumulative_count(rows, "key", t.filing_history, period.run_year, "key_count")

    def digits(c: str) -> Column:
        return F.coalesce(F.translate(c, ",.", "").rlike(DIGITS), F.lit(False))
    key = F.trim("filing_id")
    result = reconcile_amounts(rows, load_audit_report(t.audit_report_raw), key, key, "amount").select(
        "source", "row_id", F.lit(period.run_year).alias("year"), "filing_id", "amount", "key", "settled", "approved", "difference",
        "amount_ok", "id_count", "key_count", digits("filing_id").alias("id_format_ok"), digits("amount").alias("amount_format_ok"),
        "batch_date")
    path = f"{sinks.run_folder(spark, data_dir)}/cumulative_proposals"
    written = result.withColumn("batch", F.col("source"))
    sinks.overwrite_partitions(written.hint("rebalance", "batch"), path, ["batch"])
    append_history(spark, data_dir, period)
    return spark.read.schema(written.schema).parquet(path).select(*result.columns)


def voucher_next_month(spark: SparkSession, data_dir: str, period: AuditPeriod = JUNE_2025) -> DataFrame:
    """The payment voucher states of a month and of the month after it, which starts from the first one's state."""
    after = shift_months(period.month_start, 1)
    states = [voucher_gap_run(spark, data_dir, p) for p in (period, AuditPeriod(month_end(after.year, after.month)))]
    return states[0].unionByName(states[1])
