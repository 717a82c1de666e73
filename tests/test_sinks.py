"""Writes are idempotent, and results do not depend on how rows are partitioned."""

from pyspark.sql import functions as F

from ledgerwatch.operators import rules as R
from ledgerwatch.operators.engine import failing_rows
from ledgerwatch.plans import jobs
from ledgerwatch.sources.tables import Tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_reruns_change_no_sink(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.record_findings, jobs.append_history, jobs.voucher_gap_run, jobs.stage_ledger,
                jobs.payments_monthly_report, jobs.split_by_status, jobs.objection_voucher_gaps):
        first = rows_of(job(spark, folder))
        second = rows_of(job(spark, folder))
        assert first == second, job.__name__


def test_history_keeps_other_years_and_replaces_the_batch(spark, data_root):
    folder = f"{data_root}/odd"
    t = Tables(spark, folder)
    hist = jobs.append_history(spark, folder)
    batch = t.ledger("proposals").where(F.col("filing_id").isNotNull())
    new_batches = [r.source for r in batch.select("source").distinct().collect()]
    replaced = (F.col("year") == 2025) & F.col("batch").isin(new_batches)
    kept_before = t.filing_history.where(~F.coalesce(replaced, F.lit(False)))
    assert hist.count() == kept_before.count() + batch.count()


def test_findings_survive_repartitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    rows = t.ledger("payments")
    rule = R.check_date_order("loss_date", "<=", "notice_date")
    a = rows_of(failing_rows(rows, rule))
    b = rows_of(failing_rows(rows.repartition(7, "policy_no"), rule))
    assert a == b


def test_duplicates_survive_repartitioning(spark, data_root):
    folder = f"{data_root}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = rows_of(jobs.multi_key_duplicates(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == rows_of(jobs.multi_key_duplicates(spark, folder))


def test_shared_payment_reports_match_single_reports(spark, data_root):
    folder = f"{data_root}/odd"
    reports = jobs.publish_payment_reports(spark, folder)
    single = {"payments_monthly": jobs.payments_monthly_report, "payments_lead_monthly": jobs.payments_lead_monthly,
              "payments_partner_monthly": jobs.payments_partner_monthly,
              "payments_monthly_count": jobs.payments_monthly_count}
    for name, job in single.items():
        assert [tuple(r) for r in reports[name].collect()] == [tuple(r) for r in job(spark, folder).collect()], name
