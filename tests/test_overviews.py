"""Overviews of whole ledgers and the intake stream, on small tables that the tests write; all values are made up."""

import datetime as dt

import pyarrow as pa
import pytest
from test_registers import JUNE, write_rows

from ledgerwatch.operators.staging import read_period, with_month
from ledgerwatch.plans import jobs
from ledgerwatch.sources import sinks


def row(ledger, source, row_id, extract=JUNE, **cells):
    return {"ledger": ledger, "source": source, "row_id": row_id, "extract_date": extract, **cells}


def test_staged_period_skips_files(spark, tmp_path):
    days = [dt.date(2025, m, d) for m in range(1, 7) for d in (1, 15, 28)]
    staged = sinks.publish_table(with_month(spark.createDataFrame([(d,) for d in days], "movement_day date")), f"{tmp_path}/staged", ["movement_month"])
    some = read_period(staged, dt.date(2025, 2, 15), dt.date(2025, 3, 1))
    assert sorted(r.movement_day for r in some.collect()) == [dt.date(2025, 2, 15), dt.date(2025, 2, 28), dt.date(2025, 3, 1)]
    scan = next(x for x in some._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x)
    assert "PartitionFilters: [isnotnull(movement_month" in scan and "GreaterThanOrEqual(movement_day,2025-02-15)" in scan
    assert len(some.inputFiles()) >= 2 and {f.split("movement_month=")[1][:7] for f in some.inputFiles()} >= {"2025-02", "2025-03"}


@pytest.mark.parametrize("report", ["payments_monthly_report", "payments_monthly_count"])
def test_published_report_is_in_order(spark, tmp_path, report):
    write_rows(spark, tmp_path, [row("payments", "f", i, line=x, sent_date="2025-01-01", amount="1") for i, x in enumerate("cabzyx")])
    getattr(jobs, report)(spark, str(tmp_path))
    name = {"payments_monthly_report": "payments_monthly"}.get(report, report)
    files = spark.read.parquet(f"{sinks.run_folder(spark, str(tmp_path))}/reports/{name}").inputFiles()
    lines = [r.line for f in sorted(files) for r in spark.read.parquet(f).collect()]
    assert lines == [*"abcxyz", "TOTAL"]
