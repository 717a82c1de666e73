"""Physical plans: no per-row Python, pushed-down ledger filters, one ledger scan per rule suite."""

import pytest

from ledgerwatch.operators.engine import failure_counts
from ledgerwatch.plans import audits, checks, jobs
from ledgerwatch.plans.period import JUNE_2025
from ledgerwatch.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(checks.CHECKS))
def test_checks_stay_in_the_jvm(spark, data_root, name):
    plan = plan_text(getattr(checks, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(ledger)" in plan and "EqualTo(ledger," in plan


@pytest.mark.parametrize("job", [jobs.multi_key_duplicates, jobs.check_dependency, jobs.count_in_history,
                                 jobs.fill_down, jobs.occurrence_count, jobs.reconcile_proposals,
                                 jobs.snapshot_diff, jobs.objections_monthly_count])
def test_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan


@pytest.mark.parametrize("ledger", audits.LEDGERS)
def test_rule_suite_scans_its_ledger_once(spark, data_root, ledger):
    t = Tables(spark, f"{data_root}/sf0.001")
    df, rules = audits.suite(t, ledger, JUNE_2025)
    plan = plan_text(failure_counts(df, rules))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "ledger_rows.parquet" in line]
    row_scans = [line for line in scans if "[ledger#" in line or ",ledger#" in line]
    # one scan reads the ledger's rows; any other reads only a key column to find hot keys
    assert len(row_scans) == 1
    assert all(line.count("#") <= 2 for line in scans if line not in row_scans)
    assert len(rules) >= 5
