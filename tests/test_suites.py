"""One-pass rule suites against each check run on its own (brute force)."""

import pytest
from ledgerwatch.operators.engine import failure_counts, run_rules
from ledgerwatch.plans import audits
from ledgerwatch.plans.checks import CHECKS
from ledgerwatch.plans.period import JUNE_2025
from ledgerwatch.sources.tables import Tables


@pytest.mark.parametrize("ledger", audits.LEDGERS)
def test_suite_matches_single_checks(spark, data_root, ledger):
    folder = f"{data_root}/odd"
    t = Tables(spark, folder)
    df, rules = audits.suite(t, ledger, JUNE_2025)
    counts = {r.rule: r.failures for r in failure_counts(df, rules).collect()}
    found: dict[str, list] = {}
    for r in run_rules(df, rules).select("rule", "source", "row_id").collect():
        found.setdefault(r.rule, []).append((r.source, r.row_id))
    for check in CHECKS.values():
        if check.ledger != ledger:
            continue
        _, rule = check.build(t, JUNE_2025, check.rows(t, JUNE_2025))
        alone = sorted((r.source, r.row_id) for r in check.run(spark, folder).select("source", "row_id").collect())
        assert counts[rule.name] == len(alone), check.name
        assert sorted(found.get(rule.name, [])) == alone, check.name


def test_failure_counts_cover_every_rule(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = audits.rule_failure_counts(spark, folder).collect()
    t = Tables(spark, folder)
    rules = {(ledger, rule.name) for ledger in audits.LEDGERS for rule in audits.suite(t, ledger, JUNE_2025)[1]}
    assert len(rules) > len(CHECKS) and sorted((r.ledger, r.rule) for r in out) == sorted(rules)
    assert all(r.failures <= r.rows_checked for r in out)
