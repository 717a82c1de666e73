"""Row rules on hand-written passing, failing, null and boundary rows."""

from pyspark.sql import functions as F

from ledgerwatch.operators import rules as R
from ledgerwatch.operators.engine import failing_rows, failure_counts, run_rules


def ledger(spark, rows, cols):
    schema = ", ".join(["source string", "row_id long"] + [f"{c} string" for c in cols])
    return spark.createDataFrame([("f.xlsx", i, *r) for i, r in enumerate(rows)], schema)


def failing_ids(df, rule):
    return sorted(r.row_id for r in failing_rows(df, rule).collect())


def test_digits_ignoring_separators(spark):
    df = ledger(spark, [("1.234,50",), ("-5",), (None,), ("1234",)], ["amount"])
    assert failing_ids(df, R.check_digits("amount", ",.")) == [1, 2]
    assert failing_ids(df, R.check_digits("amount", ";.")) == [0, 1, 2]


def test_clean_text(spark):
    # made-up holder names for the test
    df = ledger(spark, [("PEÑA",), ("JOSÉ",), ("ANA ",), ("S.A.",), (None,), ("ANA  MARIA",), ("ANA MARIA",)],
                ["holder"])
    assert failing_ids(df, R.check_clean_text("holder")) == [1, 2, 3, 5]


def test_share_format(spark):
    df = ledger(spark, [("0.5",), ("30%;20%",), ("0.125",), ("1",), (None,), (" 0.40 ",), ("30%",)], ["s"])
    assert failing_ids(df, R.check_share_format("s")) == [2, 3, 6]


def test_date_order_equal_dates_pass_and_null_fails(spark):
    df = ledger(spark, [("2024-01-01", "2024-01-01"), ("2024-01-02", "2024-01-01"), (None, "2024-01-01"),
                        ("1/1/2024", "2024-01-05 00:00:00")], ["a", "b"])
    assert failing_ids(df, R.check_date_order("a", "<=", "b")) == [1, 2]


def test_elapsed_boundaries(spark):
    # 730 and 731 days after 2020-01-01
    df = ledger(spark, [("2020-01-01", "2021-12-31"), ("2020-01-01", "2022-01-01"), (None, "2022-01-01"),
                        ("2022-01-01", "2020-01-01")], ["start", "end"])
    assert failing_ids(df, R.check_max_elapsed("start", "end")) == [1]
    scoped = R.check_min_elapsed("start", "end", F.lit(True))
    assert failing_ids(df, scoped) == [0, 3]


def test_code_consistency_and_composed_id(spark):
    df = ledger(spark, [("3400001", "3400009", "334", "9"), ("3500001", "3400009", "334", "9"),
                        ("77", "3100009", "334", "77"), (None, "3400009", "334", "1")],
                ["claim", "policy", "line_code", "doc"])
    assert failing_ids(df, R.check_code_consistency("claim", "policy", "line_code", "doc")) == [1, 3]
    ids = ledger(spark, [("12305032024", "123", "2024-03-05"), ("12305032024", "123", "2024-03-06"),
                         ("12305032024", None, "2024-03-05")], ["id", "doc", "d"])
    assert failing_ids(ids, R.check_composed_id("id", "doc", "d")) == [1, 2]


def test_money_rules(spark):
    df = ledger(spark, [("1000", "0.6", "600"), ("1000.005", "1", "1000"), ("1.000,00", "0,6", "600"),
                        ("100", "0.333", "33.30"), (None, "1", "0")], ["total", "share", "lead"])
    assert failing_ids(df, R.check_lead_amount("total", "share", "lead")) == [1, 2, 4]


def test_engine_findings_and_counts(spark):
    df = ledger(spark, [("SI", "X"), ("NO", None), ("SI", None), (None, "X")], ["flag", "done"])
    rules = [R.check_compliance_flags("flag", "done", name="aml"), R.check_empty("done", name="done_empty")]
    f = run_rules(df, rules)
    got = sorted((r.rule, r.row_id) for r in f.collect())
    assert got == [("aml", 2), ("aml", 3), ("done_empty", 0), ("done_empty", 3)]
    counts = {r.rule: (r.failures, r.rows_checked) for r in failure_counts(df, rules).collect()}
    assert counts == {"aml": (2, 4), "done_empty": (2, 4)}
    assert f.where("rule = 'aml' AND row_id = 3").first().cells == [None, "X"]


def test_findings_and_valid_rows_partition_the_input(spark):
    df = ledger(spark, [("1",), ("x",), (None,), ("22",)], ["v"])
    rule = R.check_digits("v")
    bad = failing_rows(df, rule)
    good = df.where(F.coalesce(rule.valid, F.lit(False)))
    assert bad.count() + good.count() == df.count()
    assert bad.join(good, ["source", "row_id"]).count() == 0


def test_prefix_lookup(spark):
    df = ledger(spark, [("3100001",), ("3500002",), ("3600003",), (None,), (" 310",)], ["policy"])
    prefixes = spark.createDataFrame([("31",), ("35",)], "value string")
    assert failing_ids(df, R.check_prefix("policy", prefixes)) == [2, 3, 4]


def test_empty_prefix_admits_every_value(spark):
    df = ledger(spark, [("3100001",), ("9",), (None,)], ["policy"])
    prefixes = spark.createDataFrame([("",), ("31",)], "value string")
    assert failing_ids(df, R.check_prefix("policy", prefixes)) == [2]
