"""Set-based operators on small hand-built tables, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.operators import duplicates as D
from ledgerwatch.operators import reconcile as C
from ledgerwatch.operators import reports as A
from ledgerwatch.operators import sequences as S
from ledgerwatch.operators.lookups import apply_exemptions
from ledgerwatch.operators.staging import fill_down


def test_dependency_first_value(spark):
    df = spark.createDataFrame(
        [("f", 0, "C1", "A"), ("f", 1, "C1", "B"), ("f", 2, "C1", "A"), ("f", 3, "C2", "X"), ("f", 4, "C2", "X"),
         ("g", 0, None, None), ("g", 1, None, "Y")],
        "source string, row_id long, claim string, cov string")
    out = sorted((r.row_id, r.source, r.differs) for r in D.check_dependency(df, "claim", "cov", ["source", "row_id"])
                 .collect())
    assert out == [(0, "f", False), (0, "g", False), (1, "f", True), (1, "g", True), (2, "f", False)]


def test_exemption_modes(spark):
    found = spark.createDataFrame([("f", 0, "a", "b"), ("f", 1, "c", "d")], "source string, row_id long, k1 string, k2 string")
    ex = spark.createDataFrame([("a", None), (None, "zz")], "key_1 string, key_2 string")
    keys = [F.col("k1"), F.col("k2")]
    assert [r.row_id for r in apply_exemptions(found, ex, keys, "any").collect()] == [1]
    assert sorted(r.row_id for r in apply_exemptions(found, ex, keys, "all").collect()) == [0, 1]


def test_multi_key_duplicates_needs_every_key(spark):
    rows = [("f", 0, "1", "a"), ("f", 1, "1", "a"), ("f", 2, "1", "b"), ("g", 0, None, None), ("g", 1, None, None)]
    df = spark.createDataFrame(rows, "source string, row_id long, x string, y string")
    got = D.multi_key_duplicates(df, keys=[("x",), ("x", "y")])
    assert sorted((r.source, r.row_id) for r in got.collect()) == [("f", 0), ("f", 1), ("g", 0), ("g", 1)]


def test_missing_from_skips_comments(spark):
    feed = spark.createDataFrame([("s1", " 123 "), ("s1", "see note"), ("s2", "456"), ("s2", "456")],
                                 "sheet string, k string")
    ledger = spark.createDataFrame([("456",)], "claim string")
    keep = feed.where(F.trim("k").rlike(r"^[0-9]+\z"))
    out = C.missing_from(keep, F.trim("k"), ledger, F.col("claim"), ["sheet"], "claim_key")
    assert [(r.sheet, r.claim_key) for r in out.collect()] == [("s1", "123")]


def test_snapshot_diff_changed_reserve(spark):
    cur = spark.createDataFrame([("1", None, "100"), ("2", "x", "5"), ("2", "x", "5")], "c string, f string, r string")
    prev = spark.createDataFrame([("1", None, "90"), ("2", "x", "5")], "c string, f string, r string")
    out = sorted(tuple(r) for r in C.snapshot_diff(cur, prev, ["c", "f", "r"]).collect())
    assert out == [("current", "1", None, "100"), ("previous", "1", None, "90")]
    assert C.snapshot_diff(cur, cur, ["c", "f", "r"]).count() == 0


def test_count_in_history(spark):
    rows = spark.createDataFrame([("p", 0, "2024X", 2024), ("p", 1, "2025Y", 2025), ("p", 2, "abcd", None)],
                                 "source string, row_id long, v string, y int")
    hist = spark.createDataFrame([(2023, "2024X"), (2024, "2024X"), (2025, "2024X"), (2025, "2025Y")],
                                 "year int, v string")
    out = C.count_in_history(rows, hist, F.col("v"), F.col("v"), F.col("y"), 2025, "n")
    assert sorted((r.row_id, r.n) for r in out.collect()) == [(0, 2), (1, 0), (2, None)]


def test_payment_sequence_example(spark):
    state = spark.createDataFrame(
        [(1, "payments", dt.date(2025, 5, 31), None, 90, 100), (1, "payments", dt.date(2025, 5, 31), 97, None, None),
         (1, "payments", dt.date(2025, 5, 31), 98, None, None)],
        "series_id long, ledger string, as_of date, pending_no long, first_no long, last_no long")
    register = spark.createDataFrame([(n, 1, "RED PROVEEDORES " if n == 104 else "pagos") for n in range(101, 106)],
                                     "voucher_no long, series_id long, owner string")
    used = spark.createDataFrame([(98,), (101,), (103,), (105,)], "voucher_no long")
    out = S.payment_gaps_state(used, register, state, "payments", dt.date(2025, 6, 30)).collect()
    assert sorted(r.pending_no for r in out if r.pending_no is not None) == [97, 102]
    assert [(r.first_no, r.last_no) for r in out if r.last_no is not None] == [(101, 105)]


def test_unused_numbers_in_blocks(spark):
    ranges = spark.createDataFrame([(1, 5, 25_004), (2, 10, 9)], "s long, a long, b long")
    nothing = spark.createDataFrame([], "voucher_no long")
    out = S.unused_numbers(ranges, "a", "b", nothing, "n")
    agg = out.groupBy("s").agg(F.count("n"), F.min("n"), F.max("n"), F.count_distinct("n")).collect()
    assert [tuple(r) for r in agg] == [(1, 25_000, 5, 25_004, 25_000)]


def test_unused_numbers_between_used_ones(spark):
    ranges = spark.createDataFrame([(1, 9_998, 20_003), (2, 3, 6)], "s long, a long, b long")
    kept = {(1, 9_998), (1, 10_000), (1, 15_000), (1, 20_003), (2, 5)}
    used = [n for n in range(9_000, 21_000) if (1, n) not in kept] + [3, 4, 6, 6]
    out = S.unused_numbers(ranges, "a", "b", spark.createDataFrame([(n,) for n in used], "voucher_no long"), "n")
    assert {tuple(r) for r in out.select("s", "n").collect()} == kept


def test_unused_numbers_over_several_tasks(spark):
    one = spark.createDataFrame([(1, 300_000)], "a long, b long").coalesce(1)
    nothing = spark.createDataFrame([], "voucher_no long")
    assert S.unused_numbers(one, "a", "b", nothing, "n").select(F.spark_partition_id()).distinct().count() > 1


def test_carryover_needs_every_key_but_not_on_one_row(spark):
    cols = "source string, row_id long, x string, y string"
    current = spark.createDataFrame([("f", 0, "1", "a"), ("f", 1, "1", "c"), ("f", 2, None, "b"), ("f", 2, "1", "b")], cols)
    prior = spark.createDataFrame([("p", 0, "1", "b"), ("p", 1, "2", "a")], cols)
    got = D.carryover_duplicates(current, prior, keys=[("x",), ("y",)])
    assert sorted((r.row_id, r.x, r.y) for r in got.collect()) == [(0, "1", "a"), (2, "1", "b")]


def test_duplicate_keys_take_three_shuffles(spark):
    rows = spark.range(100).select(F.lit("f").alias("source"), F.col("id").alias("row_id"), *[
        (F.col("id") % n).cast("string").alias(c) for n, c in enumerate(sorted({c for k in D.DUPLICATE_KEYS for c in k}), 2)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = D.multi_key_duplicates(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= 3


def test_monthly_matrix_totals_truncated_cells(spark):
    df = spark.createDataFrame([("A", 1, "1.9"), ("B", 1, "1.9"), ("B", 2, None)], "line string, m int, v string")
    rep = A.monthly_matrix(df, F.col("line"), F.col("m"), F.sum(F.col("v").cast("decimal(18,2)")).cast("long"))
    rows = {r.line: (r.is_total, r.enero, r.febrero) for r in rep.collect()}
    assert rows == {"A": (False, 1, 0), "B": (False, 1, 0), "TOTAL": (True, 2, 0)}


def test_sum_measures_rollup(spark):
    df = spark.createDataFrame([("A", Decimal("1.10")), ("A", Decimal("2.00")), ("B", Decimal("3.00"))],
                               "line string, v decimal(18,2)")
    out = {(r.line, r.is_total): r.v for r in A.sum_measures(df, F.col("line"), {"v": F.col("v")}).collect()}
    assert out == {("A", False): Decimal("3.10"), ("B", False): Decimal("3.00"), (None, True): Decimal("6.10")}


def test_fill_down_overwrites_after_seed(spark):
    df = spark.createDataFrame([("f", 0, None), ("f", 1, "A"), ("f", 2, None), ("f", 3, "B"), ("g", 0, None)],
                               "source string, row_id long, cov string")
    out = sorted((r.source, r.row_id, r.cov) for r in fill_down(df, "cov", "source", "row_id").collect())
    assert out == [("f", 0, None), ("f", 1, "A"), ("f", 2, "A"), ("f", 3, "A"), ("g", 0, None)]


def test_group_assertions(spark):
    df = spark.createDataFrame([(1, "9", "A", "A"), (1, "2", "B", "A"), (1, "2", "B", "A"), (2, "2", "", "Z"),
                                (2, "2", None, "Z")], "c long, role string, tax string, own string")
    out = {r.c: (r.has_principal, r.repeated_tax_id, r.own_id_present)
           for r in A.group_assertions(df, "c", F.col("role") == "9", F.col("tax"), F.col("own")).collect()}
    assert out == {1: (True, True, True), 2: (False, False, False)}


def test_stage_stacks_conforms_and_filters(spark):
    from ledgerwatch.operators.staging import stage

    a = spark.createDataFrame([("1", "2025-01-05 00:00:00"), (None, "2025-01-06"), ("2", "bad")], "c0 string, c1 string")
    b = spark.createDataFrame([("3", "31/01/2025", "x"), ("1", "5/1/2025", "y"), ("4", "2024-12-31", "z")],
                              "k string, d string, extra string")
    out = stage([a, b], ["claim", "when"], "claim", "when", dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    got = sorted((r.claim, r.movement_day) for r in out.collect())
    assert got == [("1", dt.date(2025, 1, 5)), ("1", dt.date(2025, 1, 5)), ("3", dt.date(2025, 1, 31))]
    by_name = stage([a.toDF("claim", "when"), b.toDF("claim", "when", "extra")], [], "claim", "when",
                    dt.date(2025, 1, 1), dt.date(2025, 1, 31), by_name=True)
    assert by_name.count() == 3 and "extra" in by_name.columns
