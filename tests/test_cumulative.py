"""Results that build on earlier months and batches, on small tables that the tests write; all values are made up."""

import datetime as dt
from decimal import Decimal

from ledgerwatch.plans.cumulative import cumulative_proposals, voucher_backlog, voucher_next_month
from ledgerwatch.plans.jobs import voucher_gap_run
from ledgerwatch.plans.period import AuditPeriod
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import LEDGER_SCHEMA

JUNE = dt.date(2025, 6, 30)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def write_ledger(spark, folder, ledger, rows):
    cells = [{"sheet": "s", "extract_date": JUNE, "ledger": ledger, "row_id": i} | r for i, r in enumerate(rows)]
    write(spark, folder, "ledger_rows", [tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in cells], LEDGER_SCHEMA)


def month(n):
    return dt.date(2025, n, 1)


def test_voucher_backlog(spark, tmp_path):
    register = [(1, 7, dt.date(2025, 4, 3), "PAGOS"), (2, 7, dt.date(2025, 4, 9), None), (3, 7, dt.date(2025, 4, 9), " red proveedores"),
                (4, 7, dt.date(2025, 5, 9), "PAGOS"), (5, 8, dt.date(2025, 5, 9), "PAGOS"), (6, 8, None, "PAGOS")]
    write(spark, tmp_path, "voucher_register", register, "voucher_no long, series_id long, issued date, owner string")
    uses = [("1", "2025-04-30 00:00:00"), ("2", "1/3/2025"), ("2", "2025-06-02"), ("2", "30/06/2025"), ("4", "junk"), ("5x", "2025-05-09"),
            ("5", None), ("6", "2025-05-01"), ("99", "2025-05-01")]

    def run(uses, **options):
        write_ledger(spark, tmp_path, "payments", [{"source": "f", "voucher_no": v, "movement_date": d} for v, d in uses])
        got = voucher_backlog(spark, str(tmp_path), **options)
        state = spark.read.parquet(f"{sinks.run_folder(spark, str(tmp_path))}/voucher_backlog").where("voucher_no is not null")
        return ({(r.series_id, r.month): (r.expected, r.missing, r.cleared, r.pending) for r in got.collect()},
                sorted((r.month.month, r.voucher_no) for r in state.collect()))
    counts, state = run(uses)
    assert counts == {(7, month(4)): (3, 1, 0, 1), (7, month(5)): (1, 1, 0, 2), (7, month(6)): (0, 0, 1, 1), (8, month(5)): (1, 1, 0, 1)}
    assert state == [(4, 2), (5, 2), (5, 4), (5, 5), (6, 4), (6, 5)]
    # every number is used in time now, but only May is run again
    _, state = run([("2", "2025-04-09"), ("4", "2025-05-09"), ("5", "2025-05-09")], period=AuditPeriod.of("2025-05-31"), only_month=True)
    assert state == [(4, 2), (5, 1), (6, 4), (6, 5)]


def test_cumulative_proposals(spark, tmp_path):
    old, new, undated = "a (27-05-2025).xlsx", "a (03-06-2025).xlsx", "a.xlsx"
    rows = [(old, "2023111", "5"), (old, "2023111", "6"), (new, "2023111", "5"), (new, "2025222", "1.000,50"), (undated, "2023111", None),
            (old, "2025222", "1.000,50"), (new, "x1", "-5"), (old, "2023 -444", "1"), (undated, "2023444", "1"), (new, None, "1")]
    write_ledger(spark, tmp_path, "proposals", [{"source": s, "filing_id": f, "amount": a} for s, f, a in rows])
    write(spark, tmp_path, "filing_history", [
        (2022, "2023111", "5", "2023111 5", "h"), (2023, "2023111", "5", "2023111 - 5", "h"), (2024, "2023111 -", "9", "2023111 9", "h"),
        (2024, "2025222", "1", "2025222 1", "h")], "year int, filing_id string, amount string, key string, batch string")
    report = [("r (03-06-2025)", 4, None, "RADICADO", "PREFIJO FACTURA", "NUMERO FACTURA", "VALOR APROBADO", "VALOR LIQUIDADO"),
              ("r (03-06-2025)", 5, None, "2025222", "F", "1", "1000.90", "900")]
    write(spark, tmp_path, "audit_report_raw", report, "report_file string, row_no long, " + ", ".join(f"c{i} string" for i in range(6)))
    for _ in range(2):  # a retry changes nothing
        got = {r.row_id: r for r in cumulative_proposals(spark, str(tmp_path)).collect()}
        assert {i: (r.id_count, r.key_count) for i, r in got.items()} == {
            0: (4, 2), 1: (4, 1), 2: (5, 3), 3: (1, 1), 4: (6, 0), 5: (1, 1), 6: (1, 1), 7: (1, 1), 8: (2, 2)}
    assert [got[i].batch_date for i in (0, 2, 4)] == ["27/05/2025", "03/06/2025", None]
    assert (got[3].approved, got[3].settled, got[3].difference, got[3].amount_ok) == (Decimal("1000.90"), 900, Decimal("100.90"), True)
    assert [(got[i].id_format_ok, got[i].amount_format_ok) for i in (3, 4, 6)] == [(True, True), (True, False), (False, False)]
    assert got[4].key is None and got[0].key == "2023111 5" and got[0].year == 2025


def test_each_month_starts_from_the_state_before_it(spark, tmp_path):
    owners = {104: " red proveedores"}
    write(spark, tmp_path, "voucher_register", [(n, 1, owners.get(n, "PAGOS")) for n in range(90, 106)],
          "voucher_no long, series_id long, owner string")
    write(spark, tmp_path, "voucher_state", [
        (1, "payments", dt.date(2025, 5, 31), *v) for v in [(97, None, None), (98, None, None), (None, 90, 100)]],
        "series_id long, ledger string, as_of date, pending_no long, first_no long, last_no long")
    june = [(v, "2025-06-03") for v in ("98", "101", "103", "105", "x")]
    write_ledger(spark, tmp_path, "payments", [{"source": "f", "voucher_no": v, "movement_date": d} for v, d in [*june, ("97", "1/7/2025")]])

    def rows(df):
        return sorted((r.as_of.month, r.pending_no or 0, r.first_no, r.last_no) for r in df.collect())
    both = [(6, 0, 101, 105), (6, 97, None, None), (6, 102, None, None), (7, 0, 101, 105), (7, 102, None, None)]
    assert rows(voucher_next_month(spark, str(tmp_path))) == both
    # June again, after July, starts from May's state; July is then as it was
    assert rows(voucher_gap_run(spark, str(tmp_path))) == both[:3]
    assert rows(voucher_gap_run(spark, str(tmp_path), AuditPeriod.of("2025-07-31"))) == both[3:]
