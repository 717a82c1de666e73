"""Reconciliations between a ledger and another source.

Anti joins find what one side lacks, one aggregate over both sides finds
snapshot changes, a left join for report amounts and an aggregate-then-join
for history counts (the history is counted once per id and year, never scanned
per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.operators.skew import hot_keys, salted_join


def missing_from(feed: DataFrame, feed_key: Column, ledger: DataFrame, ledger_key: Column,
                 keep: Sequence[str], key_name: str = "key") -> DataFrame:
    """Distinct feed rows (``keep`` columns and the key as ``key_name``) whose key the ledger lacks."""
    keys = ledger.select(ledger_key.alias("__ledger_key")).where(F.col("__ledger_key").isNotNull()).distinct()
    rows = feed.select(*keep, feed_key.alias(key_name)).distinct()
    return rows.join(keys, F.col(key_name) == F.col("__ledger_key"), "left_anti")


def snapshot_diff(current: DataFrame, previous: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples present on one side only, tagged ``current`` or ``previous``.

    Nulls are equal and repeated tuples count once. Both sides are grouped together, so a tuple is
    combined where it is read and shuffled once.
    """
    sides = current.select(*cols, F.lit(1).alias("__side")).union(previous.select(*cols, F.lit(2).alias("__side")))
    seen = sides.groupBy(*cols).agg(F.bit_or("__side").alias("__seen")).where(F.col("__seen") != 3)
    return seen.select(F.when(F.col("__seen") == 1, "current").otherwise("previous").alias("side"), *cols)


def reconcile_amounts(rows: DataFrame, report: DataFrame, key: Column, report_key: Column,
                      amount: str) -> DataFrame:
    """Each row with every matching report row (or none): approved, settled, difference, amount_ok.

    Report amounts that are missing or unparsable count 0. ``amount_ok`` is
    whether the row's amount and the approved amount agree in whole units,
    truncated toward zero.
    """
    rep = report.select(report_key.alias("__rep_key"), "approved", "settled").withColumnsRenamed(
        {"approved": "__approved", "settled": "__settled"})
    joined = rows.join(rep, key == F.col("__rep_key"), "left")
    approved = P.amount_or_zero("__approved")
    settled = P.amount_or_zero("__settled")
    return joined.withColumns({
        "approved": approved,
        "settled": settled,
        "difference": (approved - settled).cast(P.MONEY),
        "amount_ok": P.amount_or_zero(amount).cast("long") == approved.cast("long"),
    }).drop("__rep_key", "__approved", "__settled")


def count_in_history(rows: DataFrame, history: DataFrame, value: Column, history_value: Column,
                     id_year: Column, run_year: int, name: str,
                     identity: Sequence[str] = ("source", "row_id"), base: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: history rows from the id's year to ``run_year`` with the same value.

    0 for ids of the run year, null where the id year is unknown. History is
    grouped to one count per value and year before the join. Hot values are
    counted on ``base`` (the rows before earlier joins) when given.
    """
    hist = history.groupBy(history_value.alias("__h_value"), F.col("year").alias("__h_year")).agg(
        F.count(F.lit(1)).alias("__h_count"))
    wanted = rows.select(value.alias("__value"), id_year.alias("__year")).where(
        F.col("__value").isNotNull() & (F.col("__year") < run_year)).distinct()
    sums = (
        wanted.join(hist, (F.col("__value") == F.col("__h_value"))
                    & (F.col("__h_year") >= F.col("__year")) & (F.col("__h_year") <= run_year))
        .groupBy("__value", "__year").agg(F.sum("__h_count").alias("__sum"))
    )
    keyed = rows.withColumns({"__value_r": value, "__year_r": id_year})
    hot = hot_keys(base if base is not None else rows, value)
    out = salted_join(keyed, sums, F.col("__value_r"), "__value", "left", hot, identity,
                      extra=F.col("__year_r") == F.col("__year"))
    result = (
        F.when(F.col("__year_r").isNull(), F.lit(None).cast("long"))
        .when(F.col("__year_r") >= run_year, F.lit(0).cast("long"))
        .otherwise(F.coalesce(F.col("__sum"), F.lit(0)).cast("long"))
    )
    return out.withColumn(name, result).drop("__value_r", "__year_r", "__value", "__year", "__sum")
