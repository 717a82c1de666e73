"""Monthly matrices, measure sums, totals and period comparisons.

Reports are computed long (one row per line and month) with map-side partial
aggregation, and widened to the twelve month columns last, over the already
small per-line result. The month columns are fixed, so the schema never
depends on which months the data holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import SPANISH_MONTHS

MONTH_COLUMNS = tuple(m.lower() for m in SPANISH_MONTHS)


def monthly_long(df: DataFrame, row: Column, month: Column, cells: dict[str, Column]) -> DataFrame:
    """One row per line and calendar month (years pooled) with each named aggregate.

    Rows with a null line or month are dropped. Several reports over the same
    rows share this one aggregate, so the ledger is read once for all of them.
    """
    return (
        df.withColumns({"__line": row, "__month": month})
        .where(F.col("__line").isNotNull() & F.col("__month").isNotNull())
        .groupBy(F.col("__line").alias("line"), F.col("__month").alias("month"))
        .agg(*[agg.alias(name) for name, agg in cells.items()])
    )


def widen(long: DataFrame, cell: str, total_label: str = "TOTAL", cell_type: str = "long") -> DataFrame:
    """Line x month matrix of one cell of a :func:`monthly_long` table, with a total row.

    Missing cells are 0. The total row, labelled ``total_label`` with
    ``is_total`` true, sums the cells above it, so cells that were truncated
    or rounded add up as shown.
    """
    wide = long.groupBy("line").agg(*[
        F.coalesce(F.sum(F.when(F.col("month") == i, F.col(cell))), F.lit(0)).cast(cell_type).alias(name)
        for i, name in enumerate(MONTH_COLUMNS, start=1)
    ])
    return with_total_row(wide, "line", MONTH_COLUMNS, total_label)


def monthly_matrix(df: DataFrame, row: Column, month: Column, cell: Column,
                   total_label: str = "TOTAL", cell_type: str = "long") -> DataFrame:
    """Line x month matrix of one aggregate ``cell``, with a total row (see :func:`widen`)."""
    return widen(monthly_long(df, row, month, {"__cell": cell}), "__cell", total_label, cell_type)


def with_total_row(report: DataFrame, row: str, cells: Sequence[str], label: str | None) -> DataFrame:
    """Adds ``is_total`` and one row of column sums labelled ``label``."""
    body = report.select(F.col(row), F.lit(False).alias("is_total"), *[F.col(c) for c in cells])
    total = report.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(report.schema[c].dataType).alias(c) for c in cells])
    total = total.select(F.lit(label).cast("string").alias(row), F.lit(True).alias("is_total"), *cells)
    return body.unionByName(total)


def order_report(report: DataFrame, row: str = "line") -> DataFrame:
    """Lines in ascending order, the total row last."""
    return report.orderBy(F.col("is_total").asc(), F.col(row).asc_nulls_last())


def sum_measures(df: DataFrame, row: Column, measures: dict[str, Column]) -> DataFrame:
    """Sums per line plus one total row (line null, ``is_total`` true), in one rollup."""
    agg = df.select(row.alias("line"), *[m.alias(n) for n, m in measures.items()]).where(F.col("line").isNotNull())
    out = agg.rollup("line").agg(F.grouping("line").alias("__g"), *[F.sum(n).alias(n) for n in measures])
    return out.select("line", (F.col("__g") == 1).alias("is_total"), *measures)


def compare_period_totals(current: DataFrame, previous: DataFrame, keys: Sequence[str],
                          measures: dict[str, Column]) -> DataFrame:
    """Per key: each measure on both sides, outer-joined so a key present on one side shows nulls."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[m.alias(f"{tag}_{n}") for n, m in measures.items()])

    return side(current, "current").join(side(previous, "previous"), list(keys), "full_outer")


def group_assertions(df: DataFrame, by: str, principal: Column, tax_id: Column, own_id: Column) -> DataFrame:
    """Per group: a principal exists, no non-empty tax id repeats, the group's own id is present."""
    valid_id = F.when(tax_id != "", tax_id)
    return df.groupBy(by).agg(
        F.coalesce(F.bool_or(principal), F.lit(False)).alias("has_principal"),
        (F.count(valid_id) > F.count_distinct(valid_id)).alias("repeated_tax_id"),
        F.coalesce(F.bool_or(valid_id == own_id), F.lit(False)).alias("own_id_present"),
    )


def value_frequencies(df: DataFrame, col: str, probes: DataFrame) -> DataFrame:
    """Rows per probe value, exact match; null for a probe that never occurs."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return probes.select(col).join(counts, col, "left")
