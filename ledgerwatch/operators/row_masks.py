"""Testing several keys of a row with one join.

Each row is listed once per key, as the key's position and value in one text. One lookup of that
list answers for all keys, and ``bit_or`` folds the answers into one mask per row. Rows are told
apart by a mark, two 64-bit hashes of their cells, so the list carries no other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.skew import hot_keys, lookup_join

MARK = ("__mark_1", "__mark_2")


def with_mark(rows: DataFrame, cells: Sequence[Column]) -> DataFrame:
    """Adds the mark of each row; only rows equal in all ``cells`` share one."""
    parts = [part for cell in cells for part in (cell, cell.isNull())]
    return rows.withColumns({name: F.xxhash64(F.lit(seed), *parts) for seed, name in enumerate(MARK)})


def key_entries(rows: DataFrame, keys: Sequence[Column], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key that is not null: ``carry``, ``__bit`` of the key's position, and ``__entry``."""
    entries = [F.struct(F.lit(1 << i).alias("__bit"), F.concat(F.lit(f"{i}:"), key).alias("__entry"))
               for i, key in enumerate(keys)]
    return rows.select(*carry, F.inline(F.array(*entries))).where(F.col("__entry").isNotNull())


def key_masks(marked: DataFrame, keys: Sequence[Column], listed: DataFrame) -> DataFrame:
    """Per marked row with any key in ``listed`` (a table of :func:`key_entries`): which keys, as ``__mask``."""
    entries = key_entries(marked, keys, MARK)
    table = listed.select(F.col("__entry").alias("__listed")).distinct()
    hits = lookup_join(entries, table, F.col("__entry"), "__listed", "inner",
                       lambda: hot_keys(entries, F.col("__entry")), MARK)
    return hits.groupBy(*MARK).agg(F.bit_or("__bit").alias("__mask"))
