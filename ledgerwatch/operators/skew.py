"""Joining rows to a one-row-per-key table when a few keys hold many rows.

A key such as a collective policy, a file or a repeated claim may hold a large
share of all rows. When rows are joined back to a per-key table (counts, first
values, master attributes), every row of such a key would meet in one task.
Adaptive execution splits skewed partitions only when both join sides come
straight from a shuffle, which a per-key aggregate does not, so the split is
made here:

- Hot keys are found exactly from key counts: a key is hot when it holds more
  than ``share`` of all rows, so there are fewer than ``1 / share`` of them and
  the hot-key table has a proven size bound; it is broadcast.
- Rows of a hot key get a salt in ``[0, buckets)`` from a hash of the row's
  identity (deterministic, so a retried task salts the same way); other rows
  get salt 0.
- The per-key table repeats each hot key once per salt, and the join matches
  key and salt. A hot key's rows are spread over ``buckets`` tasks; the
  per-key table grows by at most ``buckets / share`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
BUCKETS = 64
# A lookup table with at most this many rows is broadcast instead of salted.
BROADCAST_ROWS = 250_000


def hot_keys_from_counts(counts: DataFrame, key: str, count: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys whose count is above ``share`` of the total; fewer than ``1 / share`` rows by construction."""
    threshold = counts.select(F.sum(count) * F.lit(share)).scalar()
    return counts.where(F.col(count) > threshold).select(F.col(key).alias("__hot_key"))


def hot_keys(rows: DataFrame, key: Column, share: float = HOT_SHARE) -> DataFrame:
    """Hot keys of ``rows`` by ``key`` (null keys never count as hot)."""
    counts = rows.where(key.isNotNull()).groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return hot_keys_from_counts(counts, "__k", "__n", share)


def lookup_join(rows: DataFrame, table: DataFrame, row_key: Column, table_key: str, how: str,
                hot, row_identity: Sequence[str], null_safe: bool = False,
                extra: Column | None = None, max_broadcast_rows: int = BROADCAST_ROWS,
                size_bound: int | None = None) -> DataFrame:
    """Joins rows to a lookup table built from another input (a master or a report).

    The table's size is checked first: up to ``max_broadcast_rows`` rows it is
    broadcast, so the rows are not shuffled at all; beyond that the join is
    salted (:func:`salted_join`). ``hot`` is a DataFrame of hot keys, or a
    function returning one, called only when the salted path is taken.
    ``size_bound`` is a known upper bound of the table's rows (such as the row
    count of the input it is derived from); when given, the table is not counted.
    """
    key_match = row_key.eqNullSafe(F.col(table_key)) if null_safe else row_key == F.col(table_key)
    cond = key_match if extra is None else key_match & extra
    if size_bound is None:
        size_bound = table.limit(max_broadcast_rows + 1).count()
    if size_bound <= max_broadcast_rows:
        return rows.join(F.broadcast(table), cond, how)
    hot_df = hot() if callable(hot) else hot
    return salted_join(rows, table, row_key, table_key, how, hot_df, row_identity, null_safe=null_safe, extra=extra)


def _flag_hot(df: DataFrame, key: Column, hot: DataFrame, null_safe: bool) -> DataFrame:
    marks = F.broadcast(hot.select("__hot_key", F.lit(True).alias("__hot")))
    cond = key.eqNullSafe(F.col("__hot_key")) if null_safe else key == F.col("__hot_key")
    return df.join(marks, cond, "left").drop("__hot_key")


def salted_join(rows: DataFrame, per_key: DataFrame, row_key: Column, table_key: str, how: str,
                hot: DataFrame, row_identity: Sequence[str], buckets: int = BUCKETS,
                null_safe: bool = False, extra: Column | None = None) -> DataFrame:
    """``rows`` joined to ``per_key`` on ``row_key == per_key[table_key]``, hot keys spread over ``buckets``.

    ``how`` is ``inner`` or ``left``; ``per_key`` holds few rows per key (one, or
    one per value of the ``extra`` condition's columns). ``extra`` adds further
    join conditions. The result has the columns of both sides, without helper
    columns.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_identity]), F.lit(buckets)).cast("int")
    left = _flag_hot(rows, row_key, hot, null_safe)
    left = left.withColumn("__salt", F.when(F.col("__hot"), salt).otherwise(F.lit(0))).drop("__hot")
    right = _flag_hot(per_key, F.col(table_key), hot, null_safe)
    right = right.withColumn(
        "__salt_r",
        F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__hot")
    key_match = row_key.eqNullSafe(F.col(table_key)) if null_safe else row_key == F.col(table_key)
    cond = key_match & (F.col("__salt") == F.col("__salt_r"))
    if extra is not None:
        cond = cond & extra
    joined = left.join(right, cond, how)
    return joined.drop("__salt", "__salt_r")
