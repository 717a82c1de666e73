"""Duplicate keys, occurrence counts and one-value-per-key dependencies.

These are window computations in effect, written as an aggregate joined back
to the rows: the aggregate combines map-side, so a key that holds a large share
of all rows costs one partial count per task instead of one giant window
partition, and the join back spreads hot keys over several tasks
(:mod:`ledgerwatch.operators.skew`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import composite_key
from ledgerwatch.operators.row_masks import MARK, key_entries, key_masks, with_mark
from ledgerwatch.operators.skew import hot_keys_from_counts, salted_join

ROW_IDENTITY = ("source", "row_id")

# The seven duplicate keys of the assignments ledger, as cell lists.
DUPLICATE_KEYS: tuple[tuple[str, ...], ...] = (
    ("claim_no", "filing_id"),
    ("claim_no", "filing_id", "coverage"),
    ("claim_no", "filing_id", "coverage", "reserve"),
    ("claim_no", "filing_id", "coverage", "loss_date"),
    ("claim_no", "filing_id", "coverage", "credit_id"),
    ("insured_doc", "coverage", "reserve"),
    ("insured_doc", "coverage", "credit_id"),
)
# A missing credit id reads as 0 in the keys; other missing cells as empty text.
KEY_FILL = {"credit_id": "0"}


def with_key_values(df: DataFrame, keys: Sequence[Sequence[str]] = DUPLICATE_KEYS,
                    sep: str = "-", fill: dict | None = None) -> DataFrame:
    """Adds ``k1`` .. ``kN``: each key's cells joined by ``sep`` after filling nulls."""
    fill = KEY_FILL if fill is None else fill
    return df.withColumns({f"k{i}": composite_key(list(k), sep, fill) for i, k in enumerate(keys, start=1)})


def _keys(n: int) -> list[Column]:
    return [F.col(f"k{i}") for i in range(1, n + 1)]


def multi_key_duplicates(df: DataFrame, keys: Sequence[Sequence[str]] = DUPLICATE_KEYS,
                         identity: Sequence[str] = ROW_IDENTITY) -> DataFrame:
    """Rows for which every key, tested on its own, occurs on two or more rows.

    Adds ``k1`` .. ``kN``. A key value that occurs once belongs to one row, so one aggregate over all
    key values names the rows to drop, and no row is ever joined to the other rows of its key.
    """
    columns = _keys(len(keys))
    keyed = with_mark(with_key_values(df, keys), [*[F.col(c) for c in identity], *columns])
    single = (
        key_entries(keyed, columns, MARK)
        .groupBy("__entry").agg(F.count(F.lit(1)).alias("__rows"), *[F.min(m).alias(m) for m in MARK])
        .where(F.col("__rows") == 1)
    )
    return keyed.join(single.select(*MARK), list(MARK), "left_anti").drop(*MARK)


def carryover_duplicates(current: DataFrame, prior: DataFrame,
                         keys: Sequence[Sequence[str]] = DUPLICATE_KEYS,
                         identity: Sequence[str] = ROW_IDENTITY) -> DataFrame:
    """Current rows each of whose key values occurs among the prior rows' values of that key."""
    columns = _keys(len(keys))
    keyed = with_mark(with_key_values(current, keys), [*[F.col(c) for c in identity], *columns])
    masks = key_masks(keyed, columns, key_entries(with_key_values(prior, keys), columns))
    every = masks.where(F.col("__mask") == (1 << len(keys)) - 1)
    return keyed.join(every, list(MARK), "left_semi").drop(*MARK)


def occurrence_count(df: DataFrame, key: Column, name: str,
                     identity: Sequence[str] = ROW_IDENTITY, base: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: rows sharing the row's key (0 for a null key).

    Rows are counted on ``base`` when given (the same rows before earlier joins).
    """
    source = base if base is not None else df
    counts = source.groupBy(key.alias("__occ_key")).agg(F.count(F.lit(1)).alias(name)).where(
        F.col("__occ_key").isNotNull())
    hot = hot_keys_from_counts(counts, "__occ_key", name)
    out = salted_join(df, counts, key, "__occ_key", "left", hot, identity).drop("__occ_key")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def check_dependency(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Rows of keys with more than one value, and whether each differs from the key's first value.

    The first value is the ``value`` of the key's first row by ``order``; a null
    key is one group and nulls compare equal. Adds ``differs``; only rows of
    keys where some row differs are kept.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("__v")))["__v"]
    distinct_values = F.count_distinct(F.col(value)) + F.max(F.col(value).isNull().cast("int"))
    per_key = (
        df.groupBy(F.col(key).alias("__dep_key"))
        .agg(first.alias("__first"), distinct_values.alias("__values"), F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__values") > 1)
    )
    hot = hot_keys_from_counts(per_key, "__dep_key", "__rows")
    out = salted_join(df, per_key, F.col(key), "__dep_key", "inner", hot, order, null_safe=True)
    return out.withColumn("differs", ~F.col(value).eqNullSafe(F.col("__first"))).drop(
        "__dep_key", "__first", "__values", "__rows")


def first_positions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each distinct non-null key with its first position by ``order`` and its row count."""
    first = F.min(F.struct(*[F.col(c) for c in order]))
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("__first"), F.count(F.lit(1)).alias("uses"))
    return agg.select(key, *[F.col("__first")[c].alias(f"first_{c}") for c in order], "uses")
