"""Staging: conforming, stacking, period filters and fill-down.

Period filters compare parsed dates, so once a ledger is staged with a typed
date column the same filters push down into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keeps the first ``len(names)`` columns and names them by position."""
    return df.select(*df.columns[: len(names)]).toDF(*names)


def union_by_position(*dfs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Stacks sources under one set of headers by position, keeping repeated rows."""
    out = None
    for df in dfs:
        c = conform_columns(df, names)
        out = c if out is None else out.union(c)
    return out


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stacks sources by header; columns missing from a source come out null."""
    out = None
    for df in dfs:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drops rows whose key is null."""
    return df.where(F.col(key).isNotNull())


def filter_period(d: Column, start: dt.date, end: dt.date, closed: str = "both") -> Column:
    """Date-range predicate: ``both`` ends included, ``neither`` or only the ``right`` one."""
    lo = d >= F.lit(start) if closed == "both" else d > F.lit(start)
    hi = d < F.lit(end) if closed == "neither" else d <= F.lit(end)
    return lo & hi


def filter_month(d: Column, cutoff: dt.date) -> Column:
    """Dates in the cutoff's calendar month, as a half-open range on the month's bounds."""
    start = cutoff.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return (d >= F.lit(start)) & (d < F.lit(nxt))


def filter_closed_period(d: Column, start: dt.date, cutoff: dt.date, months_back: int = 1) -> Column:
    """The period already reported: after ``start`` and before the cutoff moved back ``months_back`` months.

    ``months_back=0`` gives the draft comparison that keeps the cutoff. The
    bound folds to a constant, so the comparison still pushes down to a typed
    date column.
    """
    return (d > F.lit(start)) & (d < F.add_months(F.lit(cutoff), -months_back))


def split_by_status(df: DataFrame, col: str, token: str = "procesado") -> DataFrame:
    """Adds ``processed``: the trimmed, lower-cased status contains ``token`` (null is not processed)."""
    return df.withColumn("processed", F.coalesce(F.lower(F.trim(F.col(col))).contains(token), F.lit(False)))


def filter_id_year(id_col: str, year: int) -> Column:
    """Ids that start with the given year."""
    return F.col(id_col).startswith(str(year))


def stage(frames: Sequence[DataFrame], names: Sequence[str], key: str, date_col: str,
          start: dt.date, end: dt.date, by_name: bool = False, day_name: str = "movement_day") -> DataFrame:
    """Stacks extract files into one ledger period.

    Frames are conformed by position to ``names`` (or stacked by header when
    ``by_name``), repeated rows are all kept, rows with a null ``key`` are
    dropped, and rows whose ``date_col`` parses inside ``start`` to ``end``
    (both included) are kept with the parsed date as ``day_name``.
    """
    from ledgerwatch.functions.parsing import parse_date

    stacked = union_by_name(*frames) if by_name else union_by_position(*frames, names=names)
    day = parse_date(date_col)
    return drop_blank_keys(stacked, key).where(filter_period(day, start, end)).withColumn(day_name, day)


def with_month(staged: DataFrame, day: str = "movement_day", month: str = "movement_month") -> DataFrame:
    """Adds the first day of each row's month, to partition by, and sorts each task's rows by day.

    Sorted rows give the files narrow day ranges, so a period filter skips most of the files it opens.
    """
    return staged.withColumn(month, F.trunc(day, "month")).sortWithinPartitions(month, day)


def read_period(staged: DataFrame, start: dt.date, end: dt.date, day: str = "movement_day",
                month: str = "movement_month") -> DataFrame:
    """Rows of a staged table partitioned by month whose day is in ``start`` to ``end``; other months are not listed."""
    months = F.col(month).between(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)))
    return staged.where(months & filter_period(F.col(day), start, end))


def fill_down(df: DataFrame, col: str, by: str, order: str) -> DataFrame:
    """Copies each group's seed value over the group's later rows.

    The seed is the first row by ``order`` whose ``col`` is not null; rows after
    it take its value (overwriting their own), the seed and earlier rows keep
    theirs. The seed is found with one aggregate per group and joined back, so a
    very large group is never gathered into one task.
    """
    from ledgerwatch.operators.skew import hot_keys_from_counts, salted_join

    seed = F.min(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
    seeds = (
        df.groupBy(F.col(by).alias("__seed_by"))
        .agg(seed.alias("__seed"), F.count(F.lit(1)).alias("__rows"))
    )
    hot = hot_keys_from_counts(seeds, "__seed_by", "__rows")
    out = salted_join(df, seeds.where(F.col("__seed").isNotNull()), F.col(by), "__seed_by", "left", hot,
                      [by, order])
    filled = F.when(F.col(order) > F.col("__seed.o"), F.col("__seed.v")).otherwise(F.col(col))
    return out.withColumn(col, filled).drop("__seed_by", "__seed", "__rows")
