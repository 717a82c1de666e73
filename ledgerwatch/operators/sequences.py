"""Voucher number sequences: gaps in a month's numbers and the state carried to the next run.

Expected numbers are never listed. A series' range is cut into blocks of 10,000, and the used numbers of a
block, sorted, leave gaps between neighbours; only the numbers in these gaps become rows. Blocks are dealt
over all shuffle partitions, so one long range is shared by all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 10_000
NETWORK_OWNER = "RED PROVEEDORES"


def _block(number: str) -> Column:
    return F.col(number) - F.pmod(F.col(number), F.lit(BLOCK))


def unused_numbers(ranges: DataFrame, start: str, end: str, used: DataFrame, out: str = "voucher_no") -> DataFrame:
    """One row per number from ``start`` to ``end`` that ``used`` (column ``voucher_no``) lacks, for each range.

    Both ends count; a range whose end is below its start has no numbers.
    """
    blocks = ranges.where(F.col(end) >= F.col(start)).withColumn(
        "__block", F.explode(F.sequence(_block(start), F.col(end), F.lit(BLOCK).cast("long"))))
    # a fixed number, since adaptive execution would merge the few bytes of the blocks into one task again
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = used.groupBy(_block("voucher_no").alias("__block")).agg(F.collect_set("voucher_no").alias("__taken"))
    first, last = F.greatest("__block", start), F.least(F.col("__block") + BLOCK - 1, F.col(end))
    inside = F.filter(F.coalesce("__taken", F.array().cast("array<bigint>")), lambda n: (n >= first) & (n <= last))
    edges = blocks.repartition(tasks, "__block").join(taken, "__block", "left").withColumn(
        "__edges", F.concat(F.array(first - 1), F.sort_array(inside), F.array(last + 1)))
    between = F.transform("__edges", lambda n, i: F.struct((n + 1).alias("low"), (F.get("__edges", i + 1) - 1).alias("high")))
    gap = edges.withColumn("__gap", F.explode(F.filter(between, lambda g: g["low"] <= g["high"])))
    return gap.withColumn(out, F.explode(F.sequence("__gap.low", "__gap.high"))).drop("__block", "__taken", "__edges", "__gap")


def previous_state(state: DataFrame, ledger: str, cutoff: dt.date) -> DataFrame:
    """The latest state version before ``cutoff`` of each series of one ledger."""
    s = state.where((F.col("ledger") == ledger) & (F.col("as_of") < F.lit(cutoff)))
    latest = s.groupBy("series_id").agg(F.max("as_of").alias("__as_of"))
    return s.join(latest, (s["series_id"] == latest["series_id"]) & (s["as_of"] == latest["__as_of"]),
                  "left_semi")


def bounds_of(state: DataFrame) -> DataFrame:
    """(series_id, first_no, last_no) from a state's bounds rows."""
    return state.where(F.col("last_no").isNotNull()).groupBy("series_id").agg(
        F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no"))


def still_pending(prev: DataFrame, used: DataFrame) -> DataFrame:
    """Old pending numbers (series_id, pending_no) not used since."""
    return (
        prev.where(F.col("pending_no").isNotNull())
        .select("series_id", "pending_no")
        .join(used.select(F.col("voucher_no").alias("pending_no")), "pending_no", "left_anti")
    )


def gaps(ranges: DataFrame, used: DataFrame, register: DataFrame) -> DataFrame:
    """(series_id, voucher_no): unused numbers ``__from`` to ``__to`` whose register owner is not the provider network.

    A number the register lacks has no owner and counts as a gap.
    """
    missing = unused_numbers(ranges, "__from", "__to", used).select("series_id", "voucher_no")
    owners = register.select("voucher_no", F.upper(F.trim("owner")).alias("__owner"))
    return (
        missing.join(owners, "voucher_no", "left")
        .where(~F.col("__owner").eqNullSafe(F.lit(NETWORK_OWNER)))
        .select("series_id", "voucher_no")
    )


def payment_gaps_state(used: DataFrame, register: DataFrame, state: DataFrame, ledger: str,
                       cutoff: dt.date) -> DataFrame:
    """Next sequence state when every register number after the last bound is expected.

    Expected numbers run from ``last + 1`` to the series' highest register
    number. Pending numbers are the old pending ones still unused plus the new
    gaps; bounds are the first and last expected number, or the old bounds when
    nothing is expected. Columns: series_id, ledger, as_of, pending_no,
    first_no, last_no.
    """
    prev = previous_state(state, ledger, cutoff)
    bounds = bounds_of(prev)
    top = register.groupBy("series_id").agg(F.max("voucher_no").alias("__top"))
    ranges = bounds.join(top, "series_id", "left").select(
        "series_id", (F.col("last_no") + 1).alias("__from"), F.col("__top").alias("__to"),
        F.col("first_no").alias("__old_first"), F.col("last_no").alias("__old_last"))
    new_gaps = gaps(ranges, used, register).select(
        "series_id", F.col("voucher_no").alias("pending_no"))
    old_pending = still_pending(prev, used)
    new_bounds = ranges.select(
        "series_id",
        F.when(F.col("__to") >= F.col("__from"), F.col("__from")).otherwise(F.col("__old_first")).alias("first_no"),
        F.when(F.col("__to") >= F.col("__from"), F.col("__to")).otherwise(F.col("__old_last")).alias("last_no"),
    )
    return _state_rows(old_pending.unionByName(new_gaps).distinct(), new_bounds, ledger, cutoff)


def _state_rows(pending: DataFrame, bounds: DataFrame, ledger: str, cutoff: dt.date) -> DataFrame:
    p = pending.select("series_id", F.col("pending_no").cast("long"),
                       F.lit(None).cast("long").alias("first_no"), F.lit(None).cast("long").alias("last_no"))
    b = bounds.select("series_id", F.lit(None).cast("long").alias("pending_no"),
                      F.col("first_no").cast("long"), F.col("last_no").cast("long"))
    return p.unionByName(b).select(
        "series_id", F.lit(ledger).alias("ledger"), F.lit(cutoff).alias("as_of"), "pending_no", "first_no", "last_no")


def newly_used_gaps(used: DataFrame, register: DataFrame, state: DataFrame, ledger: str,
                    cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Gaps and bounds when as many numbers are expected as were newly used.

    Newly used numbers of a series are used numbers the register gives to that
    series, above its last bound. A used number the register lacks belongs to
    no series but still counts as used, so it is never a gap. With ``k`` newly
    used, expected numbers are ``last + 1`` to ``last + k``. Returns
    (gaps: series_id, voucher_no; bounds: series_id, first_no, last_no).
    """
    prev = previous_state(state, ledger, cutoff)
    bounds = bounds_of(prev)
    owned = used.select("voucher_no").join(register.select("voucher_no", "series_id"), "voucher_no", "inner")
    newly = owned.join(bounds, "series_id", "inner").where(F.col("voucher_no") > F.col("last_no"))
    stats = newly.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("__k"), F.min("voucher_no").alias("__min"), F.max("voucher_no").alias("__max"))
    per_series = bounds.join(stats, "series_id", "left")
    ranges = per_series.select(
        "series_id", (F.col("last_no") + 1).alias("__from"),
        (F.col("last_no") + F.coalesce(F.col("__k"), F.lit(0))).alias("__to"))
    found = gaps(ranges, used, register)
    new_bounds = per_series.select(
        "series_id",
        F.when(F.col("__k") > 0, F.col("__min")).otherwise(F.col("first_no")).alias("first_no"),
        F.when(F.col("__k") > 0, F.col("__max")).otherwise(F.col("last_no")).alias("last_no"),
    )
    return found, new_bounds


def objection_state_rows(found: DataFrame, bounds: DataFrame, used: DataFrame, state: DataFrame,
                         ledger: str, cutoff: dt.date) -> DataFrame:
    """Next state of the objections sequence: old pending still unused plus the gaps, and the new bounds."""
    pending = still_pending(previous_state(state, ledger, cutoff), used).unionByName(
        found.select("series_id", F.col("voucher_no").alias("pending_no"))).distinct()
    return _state_rows(pending, bounds, ledger, cutoff)
