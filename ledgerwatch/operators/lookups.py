"""Joins against lists, exemptions and master tables.

Every lookup side is reduced to distinct keys (or one aggregated row per key)
before the join, so a join never multiplies ledger rows and a master key that
repeats does not change a verdict. Hot ledger keys (one collective policy may
carry a large share of all rows) meet a single build row per key; adaptive
execution splits skewed partitions of the ledger side, and a small side is
broadcast only when Spark's measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.operators.row_masks import MARK, key_entries, key_masks, with_mark
from ledgerwatch.operators.skew import hot_keys, lookup_join


def flag_matches(df: DataFrame, lookup: DataFrame, pairs: Sequence[tuple[Column, str]],
                 flag: str, null_safe: Sequence[bool] | None = None,
                 identity: Sequence[str] | None = None, hot: DataFrame | None = None,
                 size_bound: int | None = None) -> DataFrame:
    """Adds ``flag``: whether some ``lookup`` row equals the row on every pair.

    ``pairs`` are (expression over ``df``, column of ``lookup``). ``lookup`` is
    made distinct on those columns first. ``null_safe`` marks pairs where two
    nulls count as equal. For a lookup that grows with the data (a master
    table), pass the rows' ``identity`` columns: the lookup is broadcast when
    its checked size is small, and otherwise hot values of the first pair are
    spread over several tasks (:mod:`ledgerwatch.operators.skew`).
    ``hot`` gives those values, found on the base table so that a chain of
    lookups does not recount its own earlier joins; by default they are
    counted on ``df``.
    """
    null_safe = list(null_safe or [False] * len(pairs))
    names = [f"{flag}__k{i}" for i in range(len(pairs))]
    right = (
        lookup.select(*[F.col(c).alias(n) for (_, c), n in zip(pairs, names)])
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    terms = [expr.eqNullSafe(F.col(n)) if ns else expr == F.col(n)
             for (expr, _), n, ns in zip(pairs, names, null_safe)]
    if identity is None:
        cond = terms[0]
        for term in terms[1:]:
            cond = cond & term
        out = df.join(right, cond, "left")
    else:
        rest = None
        for term in terms[1:]:
            rest = term if rest is None else rest & term
        first_expr = pairs[0][0]
        hot_of = hot if hot is not None else (lambda: hot_keys(df, first_expr))
        out = lookup_join(df, right, first_expr, names[0], "left", hot_of, identity,
                          null_safe=null_safe[0], extra=rest, size_bound=size_bound)
    out = out.drop(*names)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def exemption_flag(df: DataFrame, key: Column, exempt_keys: DataFrame, flag: str,
                   identity: Sequence[str] | None = ("source", "row_id"),
                   hot: DataFrame | None = None, size_bound: int | None = None) -> DataFrame:
    """Adds ``flag``: whether the key is an exemption key (exemption lists grow with the data)."""
    return flag_matches(df, exempt_keys, [(key, "value")], flag, identity=identity, hot=hot, size_bound=size_bound)


def apply_exemptions(findings: DataFrame, exemptions: DataFrame, keys: Sequence[Column],
                     mode: str = "any", identity: Sequence[str] = ("source", "row_id")) -> DataFrame:
    """Removes excused findings.

    ``exemptions`` has columns ``key_1`` .. ``key_n`` (already trimmed).
    ``any``: a finding is excused when one of its key values equals the value
    in the same position of some exemption row. ``all``: every key value must
    be listed in its position, on any exemption rows.

    All positions are looked up in one join (:mod:`ledgerwatch.operators.row_masks`).
    """
    if mode not in ("any", "all"):
        raise ValueError("mode is 'any' or 'all'")
    marked = with_mark(findings, [*[F.col(c) for c in identity], *keys])
    excused = key_masks(marked, keys, key_entries(exemptions, [F.col(f"key_{i}") for i in range(1, len(keys) + 1)]))
    if mode == "all":
        excused = excused.where(F.col("__mask") == (1 << len(keys)) - 1)
    return marked.join(excused, list(MARK), "left_anti").drop(*MARK)


def master_by_key(master: DataFrame, key: str, share: str) -> DataFrame:
    """One row per trimmed master key: rows, rows with a positive share, rows with a negative one."""
    s = P.parse_share(share)
    return master.groupBy(F.trim(F.col(key)).alias("__master_key")).agg(
        F.count(F.lit(1)).alias("__master_rows"),
        F.count_if(s > 0).alias("__master_pos"),
        F.count_if(s < 0).alias("__master_neg"),
    )
