"""Evaluating rules over a ledger.

All rules of a suite are evaluated in one pass over the rows: lookups are added
once each as boolean columns (a left join against a distinct list, which Spark
broadcasts when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and sort-merges otherwise), then one projection computes every verdict.
Findings come out as a long table; failure counts are one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import Lookup, PrefixLookup, Rule

ROW_KEY = ("source", "row_id")


def add_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Adds ``lookup.flag``: whether the key is among the lookup's values."""
    if isinstance(lookup, PrefixLookup):
        return _add_prefix_lookup(df, lookup)
    key_name = f"{lookup.flag}__value"
    right = lookup.values.select(F.col("value").alias(key_name), F.lit(True).alias(lookup.flag))
    joined = df.join(right, lookup.key == F.col(key_name), "left").drop(key_name)
    return joined.withColumn(lookup.flag, F.coalesce(F.col(lookup.flag), F.lit(False)))


def _add_prefix_lookup(df: DataFrame, lookup: PrefixLookup) -> DataFrame:
    # One equality join per distinct prefix length; the lengths are a handful
    # of small integers, so collecting them costs one tiny aggregate.
    values = lookup.values.select("value").where(F.col("value").isNotNull())
    lengths = sorted(r[0] for r in values.select(F.length("value")).distinct().collect())
    flags = []
    for n in lengths:
        flag = f"{lookup.flag}__{n}"
        sub = Lookup(flag, F.substring(lookup.key, 1, n), values.where(F.length("value") == n).distinct())
        df = add_lookup(df, sub)
        flags.append(F.col(flag))
    combined = F.greatest(*flags) if len(flags) > 1 else (flags[0] if flags else F.lit(False))
    df = df.withColumn(lookup.flag, lookup.key.isNotNull() & combined)
    return df.drop(*[f"{lookup.flag}__{n}" for n in lengths])


def prepare(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Adds every lookup the rules need, each flag once."""
    seen: set[str] = set()
    for rule in rules:
        for lookup in rule.lookups:
            if lookup.flag not in seen:
                df = add_lookup(df, lookup)
                seen.add(lookup.flag)
    return df


def failing_rows(df: DataFrame, rule: Rule, cells: Sequence[str] | None = None,
                 value_name: str | None = None) -> DataFrame:
    """Rows a rule fails, with the row key and the checked cells exactly as stored.

    ``value_name`` renames a single checked cell (``value`` in one-cell reports).
    """
    cells = tuple(cells or rule.cells)
    out = prepare(df, [rule]).where(rule.failed())
    if value_name is not None:
        return out.select(*ROW_KEY, F.col(cells[0]).alias(value_name))
    return out.select(*ROW_KEY, *cells)


def _verdicts(rules: Sequence[Rule]) -> Column:
    # One entry per rule, null where the row passes. Plain conditionals keep
    # every verdict inside generated code; the nulls are dropped right after
    # the explode, in the same pipeline.
    structs = [
        F.when(
            r.failed(),
            F.struct(
                F.lit(r.name).alias("rule"),
                F.array(*[F.lit(c) for c in r.cells]).alias("columns"),
                F.array(*[F.col(c).cast("string") for c in r.cells]).alias("cells"),
            ),
        )
        for r in rules
    ]
    return F.array(*structs)


def run_rules(df: DataFrame, rules: Sequence[Rule], checked: Observation | None = None) -> DataFrame:
    """Findings of a suite as one long table.

    Columns: ``rule``, ``source``, ``row_id``, ``columns`` (the blamed column
    names) and ``cells`` (their stored values). One finding per row and rule.
    ``checked`` observes the number of rows, ``rows_checked``, in the pass that writes the findings.
    """
    _check_names(rules)
    rows = prepare(df, rules)
    if checked is not None:
        rows = rows.observe(checked, F.count(F.lit(1)).alias("rows_checked"))
    f = (
        rows
        .select(*ROW_KEY, F.explode(_verdicts(rules)).alias("f"))
        .where(F.col("f").isNotNull())
    )
    return f.select(F.col("f.rule").alias("rule"), *ROW_KEY,
                    F.col("f.columns").alias("columns"), F.col("f.cells").alias("cells"))


def failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failing rows per rule, zero included, from one aggregate over the rows.

    Each task counts its own rows first, so only one small row per task and
    rule crosses the network.
    """
    _check_names(rules)
    prepared = prepare(df, rules)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(r.failed()).alias(f"r{i}") for i, r in enumerate(rules)],
    )
    pairs = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"r{i}").alias("failures"))
        for i, r in enumerate(rules)
    ])
    return counts.select(F.inline(pairs), "rows_checked")


def _check_names(rules: Sequence[Rule]) -> None:
    names = [r.name for r in rules]
    if len(names) != len(set(names)):
        raise ValueError(f"rule names must be unique: {names}")
