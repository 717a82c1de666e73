"""Hot keys: a key holding a third of the rows gives the same results when its join is split."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import duplicates as D
from ledgerwatch.operators.staging import fill_down

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    n = 3000
    df = spark.range(n).select(
        F.lit("f").alias("source"),
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 97).cast("string")).alias("claim"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 4).cast("string")).alias("cov"),
        F.when(F.col("id") % 3 == 0, F.lit("hot.xlsx")).otherwise(F.concat(F.lit("s"), (F.col("id") % 11).cast("string"))
                                                                   ).alias("file"),
    )
    return df.repartition(8).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def run_both(spark, make):
    plain = rows(make())
    saved = {k: spark.conf.get(k) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = make()
        split = rows(df)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    return plain, split


def test_dependency_with_hot_claim(spark, skewed):
    plain, split = run_both(spark, lambda: D.check_dependency(skewed, "claim", "cov", ["source", "row_id"]))
    assert plain == split
    assert sum(1 for r in plain if r[2] == "HOT") == 1000


def test_fill_down_with_hot_file(spark, skewed):
    plain, split = run_both(spark, lambda: fill_down(skewed.select("file", "row_id", "cov"), "cov", "file", "row_id"))
    assert plain == split and len(plain) == 3000


def test_duplicates_and_counts_with_hot_key(spark, skewed):
    def make():
        return D.multi_key_duplicates(skewed, keys=[("claim",), ("claim", "cov")]).select("row_id")

    plain, split = run_both(spark, make)
    assert plain == split
    counted = run_both(spark, lambda: D.occurrence_count(skewed, F.col("claim"), "n").select("row_id", "n"))
    assert counted[0] == counted[1]
    assert dict(counted[0])[0] == 1000


def test_hot_keys_are_few_and_exact(spark, skewed):
    from ledgerwatch.operators.skew import hot_keys

    hot = [r[0] for r in hot_keys(skewed, F.col("claim"), share=0.01).collect()]
    assert hot == ["HOT"]
    assert hot_keys(skewed, F.col("claim"), share=0.5).count() == 0


def test_salted_join_matches_plain_join(spark, skewed):
    from ledgerwatch.operators.skew import hot_keys, salted_join

    per_key = skewed.groupBy(F.col("claim").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    plain = rows(skewed.join(per_key, F.col("claim") == F.col("k"), "left").select("row_id", "n"))
    salted = salted_join(skewed, per_key, F.col("claim"), "k", "left", hot_keys(skewed, F.col("claim"), 0.01),
                         ["source", "row_id"], buckets=8)
    assert rows(salted.select("row_id", "n")) == plain
    hot_rows = salted.where(F.col("claim") == "HOT")
    assert hot_rows.count() == 1000


def test_lookup_join_paths_agree(spark, skewed):
    from ledgerwatch.operators.skew import hot_keys, lookup_join

    table = skewed.select(F.col("claim").alias("k")).distinct().withColumn("seen", F.lit(True))
    small = lookup_join(skewed, table, F.col("claim"), "k", "left", lambda: hot_keys(skewed, F.col("claim"), 0.01),
                        ["source", "row_id"])
    large = lookup_join(skewed, table, F.col("claim"), "k", "left", lambda: hot_keys(skewed, F.col("claim"), 0.01),
                        ["source", "row_id"], max_broadcast_rows=0)
    assert rows(small.select("row_id", "seen")) == rows(large.select("row_id", "seen"))
    assert "__salt" not in small.columns and "__salt" not in large.columns
