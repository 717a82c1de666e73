from pyspark.sql import functions as F

from ledgerwatch.llm.sampling import drawn


def test_shares_are_kept_below_a_millionth(spark):
    """Of 10 billion rows, 4,000 are 4 in 10 million; the rows here are those whose hash has the first millionth."""
    rows = spark.range(2_000_000).select((F.col("id") * 1_000_000).alias("key"))
    assert abs(rows.where(drawn(F.col("key"), F.lit(4e-7))).count() / 2_000_000 - 0.4) < 0.01
    every = spark.range(100_000).select(F.xxhash64("id").alias("key"))
    assert 900 < every.where(drawn(F.col("key"), F.lit(0.01))).count() < 1100
    assert every.where(drawn(F.col("key"), F.lit(1.0))).count() == 100_000
