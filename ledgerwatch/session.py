"""Session settings for running the audit jobs on large inputs.

The jobs rely on adaptive execution: it coalesces small shuffle partitions,
splits skewed join partitions (one policy or file may hold a large share of
all rows) and turns joins with small measured sides into broadcast joins.
Shuffle partitions are sized from the input so each holds about
``target_partition_bytes`` of data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def configure_for_input(spark: SparkSession, total_bytes: int, target_partition_bytes: int = 256 * MB,
                        min_partitions: int = 200) -> dict[str, str]:
    """Sets adaptive execution, skew handling, scan split size and shuffle partitions; returns what it set."""
    partitions = max(min_partitions, -(-total_bytes // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
