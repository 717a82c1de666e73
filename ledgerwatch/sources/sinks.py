"""Where jobs write, and how.

Outputs go under one shared folder: the session setting ``ledgerwatch.output.dir``
or, when that is unset, a ``ledgerwatch`` folder inside the cluster's checkpoint
folder (``spark.checkpoint.dir``). Each data folder gets its own subfolder so
runs over different inputs never mix. Every sink is idempotent: a rerun replaces
what the same run wrote (whole-table overwrite, or dynamic overwrite of the
partitions it produces) and never appends a second copy.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "ledgerwatch.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"no output folder: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared location"
        )
    return ckpt.rstrip("/") + "/ledgerwatch"


def run_folder(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one data folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{base}-{digest}"


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the table at ``path`` with ``df`` and returns the published table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Writes ``df`` replacing only the partitions it holds; other partitions stay."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
