"""Intermediate tables in the cluster's shared checkpoint folder.

A stored table cuts the lineage: later steps read its files, so a lost executor costs a few
tasks and not a whole iteration. The folder is the one ``spark.checkpoint.dir`` names; only a
session in local mode may go without it and then gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.sinks import checkpoint_dir


@cache
def local_folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerwatch-scratch-")


def shared_root(spark: SparkSession) -> str:
    named = checkpoint_dir(spark)
    if named:
        return named.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return local_folder()


class Scratch:
    """The stored tables of one run; each can be dropped once nothing reads it any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_root(spark)}/scratch-{uuid.uuid4().hex}"
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{self.count:03d}"
        self.count += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._scratch_path = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object stored."""
        for table in tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
