"""Exact duplicates, safe for groups of copies of any size.

Only texts whose digest occurs more than once are compared: a bitmap of repeated digests, tested where texts are
read, keeps the others out of all shuffles. The rest is merged first within each task, then within salted
digest groups, then over the salts; every stage groups by the full text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.bitmap import in_bitmap, key_bitmap
from ledgerwatch.llm.scratch import Scratch

SALTS = 64
BITMAP_BITS = 25
HOT = 10_000  # a group with more than this part of all rows is looked up without a shuffle; there are fewer such groups


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def unchanged(text: Column) -> Column:
    return text


def merged(rows: DataFrame, *keys: str) -> DataFrame:
    """The largest id and the number of rows of each group; Spark merges within tasks before it shuffles."""
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def maybe_repeated(bitmap: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tasks that drop rows whose key is not in the bitmap of repeated ones."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(bitmap, batch.column("key").to_numpy().view(np.uint64))))
    return select


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = unchanged,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Say for each document which of its equals stays: the one with the largest id.

    Returns one row per input row: (doc_id, keep_id, group_size, kept, text_sha256). Texts are equal
    when identical after ``normalise``; a null text counts as empty. ``digest`` only narrows the
    search: texts that share a digest but differ are kept apart. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    hashed = rows.select("doc_id", "digest", sha256(F.col("text")).alias("text_sha256"))
    ids = scratch.store(hashed)
    repeated = ids.groupBy("digest").count().where("count > 1").select(F.xxhash64("digest").alias("key"))
    keyed = rows.withColumn("key", F.xxhash64("digest"))
    # a text that gets through by chance is a group of one
    copies = keyed.mapInArrow(maybe_repeated(key_bitmap(repeated, "key", BITMAP_BITS)), keyed.schema).select(
        "digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = scratch.store(merged(merged(copies, "digest", "salt", "text"), "digest", "text"))
    clashing = scratch.store(groups.groupBy("digest").count().where("count > 1").select("digest"))
    settled = scratch.store(groups.join(clashing, "digest", "left_anti").drop("text"))
    hot = F.broadcast(settled.where(F.col("group_size") * HOT > ids.count()))
    found = ids.join(hot, "digest").unionByName(ids.join(hot, "digest", "left_anti").join(settled, "digest", "left"))
    if not clashing.isEmpty():
        exact = rows.join(clashing, "digest", "left_semi").join(groups, ["digest", "text"])
        found = found.join(clashing, "digest", "left_anti").unionByName(
            exact.withColumn("text_sha256", sha256(F.col("text"))).select(*found.columns))
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the corpus."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
