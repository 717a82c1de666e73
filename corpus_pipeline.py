"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard its documents.

Each stage takes (spark, docs, data_dir) and returns a table. ``run`` writes each stage's result to the
cluster's shared checkpoint folder and hands the written table to the next stage. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontaminate import find_benchmark_passages
from ledgerwatch.llm.jaccard_join import similar_documents
from ledgerwatch.llm.mixture import mix_sources
from ledgerwatch.llm.quality import abuse_flags, score_quality, train_quality
from ledgerwatch.llm.scratch import Scratch
from ledgerwatch.llm.shard_layout import lay_out_shards


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, abuse_flags(spark.read.parquet(f"{data_dir}/labels.parquet")))
    rejected = score_quality(docs, model).where(~F.col("accepted")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    uses = mix_sources(docs).select("doc_id", F.explode("places").alias("use")).select("doc_id")
    return docs.join(uses, "doc_id").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document of the mix in one of forty shards of equal size: (doc_id, size, shard, slot)."""
    return lay_out_shards(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_targets),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
    return docs
