"""Even shards that keep linked documents together.

Groups of linked documents get a shard first: the heavier ones, largest first, where most room is left,
then the many small ones in proportion to the room. Unlinked documents fill each shard up. All documents
are then laid out in the order of their shards, with unlinked ones at both ends of a shard, and cut into
shards of equal size, so that a cut meets a group only where no unlinked document is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.scratch import Scratch

HEAVY = 64  # groups over this fraction of a shard are placed one by one; there are fewer than HEAVY per shard
ROW_BYTES = 16  # counted for each document besides its text


def running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the rows and bytes that stand before each row in its partition."""
    rows, total = 0, 0
    for batch in batches:
        size = batch.column("size").to_numpy().astype(np.int64)
        before = total + np.cumsum(size) - size
        yield pa.record_batch([*batch.columns, pa.array(np.arange(rows, rows + len(size))), pa.array(before)],
                              names=[*batch.schema.names, "row", "before"])
        rows, total = rows + len(size), total + int(size.sum())


def cut_line(rows: DataFrame, keys: list[str], shares: list[float], scratch: Scratch) -> DataFrame:
    """Lay ``rows`` in a line by ``keys`` and cut it into pieces whose sizes are in proportion to ``shares``.

    Adds piece and row, both from 0; row counts along the whole line.
    """
    line = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"{name} {kind}" for name, kind in [*line.dtypes, ("row", "long"), ("before", "long")])
    line = scratch.store(line.mapInArrow(running_totals, schema))
    parts = line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition of the line
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    ends = list(accumulate(shares))
    cuts = F.array(*(F.lit(float(end / (ends[-1] or 1))) for end in ends[:-1]))
    middle = (F.col("before") + F.col("bytes_before") + F.col("size") / 2) / F.col("total")
    return scratch.store(line.join(F.broadcast(parts), "part").withColumn("middle", middle).select(
        *rows.columns, F.size(F.filter(cuts, lambda cut: cut <= F.col("middle"))).alias("piece"),
        (F.col("row") + F.col("rows_before")).alias("row")))


def place_heavy(groups: list[tuple[int, int]], mean: float, shards: int) -> tuple[list[tuple[int, int]], list[float]]:
    """A shard for each of ``groups`` (grp, size), and the room that is left in every shard.

    Groups larger than a shard get -1: they fill the first shards one after the other.
    """
    spread = sum(size for _, size in groups if size > mean)
    room = [min(mean, max(0.0, mean * (shard + 1) - spread)) for shard in range(shards)]
    widest = [(-free, shard) for shard, free in enumerate(room)]
    heapq.heapify(widest)
    homes = []
    for grp, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        home = -1
        if size <= mean:
            free, home = widest[0]
            heapq.heapreplace(widest, (free + size, home))
        homes.append((grp, home))
    return homes, [max(0.0, -free) for free, _ in sorted(widest, key=lambda w: w[1])]


def lay_out_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40,
                   link: Column | None = None) -> DataFrame:
    """Assign every row to a shard so that shards have nearly equal bytes and few groups are cut.

    Documents with an equal ``link`` value are linked; by default those with equal texts. A null value
    links with nothing. Returns one row per input row: (doc_id, size, shard, slot). size is the text's
    UTF-8 bytes (none if null) plus 16. Shards number from 0 and differ from the mean by one document at
    most; slots number a shard's documents from 0. Groups stay whole while unlinked documents can level the
    shards; without them each border between two shards cuts one group at most. Groups larger than a shard
    take one shard more than they need at most. Repeated rows are placed one by one. Other columns are ignored.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    group = F.xxhash64(F.col(text_col)) if link is None else F.xxhash64(link)
    linked = F.col(text_col).isNotNull() if link is None else link.isNotNull()
    sized = scratch.store(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.when(linked, group).alias("grp")))
    mean = (sized.agg(F.sum("size")).first()[0] or 0) / shards
    groups = scratch.store(sized.where("grp is not null").groupBy("grp").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")).where("members > 1").drop("members"))
    heavy = F.col("size") * HEAVY > mean
    homes, room = place_heavy([tuple(g) for g in groups.where(heavy).collect()], mean, shards)
    small = cut_line(groups.where(~heavy), ["grp"], room, scratch)
    for shard, size in small.groupBy("piece").agg(F.sum("size")).collect():
        room[shard] = max(0.0, room[shard] - size)
    homes = scratch.store(small.select(F.col("grp").alias("linked"), F.col("piece").alias("home")).unionByName(
        spark.createDataFrame(homes, "linked long, home int")))
    housed = scratch.store(sized.join(homes, F.col("grp") == F.col("linked"), "left").select(
        "doc_id", "size", F.when(F.col("home").isNull(), F.xxhash64("doc_id")).otherwise(F.col("grp")).alias("key"), "home"))
    # a shard's room is halved: one half before its groups, one behind them
    keys = ["key", "doc_id", "size"]
    free = cut_line(housed.where("home is null").select(*keys), keys, [r / 2 for r in room for _ in range(2)], scratch)
    line = housed.where("home is not null").select(*keys, (F.col("home") * 3 + 1).alias("place")).unionByName(
        free.select(*keys, (F.floor(F.col("piece") / 2) * 3 + F.col("piece") % 2 * 2).cast("int").alias("place")))
    found = cut_line(line, ["place", *keys], [1.0] * shards, scratch).withColumnRenamed("piece", "shard")
    first = found.groupBy("shard").agg(F.min("row").alias("first"))
    return found.join(F.broadcast(first), "shard").select("doc_id", "size", "shard", (F.col("row") - F.col("first")).alias("slot"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes for the corpus, copies of a text kept together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    checks = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return lay_out_shards(docs).join(checks, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
