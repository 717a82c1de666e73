"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.scratch import Scratch


TASK_LINKS = 200_000


def with_least(links: DataFrame, scratch: Scratch, tasks: int) -> DataFrame:
    """``links`` (node, other) with the least of each node's neighbours and itself."""
    least = scratch.store(links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")).coalesce(tasks))
    return links.join(least, "node")


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b, both long).

    component is the smallest node that the links reach. Nulls and links of a node with itself
    are left out, so an empty table gives an empty table. Spark combines the least neighbours
    before each shuffle, and a node with very many neighbours is an ordinary skewed join.
    """
    a, b = F.col("a"), F.col("b")
    edges = scratch.store(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b).distinct())
        state, tasks = found, 1 + found[0] // TASK_LINKS
        both = edges.select(a.alias("node"), b.alias("other")).union(edges.select(b, a))
        large = with_least(both, scratch, tasks).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        down = scratch.store(large.distinct().coalesce(tasks)).select(a.alias("node"), b.alias("other"))
        small = with_least(down, scratch, tasks).select(
            F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
        edges = scratch.store(small.where(a != b).distinct().coalesce(tasks))
