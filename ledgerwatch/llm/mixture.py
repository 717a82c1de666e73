"""Mix the sources of a corpus to target weights, in Spark expressions only.

Documents are dealt into blocks within their source. A source gives as many whole passes over its
blocks, and as much of a further pass, as its target asks for. How many blocks each output shard gets
of each source is drawn by a splitting tree: the shards are halved again and again, and each half's
share of every source follows the multivariate hypergeometric distribution, as if all blocks had been
shuffled together. Shards then take disjoint runs of each source's permuted blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST = 3  # times that a source, and so each document, is used at most
BLOCK_ROWS, BLOCKS = 256, 4096  # rows of a block, and blocks of a source at most: beyond that blocks grow


def uniform(*keys: Column | str) -> Column:
    """A fixed number from 0 to 1 for these keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add source_no, weight and target (words) to rows of source, source_size and n_docs.

    Weights follow the sources' order, null last. Targets share the corpus' size by weight; a target over
    ``MOST`` times its source stops there and the rest shares what is left. With sources in the order of
    that limit per weight, each needs only the sums before it to know whether it stops.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    limit, everything = F.col("source_size") * float(MOST), Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sources.withColumn("source_no", F.row_number().over(ordered))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(rising), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0)))
    found = numbered.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    free = F.col("level") * F.col("weight") <= F.col("limit")
    shared = F.max(F.when(free, F.col("level"))).over(everything)
    return found.withColumn("target", F.when(free, shared * F.col("weight")).otherwise(F.col("limit"))).drop("limit", "level")


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, taken back by the factors between."""
    x = n + 8.0
    series = x * F.log(x) - x + 0.5 * F.log(x * 6.283185307179586) + 1 / (12 * x) - 1 / (360 * x * x * x)
    # each product starts from a double, since integers would overflow from 1,290 blocks on
    return series - F.log((n + 1.0) * (n + 2) * (n + 3) * (n + 4)) - F.log((n + 5.0) * (n + 6) * (n + 7) * (n + 8))


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``marked`` among ``total`` are in ``drawn`` draws, by inversion of ``u``.

    The search spans twelve standard deviations to either side of the mean.
    """
    def log_choose(n: Column, k: Column) -> Column:
        return log_factorial(n) - log_factorial(k) - log_factorial(n - k)

    def log_weight(k: Column) -> Column:
        return log_choose(marked, k) + log_choose(total - marked, drawn - k)

    mean = marked.cast("double") * drawn / F.greatest(total, F.lit(1))
    reach = 12 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 12
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach)).cast("int")
    high = F.least(marked, drawn, F.ceil(mean + reach)).cast("int")
    top = log_weight(F.least(F.greatest(F.round(mean).cast("int"), low), high))
    weights = F.transform(F.sequence(low, high), lambda k: F.exp(log_weight(k) - top))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("passed"))

    def count_passed(weights: Column) -> Column:
        goal = u * F.aggregate(weights, F.lit(0.0), lambda s, w: s + w)
        return F.aggregate(weights, start, lambda s, w: F.struct(
            (s["sum"] + w).alias("sum"), (s["passed"] + F.when(s["sum"] <= goal, 1).otherwise(0)).alias("passed")),
            lambda s: s["passed"])
    return low + F.get(F.transform(F.array(weights), count_passed), F.lit(0))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, shard, first, last): which of its permuted blocks a source gives to each shard.

    ``quotas`` has source_no and blocks, one row per source. All blocks are placed, shards get equal
    numbers of blocks up to rounding, and the split of each half depends only on the half above it.
    """
    scratch = Scratch(quotas.sparkSession)
    ordered = F.sort_array(F.collect_list(F.struct("source_no", "blocks")))
    tree = quotas.agg(ordered.alias("q")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("q.source_no").alias("numbers"),
        F.transform("q.blocks", lambda b: b.cast("int")).alias("blocks"))
    width = shards
    while width > 1:
        middle = ((F.col("low") + F.col("high")) / 2).cast("int")
        all_blocks = F.aggregate("blocks", F.lit(0), lambda s, b: s + b)
        room = F.round(all_blocks.cast("double") * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("int")
        start = F.struct(all_blocks.alias("total"), room.alias("room"), F.slice("blocks", 1, 0).alias("left"))

        def draw(state: Column, blocks: Column) -> Column:
            u = uniform(F.lit(seed), "low", "high", F.size(state["left"]))
            taken = hypergeometric(state["total"], blocks, state["room"], u)
            return F.transform(F.array(taken), lambda t: F.struct(
                (state["total"] - blocks).alias("total"), (state["room"] - t).alias("room"),
                F.concat(state["left"], F.array(t)).alias("left")))[0]
        halves = tree.withColumn("middle", middle).withColumn(
            "left", F.when(F.col("high") - F.col("low") > 1, F.aggregate("blocks", start, draw, lambda s: s["left"])))
        rest = F.zip_with("blocks", "left", lambda b, t: b - t)
        whole = F.array(F.struct("low", "high", "blocks"))
        parts = F.array(F.struct("low", F.col("middle").alias("high"), F.col("left").alias("blocks")),
                        F.struct(F.col("middle").alias("low"), "high", rest.alias("blocks")))
        # stored at each level, so that no plan holds the draws of several levels
        tree = scratch.store(scratch.store(halves).select(
            "numbers", F.explode(F.when(F.col("left").isNull(), whole).otherwise(parts)).alias("part")).select("numbers", "part.*"))
        width = (width + 1) // 2
    rows = tree.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("numbers", "blocks")).alias("part"))
    before = Window.partitionBy("source_no").orderBy("shard")
    last = F.sum("blocks").over(before)
    return rows.select("shard", F.col("part.numbers").alias("source_no"), F.col("part.blocks").alias("blocks")).select(
        "source_no", "shard", (last - F.col("blocks")).alias("first"), last.alias("last"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, shards: int = 16, seed: int = 1) -> DataFrame:
    """Choose how often each document is used and in which output shard.

    Returns one row per input row: (doc_id, source, size, source_size, target, places). size counts the
    text's words. places has one entry per use, at most ``MOST``: (copy, shard, place), where place is a
    random long by which a shard sorts its documents. Words used of a source differ from its target by
    half a document at most. A null or empty text has size 0 and may be used or not. A null source is a
    source of its own. The same rows, weights and seed give the same result.
    """
    scratch = Scratch(docs.sparkSession)
    sized = scratch.store(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = scratch.store(source_targets(sources, weights).withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")).withColumn(
        "n_blocks", F.least(F.ceil(F.col("n_docs") / BLOCK_ROWS), F.lit(BLOCKS)).cast("int")))
    named = sources.withColumnRenamed("source", "name")
    dealt = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_blocks").cast("int"))
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(seed)), "block")
    words = dealt.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"),
                                                    F.first("rest").alias("rest"))
    # of the last, partial pass: whole blocks, then one block of which some documents are used
    blocks = scratch.store(words.withColumn("before", F.sum("words").over(permuted) - F.col("words")).withColumn(
        "part", F.greatest(F.lit(0.0), F.least(F.col("words").cast("double"), F.col("rest") - F.col("before")))))
    uses = blocks.select("source_no", "block", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("copy"), "passes", "part").where(
        (F.col("copy") < F.col("passes")) | (F.col("part") > 0))
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("block", "copy", F.lit(seed + 1)), "block", "copy")
    uses = scratch.store(uses.withColumn("nth", F.row_number().over(order) - 1))
    runs = scratch.store(split_quotas(uses.groupBy("source_no").agg(F.count("*").alias("blocks")), shards, seed))
    placed = uses.join(runs, "source_no").where("nth >= first and nth < last").groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("uses"))
    blocks = scratch.store(blocks.select("source_no", "block", "words", "part").join(placed, ["source_no", "block"], "left"))
    rows = dealt.join(blocks, ["source_no", "block"])
    split = (F.col("part") > 0) & (F.col("part") < F.col("words"))
    within = Window.partitionBy("source_no", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cut = rows.where(split).withColumn("in_part", F.sum("size").over(within) - F.col("size") / 2 <= F.col("part"))
    rows = rows.where(~split).withColumn("in_part", F.lit(True)).unionByName(cut)
    used = F.filter(F.coalesce("uses", F.slice("uses", 1, 0)), lambda u: (u["copy"] < F.col("passes")) | F.col("in_part"))
    places = F.transform(used, lambda u: F.struct(u["copy"], u["shard"], F.xxhash64("doc_id", u["copy"], F.lit(seed + 3)).alias("place")))
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       F.coalesce(places, F.from_json(F.lit("[]"), "array<struct<copy:int,shard:int,place:bigint>>")).alias("places"))


def summarise_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document of the corpus, in words."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"),
                        F.col("places.shard").alias("shards"))
