"""Benchmark passages inside documents, in Spark expressions only.

Where a document has a word shingle of the benchmark, a window as long as the item that shingle comes
from is laid over it, moved inside the text where it would reach past an end. A text shorter than the
item is one window. Windows and items get SimHash fingerprints. The fingerprints are cut into blocks,
and items are listed under every block value within two bits of their own, so each window meets all
items of its length whose fingerprints differ in at most ``RADIUS`` bits. The shingles of window and
item, weighted by how often they occur, then decide.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.scratch import Scratch

SHINGLE = 5
BLOCKS = (11, 11, 11, 11, 10, 10)  # bits of each fingerprint block
RADIUS = 17  # six blocks cannot all differ in three bits or more
NARROW, WIDE = 16, 32  # bits of the counters that share a 64-bit sum


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_numbers(text: Column) -> Column:
    """The 64-bit hash of each lower-case word."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(numbers: Column) -> Column:
    """The hash of every run of five words, by position; none for fewer words."""
    def at(w: Column) -> Column:
        every = F.transform(w, lambda n, i: F.xxhash64(n, *(F.get(w, i + k) for k in range(1, SHINGLE))))
        return F.slice(every, F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0)))
    return bound(numbers, at)


def fingerprint(numbers: Column) -> Column:
    """SimHash: each bit is the majority of that bit over the words."""
    def bits(counter: int, w: Column) -> Column:
        result = F.lit(0).cast("long")
        for k in range(counter):
            result = result.bitwiseOR(bound(lane_sums(w, k, counter), partial(majorities, k, counter, F.size(w))))
        return result
    return bound(numbers, lambda w: F.when(F.size(w) < 1 << NARROW, bits(NARROW, w)).otherwise(bits(WIDE, w)))


def lane_sums(numbers: Column, k: int, counter: int) -> Column:
    """How many numbers have bit k, k + counter, k + 2 * counter and so on, in ``counter`` bits each."""
    lanes = F.lit(sum(1 << lane for lane in range(0, 64, counter)))
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, n: s + F.shiftrightunsigned(n, k).bitwiseAND(lanes))


def majorities(k: int, counter: int, n: Column, sums: Column) -> Column:
    """The bits that more than half of ``n`` numbers have, from their ``lane_sums``."""
    found = F.lit(0).cast("long")
    for lane in range(0, 64, counter):
        count = F.shiftrightunsigned(sums, lane).bitwiseAND(F.lit((1 << counter) - 1).cast("long"))
        found = found.bitwiseOR(F.when(2 * count > n, F.lit(1 << (k + lane) if k + lane < 63 else -(1 << 63)).cast("long"))
                                .otherwise(F.lit(0).cast("long")))
    return found


def fingerprints(numbers: Column) -> Column:
    """One fingerprint over all words and one over each different word once.

    Where few words repeat often, their shares decide the first one, and texts of the same words may differ in it.
    """
    return F.array(fingerprint(numbers), fingerprint(F.array_distinct(numbers)))


def blocks(print_: Column) -> Column:
    """The fingerprint's blocks as (block, value)."""
    parts, low = [], 0
    for i, bits in enumerate(BLOCKS):
        value = F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << bits) - 1).cast("long")).cast("int")
        parts.append(F.struct(F.lit(i).alias("block"), value.alias("value")))
        low += bits
    return F.array(*parts)


def near_blocks(print_: Column) -> Column:
    """All (block, value) within two bits of the fingerprint's own."""
    flips = F.array(*(F.array(*(F.lit(f) for f in sorted({(1 << a) | (1 << b) for a in range(n) for b in range(n)} | {0}))) for n in BLOCKS))
    return F.flatten(F.transform(blocks(print_), lambda b: F.transform(
        F.get(flips, b["block"]), lambda f: F.struct(b["block"].alias("block"), b["value"].bitwiseXOR(f).alias("value")))))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item's text: (doc_id, item_id, start_word, similarity), best place per item.

    ``benchmark`` has item_id and text. Words are compared in lower case. The similarity of a window and
    an item is the sum over their five-word shingles of the smaller count, divided by that of the larger
    one; pairs under ``percent`` / 100 are left out. Items of under five words are too short to tell and
    match nothing, and so do null texts. Clean documents give no row. Rows repeated with the same id and
    words count once. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    items = scratch.store(benchmark.select("item_id", word_numbers(F.col("text")).alias("words")).where(
        F.size("words") >= SHINGLE).distinct().select(
        "item_id", "words", F.size("words").alias("length"), fingerprints(F.col("words")).alias("prints")))
    spots = scratch.store(items.select("length", F.posexplode(shingles(F.col("words"))).alias("offset", "shingle")).distinct())
    seeds = scratch.store(spots.select("shingle").distinct())
    # every shingle of every document meets the benchmark's
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    hits = scratch.store(rows.select("doc_id", F.posexplode(shingles(word_numbers(F.col("text")))).alias("at", "shingle")).join(
        seeds, "shingle"))
    starts = scratch.store(hits.join(spots, "shingle").select(
        "doc_id", (F.col("at") - F.col("offset")).alias("start"), "length").distinct())
    texts = scratch.store(rows.join(scratch.store(starts.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", word_numbers(F.col("text")).alias("words")).distinct().withColumn("size", F.size("words")))
    inside = F.greatest(F.least(F.col("start"), F.col("size") - F.col("length")), F.lit(0))
    starts = starts.join(texts.select("doc_id", "size"), "doc_id").select("doc_id", inside.alias("start"), "length").distinct()
    windows = starts.join(texts, "doc_id").select(
        "doc_id", "start", "length", F.least("length", "size").alias("held"),
        F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
    windows = scratch.store(windows.withColumn("prints", fingerprints(F.col("window"))))
    keys = windows.select("doc_id", "start", "length", "held", F.posexplode("prints").alias("kind", "print")).withColumn(
        "key", F.explode(blocks(F.col("print"))))
    listed = items.select("item_id", "length", F.posexplode("prints").alias("kind", "item_print")).withColumn(
        "key", F.explode(near_blocks(F.col("item_print"))))
    pairs = keys.join(listed, ["length", "kind", "key"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(
        "doc_id", "start", "length", "held", "item_id").distinct()
    # weighted similarity
    pairs = scratch.store(pairs)
    theirs = items.select("item_id", F.explode(shingles(F.col("words"))).alias("shingle")).groupBy("item_id", "shingle").agg(
        F.count("*").alias("wanted"))
    ours = pairs.join(windows.select("doc_id", "start", "length", "window"), ["doc_id", "start", "length"]).select(
        "doc_id", "start", "length", "held", "item_id", F.explode(shingles(F.col("window"))).alias("shingle"))
    common = ours.groupBy("doc_id", "start", "length", "held", "item_id", "shingle").agg(F.count("*").alias("found")).join(
        theirs, ["item_id", "shingle"]).groupBy("doc_id", "item_id", "start", "length", "held").agg(
        F.sum(F.least("found", "wanted")).alias("common"))
    total = F.col("length") + F.col("held") - 2 * (SHINGLE - 1) - F.col("common")
    similar = common.where(100 * F.col("common") >= percent * total).withColumn("similarity", F.col("common") / total)
    return similar.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.similarity")


def find_corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that hold benchmark items."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"))
