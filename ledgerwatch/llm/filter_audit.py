"""How text filters interact: what each removes, alone and after the others, in every order.

A text's failing filters form a bit mask, and counts per mask answer all questions about orders. Exact
duplicates are found with radix tries. Texts are range-partitioned by prefixes that are as long as it takes to
part neighbouring texts; each range becomes one compressed trie, whose terminals hold the smallest id of their text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIE_BYTES = 1 << 24  # text per trie, on average
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LATER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
SYMBOLS = re.compile(rb"[#$%&*|]")


def too_short(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 200


def repetitive(text: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 50 * len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    return 100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * len(text.translate(None, LATER_BYTES))


def has_symbols(text: bytes, words: list[bytes]) -> bool:
    return SYMBOLS.search(text) is not None


FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": too_short, "B": repetitive, "C": shouting, "D": has_symbols}
DUPLICATE = "E"


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    first = int(differ.argmax()) if n else 0
    return first if n and differ[first] else n


class Node:
    """The end of an edge that reads ``label``; ``least`` is the smallest id of the text that ends here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes = b""):
        self.label, self.children, self.least = label, {}, None

    def insert(self, text: bytes, doc_id: int) -> Node:
        """Add a whole text below this root and return its terminal."""
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                cut = common_length(child.label, text[at : at + len(child.label)])
                fork = node.children[text[at]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        if node.least is None or doc_id < node.least:
            node.least = doc_id
        return node


def parting_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shortest prefix of each sorted text that the text before it does not have."""
    before = b""
    for batch in batches:
        found = []
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            if text != before:
                found.append(text[: common_length(before, text) + 1])
                before = text
        yield pa.record_batch({"prefix": pa.array(found, pa.binary())})


def trie_bounds(texts: DataFrame) -> list[bytes]:
    """Sorted prefixes that cut the texts into ranges of about ``TRIE_BYTES``.

    Every text has a chance in proportion to its length to give a bound; only ranges depend on the draw, not results.
    """
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    drawn = texts.where(chance * TRIE_BYTES < F.octet_length("text")).select("text").orderBy("text")
    found = drawn.mapInArrow(parting_prefixes, "prefix binary").distinct().toPandas()  # some bytes per trie
    return sorted(map(bytes, found["prefix"]))


def judge(bounds: list[bytes], filters: dict[str, Callable[[bytes, list[bytes]], bool]]):
    """Tasks that run the filters on each text and send it to its trie.

    Of equal texts in a batch only the smallest id's goes on: the others are known to be duplicates.
    """
    duplicate = 1 << len(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            least, masks, tries = {}, [], []
            for doc_id, text in zip(ids, texts, strict=True):
                least[text] = min(doc_id, least.get(text, doc_id))
            for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True)):
                words = text.split()  # of bytes: at spaces and the control characters 9 to 13
                mask = sum(1 << bit for bit, fails in enumerate(filters.values()) if fails(text, words))
                if doc_id > least[text]:
                    masks.append(mask | duplicate)
                    tries.append(doc_id % (len(bounds) + 1))
                    texts[i] = None
                else:
                    masks.append(mask)
                    tries.append(bisect_right(bounds, text))
            yield pa.record_batch({
                "trie": pa.array(tries, pa.int64()), "doc_id": batch.column(0), "part": batch.column(2),
                "mask": pa.array(masks, pa.int32()), "text": pa.array(texts, pa.binary())})
    return run


def mark_duplicates(duplicate: int):
    """Groups that build one trie and then give the duplicate's bit to each text with a smaller id at its terminal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, kept = Node(), []
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            kept.append((batch.select(["doc_id", "part", "mask"]),
                         [None if text is None else root.insert(text, doc_id) for doc_id, text in rows]))
        for batch, ends in kept:
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("mask").to_pylist(), ends, strict=True)
            masks = [mask | duplicate if end and doc_id > end.least else mask for doc_id, mask, end in rows]
            yield batch.set_column(2, "mask", pa.array(masks, pa.int32()))
    return run


def failing_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                  filters: dict[str, Callable[[bytes, list[bytes]], bool]] = FILTERS) -> DataFrame:
    """(doc_id, part, mask) for every row: bit i is set if the i-th filter fails, the next bit for a duplicate.

    A filter gets the text's UTF-8 bytes and its words. A duplicate is a text that a smaller id has as well; rows
    that share an id are not each other's duplicates. A null text counts as empty, a null part as the
    empty string, a null id as greater than all others. Other columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(part_col), F.lit("")).alias("part"))
    judged = texts.mapInArrow(judge(trie_bounds(texts), filters), "trie long, doc_id long, part string, mask int, text binary")
    return judged.groupBy("trie").applyInArrow(mark_duplicates(1 << len(filters)), "doc_id long, part string, mask int")


def every_step(letters: str) -> str:
    """All steps of all orders of the filters as JSON: the filter's own bit and the bits before it."""
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    return json.dumps([
        {"filter_order": "".join(order), "step": i + 1, "own": bit[letter], "before": sum(bit[x] for x in order[:i])}
        for order in permutations(letters) for i, letter in enumerate(order)])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                  filters: dict[str, Callable[[bytes, list[bytes]], bool]] = FILTERS) -> DataFrame:
    """What each filter removes at each place of each order, per part of the corpus.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley), one row
    per part, order and step. removed counts documents that fail the step's filter first, redundant those that
    failed an earlier one too, unique_fails those that fail no other. good_lost and toxic_lost count the removed with
    quality 1 and toxic 1 in ``labels`` (doc_id, quality, toxic); of several labels of a document any 1 counts, and
    a null is none. shapley sums the filter's removals over all orders. For rows see ``failing_masks``; an
    empty corpus has no parts and so no rows.
    """
    rated = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = failing_masks(docs, id_col, text_col, part_col, filters).join(rated, "doc_id", "left")
    cells = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    letters = "".join(filters) + DUPLICATE
    steps = F.from_json(F.lit(every_step(letters)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    mask, own, before = F.col("mask"), F.col("s.own"), F.col("s.before")
    fails, earlier = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(value, condition):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))
    # a document leaves at each of its failing filters in the same number of orders
    orders = F.lit(factorial(len(letters))) / F.greatest(F.bit_count(mask), F.lit(1))
    return cells.select("*", F.explode(steps).alias("s")).groupBy("part", "s.filter_order", "s.step").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"), total("n", mask == own).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * orders.cast("long")).otherwise(0)).alias("shapley"))


def audit_corpus_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the corpus' filters, per language."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
