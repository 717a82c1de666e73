"""Passages that recur across documents, found with Aho-Corasick automata over words.

Recurring passages are confirmed first: every window of 50 words has a least hash among its 25-word
runs, and only windows whose least run occurs in several documents are compared. For each of these
windows the first document that has it is known. The passages of first documents then become the
phrases of sharded automata, and every document is streamed through the automata of the shards that
hold its passages. A hit is extended word by word, so removal rests on the words themselves.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.bitmap import in_bitmap, key_bitmap
from ledgerwatch.llm.scratch import Scratch
from ledgerwatch.llm.words import mix, sequence_hashes, slices, word_hashes

WINDOW = 50
RUN = WINDOW // 2  # every window holds a whole run at any multiple of this position
BITMAP_BITS = 25  # 4 MB sent to each task
PHRASE_DOCS, STREAMED_DOCS = 200, 500  # documents that one task's automaton is built from, and that it reads


def least_runs(words: np.ndarray) -> np.ndarray:
    """For each window, the run with the least hash inside it.

    Least hashes crowd near zero, so they are spread again: a bitmap places keys by their top bits.
    """
    runs = sequence_hashes(words, RUN)
    span, width = WINDOW - RUN + 1, 1
    if len(runs) < span:
        return runs[:0]
    while 2 * width <= span:
        runs, width = np.minimum(runs[:-width], runs[width:]), 2 * width
    rest = span - width
    return mix(np.minimum(runs[: len(runs) - rest], runs[rest:]) if rest else runs)


def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [np.unique(least_runs(w)) for w in word_hashes(batch.column(1))]
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
        runs = np.concatenate(found) if found else np.zeros(0, np.uint64)
        yield pa.record_batch({"run": runs.view(np.int64), "doc_id": ids.astype(np.int64)})


def window_batches(recurring: np.ndarray, again: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tasks that return the windows that may recur by their runs and, if a second bitmap is given, by themselves."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(sequence_hashes(w, WINDOW)[in_bitmap(recurring, least_runs(w))]) for w in word_hashes(batch.column(1))]
            if again is not None:
                found = [f[in_bitmap(again, f)] for f in found]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
            hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.record_batch({"hash": hashes.view(np.int64), "doc_id": ids.astype(np.int64)})
    return find


def covered_words(recurring: np.ndarray, named: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tasks that return, for the named documents, the words that recurring windows cover; others are 0."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in select_batches(named, inside=True)(slices(batches)):
            covered = []
            for words in word_hashes(batch.column(1)):
                edges, starts = np.zeros(len(words) + 1, np.int64), np.flatnonzero(in_bitmap(recurring, least_runs(words)))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + WINDOW, -1)
                covered.append(np.where(np.cumsum(edges[:-1]) > 0, words, np.uint64(0)).tobytes())
            yield pa.record_batch({"doc_id": batch.column(0), "words": pa.array(covered, pa.binary())})
    return find


def symbols(words: np.ndarray) -> str:
    """One character for each word, from 20 bits of its hash."""
    return ((words >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le", "surrogatepass")


class PhraseAutomaton:
    """The passages of some documents (sorted by id), cut into runs of ``RUN`` words, as one automaton."""

    def __init__(self, sources: list[tuple[int, np.ndarray]]):
        self.sources = sources
        phrases: dict[str, list[tuple[int, int]]] = defaultdict(list)
        known = set()  # of places with equal surroundings, which hold the same windows, the first is enough
        for i, (_, words) in enumerate(sources):
            text, filled = symbols(words), words != 0
            for at in range(0, len(words) - RUN + 1, RUN):
                around = min(at, RUN), words[max(0, at - RUN) : at + WINDOW].tobytes()
                if filled[at : at + RUN].all() and around not in known:
                    known.add(around)
                    phrases[text[at : at + RUN]].append((i, at))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in phrases.items():
            self.automaton.add_word(phrase, places)
        self.automaton.make_automaton()

    def repeated(self, doc_id: int, words: np.ndarray) -> np.ndarray:
        """Which words lie in a window that a document with a smaller id has too."""
        removed, reached = np.zeros(len(words), bool), {}
        if not len(self.automaton):
            return removed
        for end, places in self.automaton.iter(symbols(words)):
            at = end + 1 - RUN
            for i, place in places:
                source_id, source = self.sources[i]
                if source_id >= doc_id or reached.get((i, at - place), -1) >= end:
                    continue
                if removed[max(0, at - RUN) : end + 1 + RUN].all():
                    break
                left = same_words(words[:at][::-1], source[:place][::-1])
                right = same_words(words[at:], source[place:])
                reached[i, at - place] = at + right - 1
                if right >= RUN and left + right >= WINDOW:
                    removed[at - left : at + right] = True
        return removed


def same_words(x: np.ndarray, y: np.ndarray) -> int:
    """How many words from the start on are the same, up to the first that no window covers."""
    n, step = min(len(x), len(y)), 64
    for begin in range(0, n, step):
        a, b = x[begin : min(n, begin + step)], y[begin : min(n, begin + step)]
        differ = np.flatnonzero((a != b) | (a == 0))
        if len(differ):
            return begin + int(differ[0])
    return n


def stream_shard(sources: pa.Table, streamed: pa.Table) -> pa.Table:
    """Build a shard's automaton and locate its passages in the documents sent to it."""
    def rows(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        for doc_id, words in zip(table.column(0), table.column(3), strict=True):
            yield doc_id.as_py(), np.frombuffer(words.as_buffer(), np.uint64)
    automaton = PhraseAutomaton(sorted(rows(sources), key=lambda s: s[0]))
    found = [(doc_id, np.packbits(automaton.repeated(doc_id, words)).tobytes()) for doc_id, words in rows(streamed)]
    return pa.table({"doc_id": pa.array([f[0] for f in found], pa.int64()), "removed": pa.array([f[1] for f in found], pa.binary())})


def id_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"key": mix(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64)})


def select_batches(bitmap: np.ndarray, inside: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tasks that keep the documents whose id is, or isn't, in the bitmap."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_bitmap(bitmap, mix(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))
            yield batch.filter(pa.array(found == inside))
    return select


def keep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the removed words of (doc_id, text, removed), where removed lists bit masks over the words."""
    for batch in batches:
        counts, dropped, kept_texts = [], [], []
        for text, masks in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words), bool)
            for mask in masks.as_py() or []:
                gone |= np.unpackbits(np.frombuffer(mask, np.uint8), count=len(words)).astype(bool)
            counts.append(len(words))
            dropped.append(int(gone.sum()))
            kept_texts.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if gone.any() else b" ".join(words))
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                               "n_removed": pa.array(dropped, pa.int64()), "kept": pa.array(kept_texts, pa.binary()).cast(pa.string())})


def repeated_words(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, removed): bit masks over the words of each document that has repeated passages."""
    runs = rows.mapInArrow(run_batches, "run long, doc_id long").groupBy("run").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    recurring = key_bitmap(runs, "run", BITMAP_BITS)
    schema = "hash long, doc_id long"
    windows = rows.mapInArrow(window_batches(recurring), schema)
    first = scratch.store(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where("first < last").select("hash", "first"))
    # only windows that do recur are sent to their first document
    again = key_bitmap(first, "hash", BITMAP_BITS)
    pairs = scratch.store(rows.mapInArrow(window_batches(recurring, again), schema).join(first, "hash").where(
        "doc_id > first").select("doc_id", "first").distinct())
    scratch.drop(first)
    # words are kept just for the documents of these pairs
    named = key_bitmap(pairs.select(F.explode(F.array("doc_id", "first"))).mapInArrow(id_keys, "key long"), "key", BITMAP_BITS)
    docs = scratch.store(rows.mapInArrow(covered_words(recurring, named), "doc_id long, words binary"))
    firsts = scratch.store(pairs.select("first").distinct())
    shards = max(1, -(-firsts.count() // PHRASE_DOCS))
    shard = F.pmod(F.xxhash64("first"), F.lit(shards)).alias("shard")
    streamed = scratch.store(pairs.select("doc_id", shard).distinct())
    # a shard whose passages are in very many documents is copied, and its documents are split over the copies
    copies = scratch.store(streamed.groupBy("shard").agg(F.ceil(F.count("*") / STREAMED_DOCS).cast("int").alias("copies")))
    streamed = streamed.join(copies, "shard").select(
        "doc_id", "shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), "copies").cast("int").alias("copy"))
    sources = firsts.select(F.col("first").alias("doc_id"), shard).join(copies, "shard").select(
        "doc_id", "shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))

    def with_words(ids: DataFrame, name: str) -> DataFrame:
        return ids.join(docs.select("doc_id", F.col("words").alias(name)), "doc_id").select(
            F.col("doc_id").alias(f"{name}_id"), F.col("shard").alias(f"{name}_shard"), F.col("copy").alias(f"{name}_copy"), name
        ).groupBy(f"{name}_shard", f"{name}_copy")
    located = with_words(sources, "phrases").cogroup(with_words(streamed, "text")).applyInArrow(
        stream_shard, "doc_id long, removed binary")
    removed = scratch.store(located.groupBy("doc_id").agg(F.collect_list("removed").alias("removed")))
    scratch.drop(docs)
    return removed


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove words that repeat a passage of a document with a smaller id.

    A window is 50 consecutive words (runs without white space, compared as they are) of one document.
    A word goes if it lies in a window that also occurs in a document with a smaller id; all windows
    are judged on the input. Returns one row per input row: (doc_id, n_words, n_removed, kept), where
    kept has the remaining words joined by one space. A null or empty text has no words. Ids must be
    unique and not null; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    removed = repeated_words(rows, scratch)
    changed = key_bitmap(removed.select("doc_id").mapInArrow(id_keys, "key long"), "key")
    schema, result = "doc_id long, text string", "doc_id long, n_words long, n_removed long, kept string"
    nothing = F.lit(None).cast("array<binary>").alias("removed")
    same = rows.mapInArrow(select_batches(changed, inside=False), schema).select("doc_id", "text", nothing)
    cut = rows.mapInArrow(select_batches(changed, inside=True), schema).join(removed, "doc_id", "left")
    return same.mapInArrow(keep_batches, result).union(cut.mapInArrow(keep_batches, result))


def summarise_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document of the corpus: word counts and a digest of the kept text."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
