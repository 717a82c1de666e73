"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte's code length comes from the
longest context seen in that language, with an escape to shorter ones where the byte is new there.
The trees are frozen after training and laid out as one table of code lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.sampling import drawn
from ledgerwatch.llm.words import PIECE, column_bytes

ORDER = 3
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Frozen code lengths. ``symbol`` maps bytes to symbols, ``node`` three symbols to the longest known
    context, ``bits`` (node * symbols + next symbol) to one code length per language."""

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray
    symbols: int

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        total = np.zeros(len(self.languages))
        before = np.zeros(ORDER, np.int64)
        for begin in range(0, len(data), PIECE):
            s = np.concatenate([before, self.symbol[data[begin : begin + PIECE]]])
            context = (s[:-3] * self.symbols + s[1:-2]) * self.symbols + s[2:-1]
            total += self.bits[self.node[context] * self.symbols + s[3:]].sum(axis=0, dtype=np.float64)
            before = s[-ORDER:]
        return total


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, code, n): how often each byte follows each three bytes; zero bytes stand before a text."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        by_language: dict[str, list[np.ndarray]] = {}
        for i, lang in enumerate(batch.column(0).to_pylist()):
            b = np.concatenate([np.zeros(ORDER, np.uint8), data[offsets[i] : offsets[i + 1]]]).astype(np.int64)
            by_language.setdefault(lang, []).append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
        for lang, codes in by_language.items():
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(code), pa.string()), "code": code, "n": n.astype(np.int64)})


def build_trees(languages: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray, cells: int) -> ContextTrees:
    """Trees from counts of four-byte codes; the rarest long contexts go if the table would exceed ``cells``."""
    if not languages:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32), 1)
    seen = np.unique(np.concatenate([code >> shift & 255 for shift in (0, 8, 16, 24)] + [np.zeros(1, np.int64)]))
    symbol = np.full(256, len(seen), np.int64)  # bytes never seen share the last symbol
    symbol[seen] = np.arange(len(seen))
    size, count = len(seen) + 1, len(languages)
    recent = [symbol[code >> shift & 255] for shift in (0, 8, 16, 24)]
    node = np.zeros(size**ORDER, np.int32)
    tables, nodes = [np.full((1, size, count), 1 / 256)], 1
    parent = np.zeros(1, np.int64)  # the node of each context of the order below, by context code
    for order in range(ORDER + 1):
        context = np.zeros(len(code), np.int64)
        for k in range(order, 0, -1):
            context = context * size + recent[k]
        known, where = np.unique(context, return_inverse=True)
        if order:
            often = np.bincount(where, n)
            room = max(0, cells // (size * count) - nodes)
            kept = np.sort(np.argsort(-often, kind="stable")[:room])
        else:
            kept = np.zeros(1, np.int64)
        rank = np.full(len(known), -1)
        rank[kept] = np.arange(len(kept))
        counts = np.zeros((len(kept), size, count))
        use = rank[where] >= 0
        np.add.at(counts, (rank[where][use], recent[0][use], lang[use]), n[use])
        kinds, total = (counts > 0).sum(axis=1, keepdims=True), counts.sum(axis=1, keepdims=True)
        shorter = np.concatenate(tables)[parent[known[kept] % len(parent)]]
        escaped = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0) * shorter
        table = np.where(counts > 0, counts / np.maximum(total + kinds, 1), escaped)
        if order == 0:
            tables, nodes = [table], 1
            continue
        parent = np.tile(parent, size**order // len(parent))
        parent[known[kept]] = nodes + np.arange(len(kept))
        tables.append(table)
        nodes += len(kept)
    node[:] = parent
    bits = -np.log2(np.concatenate(tables)).astype(np.float32)
    return ContextTrees(languages, symbol, node, bits.reshape(-1, count), size)


def train(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, rows_per_language: int = 2000,
          cells: int = 1 << 22) -> ContextTrees:
    """Learn from about ``rows_per_language`` rows of each language, chosen by a hash of the id.

    ``cells`` bounds the table that every task receives (4 bytes each).
    """
    rows = labelled.select(F.xxhash64(id_col).alias("pick"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    share = rows.groupBy("lang").agg((F.lit(rows_per_language) / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where(  # one row per language
        drawn(F.col("pick"), F.col("share")))
    counts = chosen.select("lang", "text").mapInArrow(count_contexts, "lang string, code long, n long")
    found = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "code"])
    languages = sorted(found["lang"].unique())
    lang = np.searchsorted(np.array(languages, object), found["lang"].to_numpy(object)) if languages else np.zeros(0, np.int64)
    return build_trees(languages, lang, found["code"].to_numpy(np.int64), found["n"].to_numpy(np.float64), cells)


def predict_batches(trees: ContextTrees) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            languages, scores = [], []
            for i, text in enumerate(batch.column(1)):
                best, score = UNKNOWN, 0.0
                if trees.languages and any(map(str.isalpha, text.as_py() or "")):
                    bits = trees.code_lengths(data[offsets[i] : offsets[i + 1]])
                    best = trees.languages[int(bits.argmin())]
                    score = float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())
                languages.append(best)
                scores.append(score)
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(languages, pa.string()),
                                   "score": pa.array(scores, pa.float64())})
    return predict


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language whose tree codes each whole text shortest: (doc_id, lang_pred, score), one row per row.

    score is that language's probability if all were equally likely beforehand. A null text, a text
    without a letter, and every text if nothing was learned, get ``und`` and 0. Only the text is read.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        predict_batches(trees), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the corpus, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trees = train(docs.where(~held_out()), "doc_id", "text", "lang")
    return identify_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
