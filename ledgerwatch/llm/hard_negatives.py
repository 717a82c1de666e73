"""Hard negatives for contrastive training, by exact integer similarity.

Anchors are compared with all vectors in tiles of 64-bit integers, multiplied by Strassen's recursion. Every
task keeps small heaps: first each anchor's most similar vectors of its own label, the positives, then for each positive the
most similar vectors of other labels within a window below it. Heaps of different tasks merge into the same result in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.scratch import Scratch

TILE = 512  # anchors and candidates of one product
LEAF = 32  # size from which products are split
ANCHOR_BYTES = 1 << 24  # anchors sent to all tasks at a time
SCORED = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b in integers; by way of doubles where no sum can pass their 53 exact bits."""
    def top(x: np.ndarray) -> float:
        return max(float(x.max(initial=0)), -float(x.min(initial=0)))
    if top(a) * top(b) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices of any shape; odd sides are padded with zeros.

    Additions wrap at 64 bits, so the result is exact wherever it fits in 64 bits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, p = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :p], b[:j, p:], b[j:, :p], b[j:, p:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:m, :n]


@dataclass
class Heaps:
    """The best ``most`` entries (score, then smaller id) of each of ``n`` rows, as flat sorted columns."""

    n: int
    most: int

    def __post_init__(self):
        self.row, self.score, self.other = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(self.n, np.iinfo(np.int64).min)  # what a new entry has to reach

    def add(self, row: np.ndarray, score: np.ndarray, other: np.ndarray) -> None:
        """Merge further entries; an entry that comes again counts once."""
        if not len(row):
            return
        row, score, other = (np.concatenate(x) for x in ((self.row, row), (self.score, score), (self.other, other)))
        order = np.lexsort([other, ~score, row])
        row, score, other = row[order], score[order], other[order]
        again = (np.diff(row) == 0) & (np.diff(score) == 0) & (np.diff(other) == 0)
        keep = np.append(True, ~again)
        row, score, other = row[keep], score[keep], other[keep]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.worst[row[place == self.most - 1]] = score[place == self.most - 1]
        keep = place < self.most
        self.row, self.score, self.other = row[keep], score[keep], other[keep]


@dataclass
class Anchors:
    """Anchors that all tasks get, in order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scale: int


def quantized(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component as int64, with ``width`` columns: cut or padded with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, inside = np.zeros((len(sizes), width), np.int64), place < width
    whole = np.clip(np.floor(scale * values[inside]), -(2.0**63), np.nextafter(2.0**63, 0))
    found[row[inside], place[inside]] = whole.astype(np.int64)
    return found


def tiles(n: int) -> Iterator[slice]:
    return (slice(at, at + TILE) for at in range(0, n, TILE))


def nearest_alike(anchors: Anchors, most: int):
    """Tasks that find for each anchor the ``most`` best other vectors of its label among their rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(anchors.ids), most)
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            vectors = quantized(batch.column(2), anchors.vectors.shape[1], anchors.scale)
            for label in np.unique(labels):
                mine, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(labels == label)
                for rows in (mine[t] for t in tiles(len(mine))):
                    for others in (theirs[t] for t in tiles(len(theirs))):
                        scores = strassen(anchors.vectors[rows], vectors[others].T)
                        fits = (scores >= heaps.worst[rows, None]) & (anchors.ids[rows, None] != ids[others])
                        i, j = np.nonzero(fits)
                        heaps.add(rows[i], scores[i, j], ids[others[j]])
        yield pa.record_batch({"anchor_id": anchors.ids[heaps.row], "positive_id": heaps.other, "positive_score": heaps.score,
                               "other_id": heaps.other, "score": heaps.score})
    return run


def nearest_below(anchors: Anchors, pairs: np.ndarray, most: int):
    """Tasks that find for each row (anchor's place, positive id, its score, least and greatest score) of ``pairs``
    the ``most`` best vectors of other labels with a score in between."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(pairs), most)
        place, positive, positive_score, least, greatest = pairs.T
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            vectors = quantized(batch.column(2), anchors.vectors.shape[1], anchors.scale)
            for rows in tiles(len(anchors.ids)):
                for others in tiles(len(ids)):
                    scores = strassen(anchors.vectors[rows], vectors[others].T)
                    other_label = (anchors.labels[rows, None] != labels[others]) & (anchors.ids[rows, None] != ids[others])
                    low, high = np.searchsorted(place, [rows.start, rows.stop])
                    for some in (slice(at, min(at + TILE, high)) for at in range(low, high, TILE)):
                        at = place[some] - rows.start
                        found = scores[at]
                        floor = np.maximum(least[some], heaps.worst[some])
                        i, j = np.nonzero((found >= floor[:, None]) & (found <= greatest[some, None]) & other_label[at])
                        heaps.add(some.start + i, found[i, j], ids[others][j])
        yield pa.record_batch({"anchor_id": anchors.ids[place[heaps.row]], "positive_id": positive[heaps.row],
                               "positive_score": positive_score[heaps.row], "other_id": heaps.other, "score": heaps.score})
    return run


def best(found: DataFrame, most: int, *keys: str) -> DataFrame:
    """Merge the tasks' heaps: the ``most`` best entries for each of ``keys``, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    A component x becomes floor(scale * x) and a score is the integer inner product with the anchor. An anchor's positives are
    its ``positives`` best other rows of the same label. Their negatives are the ``negatives`` best rows of other
    labels that score from ``low`` to ``high`` per cent of the positive. Higher scores come first, then smaller ids.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows with a null id, label or vector,
    or with a null or non-finite component, take no part. A shorter vector is continued with zeros. Scores
    must fit in 64 bits. A row that is repeated in full counts once; if an anchor's id has several rows, the
    first by label and vector is the anchor, and none of them is its positive or negative. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.withColumn("__anchor", is_anchor).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), "__anchor")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    anchors = scratch.store(rows.where("__anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*"))
    count, width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    turns = 1 + count * max(width, 1) * 8 // ANCHOR_BYTES
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(turns))
    candidates, found = rows.select("vec_id", "label", "vector"), []
    for i in range(turns):  # each turn sends about ANCHOR_BYTES of anchors through all rows
        sent = anchors.where(turn == i).orderBy("vec_id").toArrow()
        if not len(sent):
            continue
        block = Anchors(sent["vec_id"].to_numpy(), sent["label"].to_numpy(),
                        quantized(sent["vector"].combine_chunks(), width, scale), scale)
        alike = scratch.store(best(candidates.mapInArrow(nearest_alike(block, positives), SCORED), positives, "anchor_id"))
        pairs = alike.select("anchor_id", "positive_id", "positive_score").toPandas().to_numpy(np.int64).reshape(-1, 3)
        place, score = np.searchsorted(block.ids, pairs[:, 0]), pairs[:, 2]
        bounds = np.stack([place, pairs[:, 1], score, -(-low * score // 100), high * score // 100], axis=1)
        bounds = bounds[np.argsort(place, kind="stable")]
        below = candidates.mapInArrow(nearest_below(block, bounds, negatives), SCORED)
        found.append(scratch.store(best(below, negatives, "anchor_id", "positive_id", "positive_score")))
    result = found[0] if found else vectors.sparkSession.createDataFrame([], SCORED + ", rank int")
    for more in found[1:]:
        result = result.union(more)
    return result.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))
