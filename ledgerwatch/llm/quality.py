"""Text quality from overlapping rules of thumb.

Each rule votes against a text that looks like junk or abuse. Expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule is right, without any quality labels. The
resulting probabilities are the labels from which a linear scorer over hashed features learns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.sampling import drawn
from ledgerwatch.llm.words import column_bytes, mix, word_hashes

FEATURE_BITS = 16
EDGES = np.array([0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.9])

# Rules: shares (see text_shares) and the value from which the rule votes against a text.
RULES = {"symbols": 0.05, "doubled": 0.04, "capitals": 0.3, "bars": 0.1, "echoes": 0.2, "top_word": 0.3, "sameness": 0.75,
         "term_pair": 1.5, "term_group": 2.5, "term_share": 0.01}
LIMITS = np.array(list(RULES.values()))
SHORT = 30  # words under which the repetition rules don't vote
BEGINNINGS = (4, 5, 6, 7, 8)  # an abusive term is a word's first bytes, so that it covers inflected forms
PLAIN = np.zeros(256, bool)  # letters, digits, white space, full stop and comma
PLAIN[[9, 10, 13, 32, 44, 46, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_shares(data: np.ndarray, words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """What the rules look at, in their order, for a text's bytes and the hashes of its words and their beginnings.

    symbols, doubled, capitals: share of the bytes that are symbols, repeat the symbol before, or are
    A-Z. bars: '|' per word. echoes: words equal to the one before. top_word: share of the most frequent
    word. sameness: 1 - distinct words / words. term_pair, term_group: distinct abusive words.
    term_share: their share of the distinct words, if there are two at least.
    """
    shares = np.zeros(len(RULES))
    whole = words[0]
    if not len(whole):
        return shares
    symbol = ~PLAIN[data]
    doubled = np.count_nonzero(symbol[1:] & (data[1:] == data[:-1]))
    capitals, bars = np.count_nonzero((data >= 65) & (data < 91)), np.count_nonzero(data == 124)
    shares[:4] = np.count_nonzero(symbol) / len(data), doubled / len(data), capitals / len(data), bars / len(whole)
    if len(whole) >= SHORT:
        _, times = np.unique(whole, return_counts=True)
        shares[4:7] = np.mean(whole[1:] == whole[:-1]), times.max() / len(whole), 1 - len(times) / len(whole)
    if len(terms):
        place = np.minimum(np.searchsorted(terms, words[1:]), len(terms) - 1)
        found = len(np.unique(whole[(terms[place] == words[1:]).any(axis=0)]))
        shares[7:] = found, found, found / len(np.unique(whole)) if found > 1 else 0
    return shares


def described(batch: pa.RecordBatch, column: int, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shares and word hashes of each text."""
    data, offsets = column_bytes(batch.column(column))
    for i, words in enumerate(word_hashes(batch.column(column), fold_case=True, beginnings=BEGINNINGS)):
        yield text_shares(data[offsets[i] : offsets[i + 1]], words, terms), words[0]


def features(shares: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashed features of a text: the step that each share reaches (one each), then its distinct words."""
    steps = np.arange(len(shares)) * 16 + np.digitize(np.where(LIMITS > 1, shares / 4, shares), EDGES)
    steps, words = (mix(np.asarray(k, np.uint64)) >> np.uint64(64 - FEATURE_BITS) for k in (steps, words))
    return np.concatenate([steps, np.unique(words)]).astype(np.int32)


def feature_values(found: np.ndarray) -> np.ndarray:
    """Steps count in full; the words of a text together count as much as one step."""
    words = len(found) - len(RULES)
    return np.concatenate([np.ones(len(RULES)), np.full(words, 1 / np.sqrt(max(1, words)))])


@dataclass
class LabelModel:
    """Share of rejected texts, and how often each rule votes against a rejected and an accepted text."""

    rejected: float
    hits: np.ndarray
    false_alarms: np.ndarray

    def reject_probability(self, votes: np.ndarray) -> np.ndarray:
        """For rows of 0/1 votes, how likely each text should be rejected."""
        def log_share(rate: np.ndarray, prior: float) -> np.ndarray:
            return np.log(prior) + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate)
        against, for_ = log_share(self.hits, self.rejected), log_share(self.false_alarms, 1 - self.rejected)
        return 1 / (1 + np.exp(np.clip(for_ - against, -50, 50)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over the distinct vote patterns; a text with any vote starts as rejected."""
    p = np.where(votes.any(axis=1), 0.9, 0.01)
    model = LabelModel(0.1, np.full(votes.shape[1], 0.3), np.full(votes.shape[1], 0.01))
    for _ in range(rounds if counts.sum() else 0):
        bad, good = p * counts, (1 - p) * counts
        model = LabelModel(
            float(np.clip((bad.sum() + 1) / (counts.sum() + 10), 1e-3, 0.5)),
            np.clip((bad @ votes + 0.3) / (bad.sum() + 1), 0.02, 0.98),
            np.clip((good @ votes + 0.01) / (good.sum() + 1), 1e-4, 0.1))
        p = model.reject_probability(votes)
    return model


def fit_linear(rows: list[np.ndarray], target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression by adaptive gradient steps; the last weight is the intercept."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    if not rows:
        return weights
    column = np.concatenate([np.append(r, 1 << FEATURE_BITS) for r in rows])
    value = np.concatenate([np.append(feature_values(r), 1) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    squares = np.full(len(weights), 1e-6)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column] * value), -50, 50)))
        slope = np.bincount(column, (score - target)[row] * value, minlength=len(weights)) / len(rows) + 1e-4 * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
    return weights


@dataclass
class QualityModel:
    terms: np.ndarray
    labels: LabelModel
    weights: np.ndarray

    def accept_score(self, shares: np.ndarray, words: np.ndarray) -> float:
        found = features(shares, words)
        against = self.weights[found] @ feature_values(found) + self.weights[-1]
        return float(1 / (1 + np.exp(np.clip(against, -50, 50))))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, flagged, n): in how many flagged and other texts each word beginning occurs."""
    for batch in batches:
        for flagged in (True, False):
            texts = batch.filter(pa.array([f.as_py() is flagged for f in batch.column(0)], pa.bool_())).column(1)
            found = [np.unique(w[1:]) for w in word_hashes(texts, fold_case=True, beginnings=BEGINNINGS)]
            word, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            yield pa.record_batch({"word": word.view(np.int64), "flagged": pa.array([flagged] * len(word), pa.bool_()),
                                   "n": n.astype(np.int64)})


def abusive_terms(texts: DataFrame, min_share: float = 0.01, times: float = 30) -> np.ndarray:
    """Hashes of the word beginnings typical of ``flagged`` texts.

    They occur in ``min_share`` of them and in four at least, and ``times`` as often as in other texts.
    """
    total = {r.flagged: r["count"] for r in texts.groupBy("flagged").count().collect()}
    if not total.get(True):
        return np.zeros(0, np.uint64)
    flagged, other = F.col("flagged"), max(1, total.get(False, 0))
    n = texts.select("flagged", "text").mapInArrow(count_terms, "word long, flagged boolean, n long").groupBy("word").agg(
        F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(flagged, 0).otherwise(F.col("n"))).alias("good"))
    typical = n.where((F.col("word") != 0) & (F.col("bad") >= max(4.0, min_share * total[True]))
                      & (F.col("bad") / total[True] >= times * (F.col("good") + 0.5) / other))
    return np.sort(typical.toPandas()["word"].to_numpy(np.int64).view(np.uint64))  # 1 / min_share times a text's words at most


def vote_batches(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = [int((s >= LIMITS) @ (1 << np.arange(len(LIMITS)))) for s, _ in described(batch, 0, terms)]
            found, n = np.unique(np.array(patterns, np.int64), return_counts=True)
            yield pa.record_batch({"pattern": found, "n": n.astype(np.int64)})
    return vote


def feature_batches(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(int((s >= LIMITS) @ (1 << np.arange(len(LIMITS)))), features(s, w)) for s, w in described(batch, 0, terms)]
            yield pa.record_batch({"pattern": pa.array([r[0] for r in rows], pa.int64()),
                                   "features": pa.array([r[1] for r in rows], pa.list_(pa.int32()))})
    return describe


def unpacked(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(LIMITS)) & 1).astype(float)


def sampled(rows: DataFrame, id_col: str, n: int) -> DataFrame:
    """About ``n`` rows, chosen by a hash of the id."""
    share = n / max(1, rows.count())
    return rows if share >= 1 else rows.where(drawn(F.xxhash64(id_col, F.lit("sample")), F.lit(share)))


def train_quality(docs: DataFrame, flags: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  labelled_rows: int = 12_000, training_rows: int = 4000) -> QualityModel:
    """Learn the rules' accuracies from all of ``docs`` and the scorer from about ``training_rows`` of them.

    ``flags`` (id, flagged) marks texts known to be abusive or not; about ``labelled_rows`` of them
    give the list of abusive terms. Without flags those rules never vote.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    terms = np.zeros(0, np.uint64)
    if flags is not None:
        known = sampled(flags.where("flagged is not null and doc_id is not null"), "doc_id", labelled_rows)
        terms = abusive_terms(rows.join(F.broadcast(known), "doc_id").select("flagged", "text"))
    counts = rows.select("text").mapInArrow(vote_batches(terms), "pattern long, n long").groupBy("pattern").agg(
        F.sum("n").alias("n")).toPandas()  # 2 ** rules rows at most
    labels = fit_label_model(unpacked(counts["pattern"].to_numpy(np.int64)), counts["n"].to_numpy(float))
    chosen = sampled(rows, "doc_id", training_rows).select("text").mapInArrow(
        feature_batches(terms), "pattern long, features array<int>").toPandas()
    target = labels.reject_probability(unpacked(chosen["pattern"].to_numpy(np.int64)))
    return QualityModel(terms, labels, fit_linear(list(chosen["features"]), target))


def score_batches(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.accept_score(s, w) if len(w) else 0.0 for s, w in described(batch, 1, model.terms)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})
    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, accepted) for every row: the probability that the text should stay, and whether it does.

    A text stays from a score of 0.5. A null, empty or blank text scores 0. Other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score_batches(model), "doc_id long, score double").withColumn("accepted", F.col("score") >= 0.5)


def abuse_flags(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (F.col("toxic") == 1).alias("flagged"))


def classify_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, train_quality(docs, abuse_flags(spark.read.parquet(f"{data_dir}/labels.parquet"))))
