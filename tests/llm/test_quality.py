import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm.quality import abuse_flags, classify_corpus_quality, fit_label_model, score_quality, train_quality
from tests.llm.corpus import ODD_TEXTS


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(3)
    bad = rng.random(20_000) < 0.2
    hits, alarms = np.array([0.8, 0.6, 0.7]), np.array([0.01, 0.02, 0.005])
    votes = (rng.random((20_000, 3)) < np.where(bad[:, None], hits, alarms)).astype(float)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float))
    assert abs(model.rejected - 0.2) < 0.02 and np.abs(model.hits - hits).max() < 0.05
    assert np.abs(model.false_alarms - alarms).max() < 0.01


def test_agrees_with_labels(spark, data_root):
    """Quality labels are never used in training, so all of them are held out."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null and toxic is not null")
    got = classify_corpus_quality(spark, folder).join(labels, "doc_id").select(
        "accepted", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")).toPandas()
    assert len(got) > 3000
    assert got[got.good].accepted.mean() > 0.99 and (~got[~got.good].accepted).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score double")
    model = train_quality(docs)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(got) == len(ODD_TEXTS) and got[0] == got[1] == got[2] == 0 and got[5] >= 0.5
    assert score_quality(docs.limit(0), train_quality(docs.limit(0))).collect() == []
    no_flags = spark.createDataFrame([(None, None)], "doc_id long, toxic int")
    assert len(train_quality(docs, abuse_flags(no_flags)).terms) == 0
