import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import hard_negatives as module
from ledgerwatch.llm.hard_negatives import hard_negatives, strassen


def brute_force(rows, positives=5, negatives=10, low=30, high=90):
    rows = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for i, label, vector in rows:
        if i % 10:
            continue
        scores = sorted({(-sum(x * y for x, y in zip(vector, v)), j, other) for j, other, v in rows if j != i})
        alike = [(j, -s) for s, j, other in scores if other == label][:positives]
        for positive, score in alike:
            inside = [(j, -s) for s, j, other in scores if other != label and low * score <= -100 * s <= high * score]
            result += [(i, positive, rank, j, score, s) for rank, (j, s) in enumerate(inside[:negatives], 1)]
    return sorted(result)


def corpus():
    """Clustered vectors with ties, repeated rows, odd components and odd lengths; made up."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2, None] if i % 3 else [0, 3]), [x + rng.gauss(0, 0.7) for x in rng.choice(centres)])
            for i in range(-20, 400)]
    rows += [(400 + i, label, v) for i, (_, label, v) in enumerate(rows[:60])]  # ties
    rows += rows[5:15] + [(500, 0, None), (510, 1, [1.0, None]), (520, 1, [math.nan] * 40), (530, 0, [math.inf] * 40), (540, 0, []),
                          (550, 2, [9.0] * 7), (551, 2, [3.0] * 60), (560, 77, centres[0]), (None, 0, centres[0])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("anchor_bytes", [1 << 24, 5000])
def test_equals_brute_force(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(module, "ANCHOR_BYTES", anchor_bytes)
    rows = corpus()
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_no_anchors_and_an_empty_table(spark):
    schema = "vec_id long, label int, embedding array<double>"
    assert hard_negatives(spark.createDataFrame([(1, 1, [1.0])], schema), F.col("vec_id") == 0).collect() == []
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for m, k, n in [(1, 1, 1), (33, 65, 47), (100, 70, 129), (64, 0, 64)]:
        a, b = rng.integers(-300, 300, (m, k)), rng.integers(-300, 300, (k, n))
        assert (strassen(a, b) == a @ b).all()
        a, b = a * 2**20, b * 2**20  # sums beyond the exact range of doubles
        assert (strassen(a, b) == (a.astype(object) @ b.astype(object) if k else 0)).all()
