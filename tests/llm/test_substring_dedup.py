import random

import numpy as np

from ledgerwatch.llm.substring_dedup import least_runs, remove_repeated_passages
from tests.llm.corpus import ODD_TEXTS, edited, sentence, words


def brute_force(rows):
    first = {}
    split = {i: words(t) for i, t in rows}
    for i in sorted(split, reverse=True):
        for k in range(len(split[i]) - 49):
            first[tuple(split[i][k:k + 50])] = i
    result = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


def test_equals_brute_force(spark):
    """Made-up texts: copies, near copies, shared passages of 49 to 80 words, nested passages, repeated words."""
    rng = random.Random(9)
    passages = [sentence(rng, n) for n in (49, 50, 51, 60, 80)]
    long = sentence(rng, 300)
    parts = [" ".join(long.split()[a:b]) for a, b in ((0, 70), (40, 120), (60, 110), (61, 111), (100, 300), (0, 300))]
    texts = [*ODD_TEXTS, "x " * 200, "x " * 49, "x y " * 60]
    for _ in range(150):
        pieces = [sentence(rng, rng.randrange(0, 40)), rng.choice(passages + parts), sentence(rng, rng.randrange(0, 40)), rng.choice(passages)]
        texts.append("\n".join(pieces[:rng.randrange(1, 5)]))
    texts += [rng.choice(texts[-100:]) for _ in range(20)] + [edited(rng, long, k) for k in (0, 1, 2, 3, 5)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, words int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    want = brute_force(rows)
    assert got == want and sum(w[1] > 0 for w in want.values()) > 80
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_least_runs_spread_over_a_bitmap():
    words = np.random.default_rng(4).integers(1, 1 << 63, 200_000, np.uint64)
    runs = np.unique(least_runs(words))
    assert len(runs) > 10_000
    filled = np.bincount((runs >> np.uint64(60)).astype(int), minlength=16) / len(runs)
    assert filled.min() > 0.05 and filled.max() < 0.08
