import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.exact_dedup import exact_duplicates, sha256
from tests.llm.corpus import ODD_TEXTS, sentence


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1)])
def test_equals_brute_force(spark, digest):
    """The second digest is so short that different texts share it."""
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *ODD_TEXTS, *["copied"] * 300, *(sentence(rng, 4, 3) for _ in range(200))]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, keep_id int")
    got = exact_duplicates(docs, digest=digest)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_normalised_and_empty(spark):
    docs = spark.createDataFrame([(1, "A"), (2, "a")], "doc_id long, text string")
    assert {r.keep_id for r in exact_duplicates(docs, normalise=F.lower).collect()} == {2}
    assert exact_duplicates(docs.limit(0)).collect() == []
