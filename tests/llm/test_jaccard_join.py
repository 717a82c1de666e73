import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.jaccard_join import SetJoin, similar_documents
from tests.llm.corpus import ODD_TEXTS, edited, lower_ascii, sentence, words


def brute_force(rows, percent=80, length=5):
    sets = {}
    for i, text in rows:
        w = words(lower_ascii(text))
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for _ in ids:
        before = dict(group)
        for a in ids:
            for b in ids:
                common = len(sets[a] & sets[b])
                if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return {i: (len(sets[i]), group[i]) for i in ids}


def corpus():
    """Exact copies, chains and stars of near copies, a passage that many share, and odd texts; made up."""
    rng = random.Random(5)
    passage = sentence(rng, 40)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for _ in range(12):
        base = sentence(rng, rng.choice([5, 6, 9, 30, 80, 200]))
        texts += [base, base.upper(), *(edited(rng, base, rng.choice([1, 1, 2, 4])) for _ in range(5))]
    chain = sentence(rng, 120)
    for _ in range(12):
        chain = edited(rng, chain, 2)
        texts.append(chain)
    texts += [f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}" for _ in range(30)]
    star = sentence(rng, 150)
    texts += [edited(rng, star, 2) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


@pytest.mark.parametrize("percent", [80, 50])
def test_groups_equal_brute_force(spark, percent):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    got = similar_documents(docs, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(rows, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_grow_with_a_cluster_not_with_its_square(spark, monkeypatch):
    """Near copies of one made-up text, up to four words apart from it."""
    verified, pairs = SetJoin.verified, []

    def counted(join, candidates):
        pairs.append(candidates.count())
        return verified(join, candidates)
    monkeypatch.setattr(SetJoin, "verified", counted)
    totals = []
    for copies in (500, 2000):
        pairs.clear()
        rng = random.Random(7)
        text = sentence(rng, 150, 5000)
        rows = [(i, edited(rng, text, rng.randrange(5))) for i in range(copies)]
        got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        sizes = got.groupBy("component_id").count().orderBy(F.desc("count")).limit(2).collect()
        assert sizes[0]["count"] > 0.8 * copies and sizes[1]["count"] < 0.01 * copies  # the most edited are on their own
        totals.append(sum(pairs))
    assert totals[1] < 6 * totals[0] and totals[1] < 30 * 2000, (totals, pairs)
