import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.mixture import hypergeometric, mix_sources, split_quotas
from tests.llm.corpus import ODD_TEXTS, sentence, words


def plain_targets(sizes):
    """Share by weight, stop what is above three times its source, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, stopped = {}, {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        free = [s for s in order if s not in stopped]
        target = stopped | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target
        stopped |= above


def test_mixture(spark):
    rng = random.Random(6)
    names = ["hot"] * 60 + ["a", "b", "c", "d", "e", None, "", "Z"]
    rows = [(i, sentence(rng, rng.choice([1, 3, 10, 40])), rng.choice(names), 1) for i in range(3000)]
    rows += [(5000 + i, t, rng.choice(["a", None]), 1) for i, t in enumerate(ODD_TEXTS)] + [(6000, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs, shards=5).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len(words(t))) for i, t, _, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.places)
        assert len(r.places) <= 3 and len({p.copy for p in r.places}) == len(r.places)
    target = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source], abs_tol=1e-6)
    assert all(abs(taken[s] - target[s]) <= 300 for s in sizes)
    assert {p.shard for r in got for p in r.places} == set(range(5))
    assert sorted(mix_sources(docs.repartition(3), shards=5).collect(), key=str) == sorted(got, key=str)
    assert mix_sources(docs.limit(0)).collect() == []


@pytest.mark.parametrize("total, marked, drawn", [(20, 7, 9), (500, 3, 250), (40, 40, 10), (9, 0, 4)])
def test_hypergeometric_distribution(spark, total, marked, drawn):
    n = 4000
    draw = hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), (F.col("id") + 0.5) / n)
    got = Counter(r[0] for r in spark.range(n).select(draw).collect())
    for k in range(marked + 1):
        want = math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn) if k <= drawn else 0
        assert abs(got[k] / n - want) < 2 / n + 1e-6


@pytest.mark.parametrize("total, marked, drawn", [(3000, 1500, 1500), (400_000, 12_000, 200_000)])
def test_hypergeometric_mean_of_many_blocks(spark, total, marked, drawn):
    n = 500
    draw = hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), (F.col("id") + 0.5) / n)
    mean = spark.range(n).select(F.avg(draw)).first()[0]
    assert abs(mean - marked * drawn / total) < 1


@pytest.mark.parametrize("sources", [[(1, 1000), (2, 37), (3, 1)], [(1, 12_288), (2, 9000), (3, 1291)]])
def test_quotas_place_every_block(spark, sources):
    quotas = spark.createDataFrame(sources, "source_no int, blocks long")
    rows = split_quotas(quotas, 7, 3).collect()
    for no, blocks in sources:
        runs = sorted((r.first, r.last) for r in rows if r.source_no == no)
        assert runs[0][0] == 0 and runs[-1][1] == blocks and all(a[1] == b[0] for a, b in zip(runs, runs[1:], strict=False))
    per_shard = Counter()
    for r in rows:
        per_shard[r.shard] += r.last - r.first
    assert max(per_shard.values()) - min(per_shard.values()) <= 3
