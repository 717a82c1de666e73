import random
from collections import defaultdict

from ledgerwatch.llm.shard_layout import lay_out_shards
from tests.llm.corpus import ODD_TEXTS, sentence


def test_even_shards_and_whole_groups(spark):
    rng = random.Random(10)
    groups = [sentence(rng, rng.randrange(3, 60)) for _ in range(80)]
    texts = [*ODD_TEXTS, *["hot copy " * 5] * 900, *(g for g in groups for _ in range(rng.randrange(2, 9))),
             *(sentence(rng, rng.randrange(1, 90)) for _ in range(1500))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = lay_out_shards(docs, shards=10).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(i, len((t or "").encode()) + 16) for i, t, _ in rows]
    load, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert set(load) == set(range(10)) and max(load.values()) - min(load.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(where[g]) > 1 for g in groups) <= 9  # only groups on a border are cut
    assert lay_out_shards(docs.limit(0)).collect() == []


def shards_of_groups(spark, sizes, singles):
    """In how many of ten shards each group of equal texts ends, for groups of these sizes among other documents."""
    rng = random.Random(11)
    texts = [f"group {g:04} {'x' * 40}" for g, n in enumerate(sizes) for _ in range(n)]
    texts += [sentence(rng, rng.randrange(5, 20), 10**6) for _ in range(singles)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where, load = defaultdict(set), defaultdict(int)
    for r in lay_out_shards(docs, shards=10).collect():
        where[texts[r.doc_id]].add(r.shard)
        load[r.shard] += r.size
    assert len(load) == 10 and max(load.values()) - min(load.values()) <= 2 * max(len(t) + 16 for t in texts)
    return [len(where[f"group {g:04} {'x' * 40}"]) for g in range(len(sizes))]


def test_groups_that_fit_stay_whole(spark):
    assert set(shards_of_groups(spark, [2, 3, 5] * 150, 2000)) == {1}
    assert set(shards_of_groups(spark, [200, *[2, 3] * 100], 3000)) == {1}  # the first is half a shard


def test_large_group_takes_few_shards(spark):
    spread, *others = shards_of_groups(spark, [1500, *[2, 3] * 100], 2000)
    assert spread <= 5 and set(others) == {1}


def test_without_unlinked_documents_only_borders_cut(spark):
    assert sum(n > 1 for n in shards_of_groups(spark, [3] * 900, 0)) <= 9
