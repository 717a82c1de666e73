import random
from collections import Counter

from ledgerwatch.llm.decontaminate import find_benchmark_passages
from tests.llm.corpus import ODD_TEXTS, edited, sentence, words


def shingle_counts(w):
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))


def brute_force(docs, items):
    """Every item against every window of its length, or the whole text if that is shorter."""
    found = {}
    for item_id, item in items:
        wanted, n = shingle_counts(words((item or "").lower())), len(words(item))
        for doc_id, text in docs:
            w = words((text or "").lower())
            for at in range(max(len(w) - n, 0) + 1 if n >= 5 else 0):
                have = shingle_counts(w[at:at + n])
                s = (have & wanted).total() / (have | wanted).total()
                if s >= 0.8 and s >= found.get((doc_id, item_id), 0):
                    found[doc_id, item_id] = s
    return found


def test_equals_brute_force(spark):
    """Made-up items inside made-up documents: whole, in capitals, with words changed at the ends or cut short, also by the text's ends."""
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randrange(12, 60), 300)) for i in range(30)] + [(90, None), (91, "too short"), (92, "w1 " * 20), (93, "yes no " * 10 + "yes")]
    texts = [*ODD_TEXTS, "w1 " * 60, "no yes " * 10 + "no", items[3][1], items[3][1]]
    for _, item in items[:30]:
        w = item.split()
        texts += [f"{sentence(rng, rng.randrange(40), 300)} {t} {sentence(rng, rng.randrange(40), 300)}" for t in
                  (item, item.upper(), " ".join([*w[:-1], "other"]), " ".join(["new", *w[2:]]), " ".join(w[:len(w) // 2]), edited(rng, item, 3))]
        more, tenth = sentence(rng, 30, 300), len(w) // 10
        texts += [" ".join(t) for t in (w[:-1], w[1:], w[tenth:], [*w[1:], more], [more, *w[:-1]], [more, *w[:len(w) - tenth]])]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(frame, bench).collect()}
    want = brute_force(docs, items)
    assert got == want and len(want) > 90
    assert find_benchmark_passages(frame.limit(0), bench).collect() == []
    assert find_benchmark_passages(frame, bench.limit(0)).collect() == []


def test_very_long_item_and_repeated_rows(spark):
    """Made-up words, more than a counter of 16 bits can hold; the document's row is there twice."""
    item = [f"w{i}" for i in range(70_000)]
    text = " ".join(["before", *item[:100], "other", *item[101:], "after"])
    docs = spark.createDataFrame([(1, text), (1, text), (2, "nothing of it")], "doc_id long, text string")
    got = find_benchmark_passages(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start_word) for r in got] == [(1, 5, 1)]
    assert got[0].similarity == (69_996 - 5) / (69_996 + 5)
