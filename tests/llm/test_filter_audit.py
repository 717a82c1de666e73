import random
import re
from itertools import permutations

from ledgerwatch.llm import filter_audit
from ledgerwatch.llm.filter_audit import Node, audit_filters
from tests.llm.corpus import ODD_TEXTS, sentence, words


def brute_force(rows, labels):
    """Every order applied step by step to every document."""
    def fails(i, text):
        w, text = words(text), text or ""
        found = ["A"] * (len(w) < 200) + ["B"] * (100 * len(set(w)) < 50 * len(w))
        found += ["C"] * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + ["D"] * bool(re.search(r"[#$%&*|]", text))
        return {*found, *(["E"] * any(j < i and (t or "") == text for j, t, _ in rows))}
    failing = [(lang or "", fails(i, text), labels.get(i, (0, 0))) for i, text, lang in rows]
    result, shapley = {}, {}
    for part in {p for p, _, _ in failing}:
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                here = [(bad, rated) for p, bad, rated in failing if p == part]
                left = [(bad, rated) for bad, rated in here if not bad & set(order[:step - 1])]
                gone = [rated for bad, rated in left if f in bad]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                result[part, order, step] = [
                    len(left) - len(gone), len(gone), sum(f in bad for bad, _ in here) - len(gone),
                    sum(bad == {f} for bad, _ in here), sum(q == 1 for q, _ in gone), sum(t == 1 for _, t in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def corpus():
    """Texts around every limit, with copies and long common beginnings; made up."""
    rng = random.Random(4)
    long = [sentence(rng, 230, 5000) for _ in range(6)]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *long, *long[:3], *(t + " #1" for t in long), *(t[:-1] for t in long), "AB " * 200,
             "x é " * 120, "ÀÉ " + "y " * 198 + "z", *(f"{long[0]} {i} A{'B' * i}" for i in range(60)), *["same " * 250] * 20]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts, -5)]
    rng.shuffle(rows)
    return rows, {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in rows if i % 3}


def result(spark, rows, labels, parts=4):
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, lang string, quality int").repartition(parts)
    rated = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, rated).collect()}


def test_equals_every_order_applied_step_by_step(spark, monkeypatch):
    rows, labels = corpus()
    want = brute_force(rows, labels)
    assert result(spark, rows, labels) == want
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)  # many ranges
    assert result(spark, rows, labels, 9) == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    assert result(spark, [], {}) == {}
    got = result(spark, [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x")], {})
    assert got["x", "EABCD", 1] == (3, 1, 0, 0, 0, 0, 60)


def test_trie_ends_with_the_least_id():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(600)]
    root = Node()
    ends = [root.insert(t, i) for i, t in enumerate(reversed(texts))]
    for i, t in enumerate(reversed(texts)):
        assert ends[i].least == len(texts) - 1 - max(j for j, u in enumerate(texts) if u == t)
