import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm.language_id import held_out, identify_corpus_languages, identify_languages, train
from tests.llm.corpus import ODD_TEXTS


def plain_bits(training, text):
    """Code length by following the contexts of each byte one by one."""
    seen = {}
    for t in training:
        b = b"\0\0\0" + t.encode()
        for i in range(3, len(b)):
            for k in range(4):
                seen.setdefault(b[i - k:i], Counter())[b[i]] += 1
    bits, b = 0.0, b"\0\0\0" + text.encode()
    for i in range(3, len(b)):
        p = 1.0
        for k in (3, 2, 1, 0):
            c = seen.get(b[i - k:i])
            if c is None:
                continue
            if c[b[i]]:
                p *= c[b[i]] / (c.total() + len(+c))
                break
            p *= len(+c) / (c.total() + len(+c))
        else:
            p /= 256
        bits -= math.log2(p)
    return bits


def test_code_lengths_equal_plain_version(spark):
    rng = random.Random(4)
    training = {"xx": ["".join(rng.choices("abcé ", [9, 3, 1, 1, 4], k=60)) for _ in range(20)],
                "yy": ["".join(rng.choices("abdz ", [1, 5, 5, 1, 4], k=60)) for _ in range(20)]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, ts in training.items() for t in ts)]
    rows += [(100, None, "xx"), (101, "?", None)]
    trees = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    for text in ["abc", "zzz", "é", "never Seen!", "ab dz" * 30]:
        got = trees.code_lengths(np.frombuffer(text.encode(), np.uint8))
        assert np.allclose(got, [plain_bits(training[lang], text) for lang in ("xx", "yy")], rtol=1e-5)


def test_held_out_accuracy(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = identify_corpus_languages(spark, f"{data_root}/sf0.01").join(truth, "doc_id").where("held_out")
    right, rows = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.98 and rows > 200


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate([*ODD_TEXTS, "½ ²"])], "doc_id long, text string, score double")
    nothing = train(docs.limit(0).withColumn("lang", F.lit("en")), "doc_id", "text", "lang")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    trees = train(docs.withColumn("lang", F.lit("en")), "doc_id", "text", "lang")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, trees).collect()}
    assert got == {i: "en" if t and any(c.isalpha() for c in t) else "und" for i, t in enumerate([*ODD_TEXTS, "½ ²"])}
    assert identify_languages(docs.limit(0), trees).collect() == []
    assert docs.where(held_out()).count() < docs.count()
