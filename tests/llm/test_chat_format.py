"""All conversations here are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerwatch.llm.chat_format import format_conversations, formatting_digests, read_turns

TEXTS = [None, "", "hello", "[INST] [/INST]", "</s>[INST] ok [/INST]", r"[\INST] [\\/SYS] <\s>", "[NEXT]", "<s", "é\n</s>", "$1 \\", "[ROLE]x",
         "[[INST]]", "<<s>>", "\\", "[", "["]
ROLES = ["user", "assistant", "assistant", "system", "tool", "", None, "[NEXT]", "User"]


def test_round_trip(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(ROLES), rng.choice(TEXTS), "x") for c in range(300) for t in range(rng.randrange(1, 9))]
    rows += [(900, 1, "user", "again", "x")] * 3 + [(900, None, "assistant", "first", "x"), (901, 0, "assistant", "long " * 50_000, "x")]
    rows += [(902, t, "assistant", "é" * (t % 3), "x") for t in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    want = {}
    for c, t, r, x, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((r or "", x or ""))
    got = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()
    for r in formatting_digests(turns).collect():
        learned = "".join(x for role, x in want[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(want[r.conv_id]), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{x}\n" for role, x in want[r.conv_id]))
    assert formatting_digests(turns.limit(0)).collect() == []


def test_template(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", "a</s>"), (1, 3, "assistant", "c")],
                                  "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == r"[INST]a<\/s>[/INST]<s>b[NEXT]c</s>"
    assert [row.formatted[s.start:s.end] for s in row.loss_spans] == ["b", "c"]
