import json
import random
import unicodedata
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from ledgerwatch.llm import token_files
from ledgerwatch.llm.token_files import PIECE, Codes, Encoder, code_lengths, pack, read_token_files, unpack, write_token_files
from tests.llm.corpus import ODD_TEXTS, sentence


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    """A small byte-level vocabulary with a few merges, made up for the test."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("Ġ", "w"), ("1", "2"), ("Ġw", "1"), ("Ġw", "12"), ("Ġ", "Ġ"), ("!", "!")]
    names = dict.fromkeys([*letters, *("".join(m) for m in merges)])
    tokenizer = Tokenizer(models.BPE({name: i for i, name in enumerate(names)}, merges))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    tokenizer.add_special_tokens(["<|end|>"])
    path = str(tmp_path_factory.mktemp("tokenizer") / "bytes.json")
    tokenizer.save(path)
    return path


@cache
def plain_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole(path, text):
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_the_whole_text(tokenizer_file):
    encoder = Encoder(tokenizer_file)
    assert encoder.in_pieces
    for c in [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x10000))]:
        if c.isspace() or unicodedata.category(c) in ("Cc", "Cf"):
            text = f"!{c}!{c}{c}a {c}12{c}"
            assert encoder.encode(text).tolist() == whole(tokenizer_file, text), hex(ord(c))
    for text in ["<|end|> w12", " w12<|end|>'s  ", "w12's!'s (w12)!!\n w12!!'ll  !!w12é!!\u0301 é\u0301!w12αw12 \x1c _w12_\r\n\n", "!!  !! w12's 12\n\n w1 \t w12 ", *filter(None, ODD_TEXTS)]:
        assert encoder.encode(text).tolist() == whole(tokenizer_file, text)
        assert "".join(PIECE.findall(text)) == text


def test_code_lengths_are_optimal_within_the_limit():
    def best(counts, limit):
        """The least total over all complete length assignments, by trying every one."""
        counts, found = sorted(counts, reverse=True), []

        def extend(lengths, room):
            if len(lengths) == len(counts):
                found.append(sum(c * n for c, n in zip(counts, lengths, strict=True)))
                return
            for n in range(lengths[-1] if lengths else 1, limit + 1):
                if room >= 2.0**-n:
                    extend([*lengths, n], room - 2.0**-n)
        extend([], 1.0)
        return min(found)
    rng = random.Random(3)
    for n, limit in [(2, 1), (3, 2), (5, 3), (6, 3), (7, 6), (8, 3)]:
        counts = np.array([rng.choice([1, 1, 2, 40, 900]) for _ in range(n)])
        lengths = code_lengths(counts, limit).astype(int)
        assert lengths.max() <= limit and (2.0**-lengths).sum() <= 1
        assert (counts * lengths).sum() == best(counts.tolist(), limit)
    assert code_lengths(np.array([7])).tolist() == [1] and not len(code_lengths(np.array([], np.int64)))
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, np.int64), 2)


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    ids = np.sort(rng.choice(60_000, 3000, replace=False))
    codes = Codes(ids, code_lengths(1 + (1e7 / (1 + np.arange(3000)) ** 3).astype(np.int64)))
    code, length = codes.by_id
    assert length.max() > 14
    docs = [rng.choice(ids, n) for n in (0, 1, 255, 256, 257, 5000)]
    packed = [pack(code[d], length[d]) for d in docs]
    at = np.cumsum([0, *(len(b) for b, _ in packed)])
    points = np.concatenate([p + 8 * a for (_, p), a in zip(packed, at[:-1], strict=True)])
    got = unpack(b"".join(b for b, _ in packed), points, np.array(list(map(len, docs))), codes.table, codes.limit)
    assert got.tolist() == np.concatenate(docs).tolist()


def test_files_hold_all_documents_in_order(spark, tokenizer_file, tmp_path):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *ODD_TEXTS, sentence(rng, 90_000, 40), *(sentence(rng, rng.randrange(400), 40) for _ in range(150))]
    rows = [(i * 7 % 1009 - 50, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    write_token_files(docs, f"{tmp_path}/files", tokenizer_file, end_id=2, block_ids=5000)
    got = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/files").collect()}
    start = 0
    for i, text, _ in sorted(rows):
        ids = np.array([*whole(tokenizer_file, text), 2], "<u4")
        assert (got[i].start, got[i].n_tokens, zlib.crc32(got[i].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(rows)
    blocks = spark.read.parquet(f"{tmp_path}/files/blocks")
    assert blocks.count() > 5 and blocks.selectExpr("sum(length(bits))").first()[0] < 2 * start


def test_repeated_and_null_ids_and_an_empty_table(spark, tokenizer_file, tmp_path):
    rows = [(None, "w12"), (5, "b"), (5, "b"), (5, None), (-1, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/a", tokenizer_file, end_id=2)
    got = read_token_files(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -1, 5, 5, 5]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/b", tokenizer_file, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/b").collect() == []


def test_other_tokenizers_encode_whole_texts(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"a b": 0, "?": 1}, "?"))
    tokenizer.save(str(tmp_path / "whole.json"))
    assert json.loads((tmp_path / "whole.json").read_text())["pre_tokenizer"] is None
    assert token_files.Encoder(str(tmp_path / "whole.json")).encode("a b").tolist() == [0]


def test_words_are_encoded_once_whatever_punctuation_follows(tokenizer_file):
    encoder = Encoder(tokenizer_file)
    encoder.encode(" w1 w12 w1, w12. w1!! w12) (w1 w12 w1; w12: w1")
    assert {p for p in encoder.known if "w" in p} == {" w1", " w12", "w1"}


def test_documents_are_not_shuffled_when_read(spark, tokenizer_file, tmp_path, capsys):
    docs = spark.createDataFrame([(1, "w12"), (2, "w1")], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/c", tokenizer_file, end_id=2)
    read_token_files(spark, f"{tmp_path}/c").explain()
    assert "SortMergeJoin" not in (plan := capsys.readouterr().out) and "BroadcastHashJoin" in plan
