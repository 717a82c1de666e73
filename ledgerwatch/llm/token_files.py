"""Token ids of a corpus in compact files, with canonical length-limited Huffman codes.

Counts of all ids in the corpus give each id a code of ``LIMIT`` bits at most. Only the codes' lengths are
kept with the files, since canonical codes follow from them. Documents lie in the order of their ids in blocks
that can be read independently. Within a block, checkpoints say at which bit every ``STRIDE``-th id
of a document starts; a block's stretches between checkpoints are decoded side by side from one table.
Blocks are rows of a Parquet table, so any file system that Spark can use will do.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm.scratch import Scratch
from ledgerwatch.llm.words import slices

LIMIT = 20  # bits of the longest code; the decoding table has 2**LIMIT entries
STRIDE = 256
BLOCK = 1 << 18  # ids after which a block ends; a longer document is a block of its own
HELD = 1 << 22  # characters of text whose ids a task remembers
WHITE = r"\t-\r\x20\x85\xa0  -     　"
LETTERS, DIGITS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", "0-9", r"!-&(-/:-@\[-`{-~"  # no apostrophe, which may begin a word like 's
PIECE = re.compile(f" ?+(?:[{LETTERS}{DIGITS}]++(?![^{MARKS}{WHITE}])|[{MARKS}]++(?![^{LETTERS}{DIGITS}{WHITE}])|[^{WHITE}]++)"
                   f"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
WORD = re.compile(f" ?(?:[{LETTERS}]+|[{DIGITS}]+|[{MARKS}]+)")  # pieces that a byte-level tokenizer doesn't split further
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The character by which byte-level vocabularies write each byte.
BYTE_NAMES = {b: chr(b) for b in PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)}.difference(PRINTED)))}


class KnownPieces(dict):
    """The ids of pieces of text; those of a new piece are found when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.held = encode, 0

    def __missing__(self, piece: str) -> bytes:
        self.held += len(piece)
        self[piece] = ids = self.encode(piece)
        return ids


class Encoder:
    """Encodes texts with a tokenizer file; special tokens' strings in a text are ordinary text.

    A byte-level tokenizer starts a new word at white space and between letters and punctuation, so the ids of a
    text are those of its pieces, and frequent pieces are encoded once. Texts of any other tokenizer are encoded whole.
    """

    def __init__(self, path: str, stored: type = np.uint32):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer, self.stored = Tokenizer.from_file(path), stored
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.in_pieces = (not parts["normalizer"] and split.get("type") == "ByteLevel"
                          and split.get("use_regex", True) and not split["add_prefix_space"])
        self.model = self.tokenizer.model
        self.known = KnownPieces(self.encode_piece)

    def encode_whole(self, text: str) -> bytes:
        return array(np.dtype(self.stored).char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece; single words go straight to the tokenizer's model."""
        if not WORD.fullmatch(piece):
            return self.encode_whole(piece)
        name = piece.encode().decode("latin-1").translate(BYTE_NAMES)
        return array(np.dtype(self.stored).char, [token.id for token in self.model.tokenize(name)]).tobytes()

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as values of the type ``stored``."""
        if not self.in_pieces:
            return self.encode_whole(text)
        if self.known.held > HELD:
            self.known = KnownPieces(self.encode_piece)
        return b"".join(map(self.known.__getitem__, PIECE.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), self.stored)


@cache
def encoder(path: str, stored: type = np.uint32) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(path, stored)


def id_type(top: int) -> type:
    """The smallest unsigned type for ids up to ``top``."""
    return np.uint16 if top < 1 << 16 else np.uint32


def tokenize(path: str, end_id: int, stored: type):
    """Tasks that turn (doc_id, text) into (doc_id, ids), with the end id behind each document's ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path, stored).encode_bytes, np.array([end_id], stored).tobytes()
        for batch in slices(batches):
            ids = [encode(t or "") + end for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})
    return run


def count_ids(stored: type, size: int):
    """Tasks that count how often each id occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), stored), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": seen.astype(np.int64), "n": total[seen]})
    return run


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Lengths of the shortest prefix code for positive counts with no code above ``limit`` bits (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit in codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves, row, levels = counts[order], counts[order], []
    for _ in range(limit - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        merged = np.argsort(both, kind="stable")
        levels.append(merged >= n)  # True where a package stands
        row = both[merged]
    taken, lengths = 2 * n - 2, np.zeros(n, np.uint8)
    for packaged in reversed(levels):
        packages = int(packaged[:taken].sum())
        lengths[: taken - packages] += 1
        taken = 2 * packages
    lengths[:taken] += 1
    found = np.empty(n, np.uint8)
    found[order] = lengths
    return found


class Codes:
    """The canonical codes that follow from (id, length): shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.limit = int(self.lengths[-1]) if len(ids) else 1

    @property
    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length of every id up to the greatest."""
        width = np.int64(1) << (self.limit - self.lengths)
        codes = (np.cumsum(width) - width) >> (self.limit - self.lengths)
        size = int(self.ids.max(initial=0)) + 1
        code, length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        code[self.ids], length[self.ids] = codes.astype(np.uint64), self.lengths
        return code, length

    @property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length of the code with which any ``limit`` bits begin."""
        width = np.int64(1) << (self.limit - self.lengths)
        fill = (1 << self.limit) - int(width.sum())
        return (np.append(np.repeat(self.ids, width), np.zeros(fill, np.uint32)),
                np.append(np.repeat(self.lengths.astype(np.uint8), width), np.ones(fill, np.uint8)))


def pack(code: np.ndarray, length: np.ndarray, marked: np.ndarray | slice = slice(None, None, STRIDE)) -> tuple[bytes, np.ndarray]:
    """Codes one after the other as whole bytes, and the bits at which the marked ones (every ``STRIDE``-th) start."""
    ends = np.cumsum(length)
    starts = ends - length
    total = int(ends[-1]) if len(ends) else 0
    words = np.zeros(total // 64 + 2, np.uint64)
    if total:
        word, shift = starts >> 6, (starts & 63).astype(np.uint64)
        left = code << (64 - length).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(left >> shift, first)
        over = (starts & 63) + length > 64
        words[word[over] + 1] |= left[over] << (np.uint64(64) - shift[over])
    return words.astype(">u8").tobytes()[: (total + 7) // 8], starts[marked]


BLOCKS = "part int, block int, first long, n_ids long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"


def lay_blocks(codes: Codes, stored: type, block_ids: int):
    """Tasks that compress their sorted documents and join them to blocks; ``first`` counts the ids before a block in its part."""
    code, length = codes.by_id

    def row(part: int, block: int, first: int, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        doc_ids, lengths, ids = [d[0] for d in docs], [len(d[1]) for d in docs], np.concatenate([d[1] for d in docs])
        begins = np.cumsum([0, *lengths[:-1]])
        marked = np.concatenate([np.arange(at, at + n, STRIDE) for at, n in zip(begins.tolist(), lengths, strict=True)])
        bits, points = pack(code[ids], length[ids], marked)
        values = [part, block, first, len(ids), doc_ids, lengths, points, bits]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                               [column.split()[0] for column in BLOCKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, held, docs = TaskContext.get().partitionId(), 0, 0, 0, []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append((doc, np.frombuffer(ids.as_buffer(), stored)))
                held += len(docs[-1][1])
                if held >= block_ids:
                    yield row(part, block, first, docs)
                    block, first, held, docs = block + 1, first + held, 0, []
        if docs:
            yield row(part, block, first, docs)
    return run


def unpack(bits: bytes, checkpoints: np.ndarray, lengths: np.ndarray, table: tuple[np.ndarray, np.ndarray], limit: int) -> np.ndarray:
    """The ids of a block: one step reads the next id of every stretch between checkpoints."""
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    stretches = -(-lengths // STRIDE)
    nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    size = np.minimum(np.repeat(lengths, stretches) - STRIDE * nth, STRIDE)
    ids, width = table
    at, found = checkpoints.copy(), np.zeros((len(size), int(size.max(initial=0))), np.uint32)
    for step in range(found.shape[1]):
        code = window[np.minimum(at >> 3, len(window) - 1)] << (at & 7).astype(np.uint32) >> np.uint32(32 - limit)
        found[:, step] = ids[code]
        at += width[code]
    return found[np.arange(found.shape[1]) < size[:, None]]


def read_blocks(codes: Codes):
    """Tasks that decode blocks to one row per document; ``start`` counts from the beginning of the block's part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = codes.table
        for batch in batches:
            for part, first, docs, lengths, points, bits in zip(*[batch.column(i) for i in range(6)], strict=True):
                n = lengths.values.to_numpy()
                ids = unpack(bits.as_py(), points.values.to_numpy(), n, table, codes.limit).astype("<u4")
                ends = np.cumsum(n)
                yield pa.record_batch({
                    "part": pa.array([part.as_py()] * len(n), pa.int32()), "doc_id": docs.values,
                    "start": first.as_py() + ends - n, "n_tokens": n,
                    "ids": pa.array([ids[e - k:e].tobytes() for e, k in zip(ends, n, strict=True)], pa.binary())})
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK) -> None:
    """Encode every text, append ``end_id`` and write all ids to the new folder ``path``, in ascending order of id.

    ``tokenizer`` is a file of the tokenizers library, at the same path on all machines. A null or empty text
    has only the end id. Rows with a null id come first; rows that share an id lie side by side in an order that their ids
    fix. Other columns are ignored. An empty table gives files without blocks. One document's ids must fit in a task.
    """
    scratch = Scratch(docs.sparkSession)
    top = max(end_id, *encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True).values())
    stored = id_type(top)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = scratch.store(texts.mapInArrow(tokenize(tokenizer, end_id, stored), "doc_id long, ids binary"))
    counts = tokens.select("ids").mapInArrow(count_ids(stored, top + 1), "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas()  # one row per id of the vocabulary
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    docs.sparkSession.createDataFrame(
        list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    # sorted before they are compressed, since Spark reads the rows twice to find the ranges
    order = ["doc_id", F.xxhash64("ids")]
    tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lay_blocks(Codes(ids, lengths), stored, block_ids), BLOCKS).write.parquet(f"{path}/blocks")
    scratch.drop(tokens)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: (doc_id, start, n_tokens, ids).

    start is the number of ids of all documents before it, and ids are little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per written file
    docs = blocks.select("part", "first", "doc_ids", "lengths", "checkpoints", "bits").mapInArrow(
        read_blocks(Codes(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64))),
        "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def summarise_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus' token files and say what they hold: place, number and checksum of each document's ids."""
    path = f"{Scratch(spark).root}/token-files"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
