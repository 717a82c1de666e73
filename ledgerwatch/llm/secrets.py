"""Secrets in text: keywords by one Aho-Corasick pass, patterns only where a keyword was hit, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")  # a run has no keyword to look for
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
# What the pass looks for, in lower case, with the kind whose pattern starts there.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
    "ghs_": "github", "ghr_": "github", "npm_": "npm",
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def checksum(body: str) -> str:
    """The CRC-32 of a token's random part in six base-62 digits, as such tokens carry it at their end."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def lower_ascii(text: str) -> str:
    """A-Z in lower case; no other character changes, so positions stay."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each secret in code points, in order of start and kind."""
    found = [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in keyword_automaton().iter(lower_ascii(text)))
    done = dict.fromkeys(KINDS, 0)  # matches of one kind don't overlap, not even with those found too short
    for start, kind in hits:
        if start < done[kind]:
            continue
        match = {"assign": ASSIGNED, "access": ACCESS_KEY}.get(kind, CHECKED).match(text, start)
        if not match:
            continue
        done[kind] = match.end()
        if kind == "assign":
            valid = len(match[1]) >= 6
        elif kind == "access":
            valid = len(match[0]) >= 20
        else:
            valid = checksum(match[1]) == match[2]
        if valid:
            found.append((start, kind, match.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for s, k, e in secret_spans(t.as_py() or "")] for t in batch.column(1)]
        yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, kind)})


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find credentials in every text; one row per input row: (doc_id, spans).

    spans lists kind, start and end (code points, end exclusive) by start: values assigned to a
    password-like name, cloud access keys, hexadecimal runs of 24 or more, and hosting and package
    tokens whose embedded checksum is right. A null or empty text has none. Other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan_batches, f"doc_id long, spans {SPANS}")


def spans_of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def span_text(*kinds: str) -> Column:
    """The spans of some kinds as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans_of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the corpus: counts per kind, all spans, and a digest of the spans found by pattern alone."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(spans_of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(span_text(*KINDS[:3]), 256).alias("base_sha256"), span_text(*KINDS).alias("spans"))
