"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Hashes are 64-bit; texts are read in pieces of about a megabyte,
so memory does not grow with the length of a batch, only with the words of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def inverse(odd: np.uint64) -> np.uint64:
    """The inverse of an odd number modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    """One random 64-bit value per byte; A-Z get those of a-z if case is folded."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


class Powers:
    """Powers of a base and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, int(n).bit_length())
            for name, base in (("up", self.base), ("down", inverse(self.base))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


BYTE_POWERS, WORD_POWERS = Powers(BASE), Powers(WORD_BASE)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds what it derives from few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def hash_piece(data: np.ndarray, bounds: np.ndarray, fold_case: bool,
               beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a piece of text and the position of each word's first byte.

    ``bounds`` are positions that no word crosses (where a text begins). With ``beginnings`` there is
    a further row for each of these lengths: the hash of as many first bytes, 0 for shorter words.
    """
    word = ~SEPARATOR[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    bounds = bounds[bounds < len(data)]
    first[bounds] |= word[bounds]
    inner = bounds[bounds > 0] - 1
    last[inner] |= word[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    if beginnings:
        rows = [hashes]
        for n in beginnings:
            end = np.minimum(starts + n, ends)
            rows.append(np.where(ends - starts >= n, mix((sums[end] - sums[starts]) * down[starts] + np.uint64(n)), np.uint64(0)))
        hashes = np.stack(rows)
    return hashes, starts


def word_hashes(column: pa.Array, fold_case: bool = False, beginnings: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """The 64-bit hash of every word of every text, one array per row; for ``beginnings`` see ``hash_piece``."""
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[stop])
        if stop == row + 1 and end - begin > PIECE:
            yield np.concatenate(list(long_text(data[begin:end], fold_case, beginnings)), axis=-1)
        else:
            bounds = offsets[row:stop] - begin
            hashes, starts = hash_piece(data[begin:end], bounds, fold_case, beginnings)
            cuts = np.searchsorted(starts, np.append(bounds, end - begin))
            for i in range(stop - row):
                yield hashes[..., cuts[i] : cuts[i + 1]]
        row = stop


def long_text(data: np.ndarray, fold_case: bool, beginnings: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Word hashes of one long text, piece by piece, cut at white space."""
    begin = 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data) and not SEPARATOR[data[end]]:
            end += 1
        yield hash_piece(data[begin:end], np.zeros(1, np.int64), fold_case, beginnings)[0]
        begin = end


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by position; none if there are fewer."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(words) - length + 1] + np.uint64(length))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one shingle, none if empty."""
    if 0 < len(words) < length:
        return sequence_hashes(words, len(words))
    return np.unique(sequence_hashes(words, length))
