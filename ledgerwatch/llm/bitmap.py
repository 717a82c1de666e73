"""Bitmaps of fixed size over 64-bit keys, built by Spark and small enough to send to every task.

A bitmap never misses a key it was built from; other keys may hit by chance, more of them the
more keys it holds. Use it only where such a false hit costs time and not correctness.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


def key_bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """2**bits bits (1 MB at 23) with one set for each key's top bits; at most 2**bits / 64 rows reach the driver."""
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")).alias("mask"))
    found = words.toPandas()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[found["word"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key's bit is set."""
    bits = 6 + int(len(bitmap)).bit_length() - 1
    place = keys >> np.uint64(64 - bits)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
