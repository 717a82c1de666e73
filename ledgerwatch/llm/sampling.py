"""Samples of a stated share of all rows, fixed by a hash of the rows' ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(key: Column, share: Column) -> Column:
    """Whether a row with this 64-bit hash is in a sample of ``share``.

    The hash gives the row a millionth, and a second hash a place inside it, so that shares of billions of
    rows are kept as well.
    """
    inside = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    return F.pmod(key, F.lit(1_000_000)) + inside < share * 1_000_000
