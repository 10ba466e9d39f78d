"""A broadcast bit array that tells which 64-bit hashes may be in a distributed set.

It only spares rows from a shuffle: a false hit costs a row, never a wrong result. Its size follows
the set up to MAX_BITS (32 MB), whatever the corpus holds; beyond that it passes more false hits.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_BITS, MAX_BITS = 16, 28


def broadcast_filter(hashes: DataFrame, column: str, rows: int) -> Broadcast:
    """Bits of the hashes in `column` (bigint, nulls left out) of a table with `rows` rows."""
    size = min(MAX_BITS, max(MIN_BITS, int(rows * 12).bit_length()))
    slot: Column = F.shiftrightunsigned(F.col(column), 64 - size)
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each uint64 hash may be in the set that made the filter."""
    slot = hashes >> np.uint64(64 - (len(bits).bit_length() - 1 + 6))
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
