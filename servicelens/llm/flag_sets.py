"""Fixed-size sets of 64-bit values that let most other values be dropped where they are read.

A set is a row of flags, one for all values that share their top bits. It never
misses a value it was built from. Its size doesn't depend on the data, so it can
always be broadcast; when very many values are in it, it merely lets more pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = 4096  # bytes of one bitmap as Spark aggregates them


def build_flags(values: DataFrame, column: str, bits: int) -> np.ndarray:
    """``2 ** bits`` flags (15 bits or more) holding every value of a long column.

    Spark combines the flags; the driver receives ``2 ** bits`` of them at most.
    """
    slot = F.shiftrightunsigned(column, 64 - bits) + 1
    parts = values.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("flags"))
    out = np.zeros(1 << bits - 3, np.uint8)
    for row in parts.collect():
        out[(row.part - 1) * _PART:row.part * _PART] = np.frombuffer(row.flags, np.uint8)
    return out


def may_hold(flags: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each unsigned value may be in the set."""
    slot = values >> np.uint64(64 - (len(flags).bit_length() + 2))
    return flags[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
