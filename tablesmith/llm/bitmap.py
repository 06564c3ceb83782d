"""Fixed-size bitmaps of hashes: a broadcast whose size does not depend on the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^24 bits are 2 MB. More entries only let more rows through to the exact join behind the bitmap.
BITS = 24


def hash_bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """Bits at two places for each 64-bit hash in ``column``; at most 2^18 words reach the driver."""
    low = (1 << BITS) - 1
    places = F.explode(F.array(F.col(column).bitwiseAND(F.lit(low)), F.shiftrightunsigned(column, BITS).bitwiseAND(F.lit(low))))
    words = (
        rows.select(places.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that was put in, and for few others."""
    low = np.uint64((1 << BITS) - 1)

    def has(place: np.ndarray) -> np.ndarray:
        return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0

    found = has(hashes & low)
    found[found] = has((hashes[found] >> np.uint64(BITS)) & low)
    return found
