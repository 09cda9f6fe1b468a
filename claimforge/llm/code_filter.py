"""A Bloom filter of 64-bit codes for numpy code in tasks, small enough to broadcast at any size of the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each code, but no more than 2 ** 27 in all, which take 16 MB.
CODE_BITS, MAX_BITS = 32, 27


class CodeFilter:
    """Holds the codes in the only column, ``code``, of a table: all of them pass, and few others while there is room."""

    def __init__(self, codes: DataFrame):
        self.shift = 64 - min(MAX_BITS, max(10, (codes.count() * CODE_BITS).bit_length()))
        cell = codes.select(F.shiftrightunsigned("code", self.shift).alias("cell"))
        taken = cell.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")).alias("bits"))
        words = taken.toArrow()  # columns; two million row objects would take half a gigabyte
        self.bits = np.zeros(1 << (58 - self.shift), dtype=np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        cell = codes >> np.uint64(self.shift)
        return (self.bits[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
