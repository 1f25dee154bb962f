"""Small tables that tell tasks which numbers are worth a closer look."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BitTable:
    """A set of 64-bit numbers as one bit each; numbers that share a bit with a member pass for members."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame, most: int = 28) -> BitTable:
        """The numbers in the only column of ``keys``, at 16 bits or more each, but 2 ** ``most`` bits (32 MB) in all at most.

        Beyond that the table fills up and lets more numbers pass, but never misses one.
        """
        name = keys.columns[0]
        width = min(most, max(10, (16 * keys.count()).bit_length()))
        spot = F.col(name).bitwiseAND(F.lit((1 << width) - 1))
        rows = keys.groupBy(F.shiftright(spot, 6).alias("word")) \
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{name}` & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(1 << width - 6, np.uint64)
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        spot = keys & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)) & np.uint64(1)).astype(bool)
