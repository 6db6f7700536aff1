"""A small filter of known hashes, so that only rows which can match are shuffled to a join."""
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 26  # at most 2^26 bits, 8 MB


class Known:
    """Two bits per hash.  Lets every known hash through, and a few others."""

    def __init__(self, power: int, blocks: dict):
        self.power = power
        self.bits = np.zeros(1 << power - 6, np.uint64)
        for block, bits in blocks.items():
            self.bits[block] = bits & 0xFFFFFFFFFFFFFFFF

    def has(self, hashes: np.ndarray) -> np.ndarray:
        def bit(place):
            return (self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)

        found = bit(hashes >> np.uint64(64 - self.power)).astype(bool)
        found[found] = bit(hashes[found] & np.uint64((1 << self.power) - 1)).astype(bool)
        return found


def known(hashes: DataFrame, column: str) -> Known:
    """Filter of a column of 64-bit hashes.  It never exceeds 8 MB; beyond a million hashes it lets more others through."""
    count = hashes.count()
    power = min(LARGEST, max(12, math.ceil(math.log2(64 * count + 1))))
    places = F.array(F.shiftrightunsigned(column, 64 - power), F.col(column).bitwiseAND(F.lit((1 << power) - 1)))
    rows = (hashes.select(F.explode(places).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).collect())
    return Known(power, {r["block"]: r["bits"] for r in rows})


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed numbers that Spark stores."""
    return hashes.view(np.int64)


def only_known(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` that may have a partner in ``wanted`` by the column ``key``; a join must follow.

    It spares the join the shuffle of long rows that match nothing.
    """
    filter_ = known(wanted.select(F.xxhash64(key).alias("hash")).distinct(), "hash")

    def pick(frames):
        for frame in frames:
            yield frame[filter_.has(frame["hash"].to_numpy(np.int64).view(np.uint64))].drop(columns="hash")

    return rows.withColumn("hash", F.xxhash64(key)).mapInPandas(pick, rows.schema)
