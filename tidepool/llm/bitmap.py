"""A bitmap of hashed keys that tasks consult before they send a row.

It never misses a key that it holds, so asking it first changes no result and
only keeps most rows that can't match out of the shuffle. It grows with the number
of keys up to 16 MB and then stops: with more keys it lets more rows through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MIN_BITS, MAX_BITS = 1 << 16, 1 << 27
BITS_PER_KEY = 128


@dataclass
class Bitmap:
    cells: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For every 64-bit key whether the bitmap may hold it."""
        place = keys.view(np.uint64) & np.uint64(64 * len(self.cells) - 1)
        return (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bitmap(keys: DataFrame) -> Bitmap:
    """The bitmap of the single column of ``keys``: evenly spread 64-bit hashes, no nulls."""
    wanted = BITS_PER_KEY * max(1, keys.count())
    bits = min(max(MIN_BITS, 1 << wanted.bit_length()), MAX_BITS)
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(bits - 1))
    filled = keys.select(F.shiftright(place, 6).alias("cell"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit")).groupBy(
        "cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    cells = np.zeros(bits // 64, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return Bitmap(cells.view(np.uint64))


def possible_matches(rows: DataFrame, key: str, held: Bitmap) -> DataFrame:
    """``rows`` without those whose ``key`` (a 64-bit hash) ``held`` can't have."""
    return rows.mapInArrow(lambda batches: (b.filter(pa.array(held.may_hold(b.column(key).to_numpy()))) for b in batches), rows.schema)
