"""A blocked Bloom filter of 64-bit hashes, built natively and usable in SQL and in NumPy.

Its size has a fixed upper bound, so it may always be broadcast. It never rejects a key that it
holds; with more keys than it has room for, it only lets more others through.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

MAX_BLOCKS = 1 << 21
_KEYS_PER_BLOCK = 2
# A hash sets four bits of one 64-bit cell. Its lowest bits choose them, and the rest the cell.
_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_BLOCK_INDEX_SHIFT = 24


def _block_index(key: str, cells: int) -> Column:
    return shiftrightunsigned(key, _BLOCK_INDEX_SHIFT) % cells


def _bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(({key} >> {at}) & 63))" for at in _BIT_INDEX_SHIFTS
        )
    )


def _build_filter_table(keys: DataFrame, key: str, count: int) -> tuple[DataFrame, int]:
    cells = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    table = keys.groupBy(_block_index(key, cells).alias("_cell")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )
    return table, cells


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, count: int
) -> DataFrame:
    """The rows whose hash ``key`` is among the ``count`` keys, and a few more; none is shuffled."""
    table, cells = _build_filter_table(keys, key, count)
    own_cell = _block_index(key, cells) == col("_cell")
    all_set = col("_bits").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    return rows.join(broadcast(table), own_cell & all_set, "left_semi")


@dataclass(frozen=True)
class BloomFilter:
    """The filter as an array, for use inside tasks."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, key: str, count: int) -> "BloomFilter":
        """The filter of the ``count`` hashes in column ``key``."""
        table, size = _build_filter_table(keys, key, count)
        filled = table.toArrow()
        cells = np.zeros(size, np.int64)
        cells[filled["_cell"].to_numpy()] = filled["_bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, false if it is certainly not in the filter."""
        cells = self.cells.take(
            ((hashes >> _BLOCK_INDEX_SHIFT) % len(self.cells)).view(np.int64)
        )
        found = np.ones(len(hashes), np.uint64)
        for at in _BIT_INDEX_SHIFTS:
            found &= cells >> ((hashes >> at) & 63)
        return found.astype(bool)
