"""A size-bounded Bloom filter that lets tasks skip most keys that are absent from a table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import MEGABYTE
from featureyard.llm.tables import count_partitions

FILTER_BYTES = 8 * MEGABYTE

_KEYS_PER_CELL = 4
# Mask for the key bits that select a cell by multiply-shift range reduction, which is much faster than modulo.
_CELL_BITS = 0xFFFFFFFF
# Offsets of the two 6-bit fields that select a key's bit positions within its 64-bit cell.
_FIRST_SHIFT, _SECOND_SHIFT = 52, 58


class BloomFilter(NamedTuple):
    """A key membership filter with no false negatives. False positives increase as the table outgrows the filter."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, max_bytes: int = FILTER_BYTES) -> BloomFilter:
        """Build a filter from the 64-bit hashes in the ``key`` column."""

        def bit_mask(shift: int) -> Column:
            return F.expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")

        cells = np.zeros(
            min(
                count_partitions(table.count(), _KEYS_PER_CELL),
                count_partitions(max_bytes, 8),
            ),
            np.int64,
        )
        bits = F.bit_or(
            bit_mask(_FIRST_SHIFT).bitwiseOR(bit_mask(_SECOND_SHIFT))
        ).alias("bits")
        cell_index = F.shiftright(F.col("key").bitwiseAND(_CELL_BITS) * len(cells), 32)
        populated_cells = (
            table.groupBy(cell_index.cast("int").alias("cell")).agg(bits).toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells)

    def false_share(self) -> float:
        """Return the expected false positive rate."""
        return float(np.mean((np.bitwise_count(self.cells.view(np.uint64)) / 64) ** 2))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[(keys & _CELL_BITS) * len(self.cells) >> 32]
        return (cells >> (keys >> _FIRST_SHIFT & 63)) & (
            cells >> (keys >> _SECOND_SHIFT & 63)
        ) & 1 == 1
