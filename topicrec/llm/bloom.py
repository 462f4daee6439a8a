"""A size-bounded blocked Bloom filter over 64-bit hashes. Each hash sets a few bits in one cell.

There are no false negatives. The false positive rate rises as the filter fills, which adds work
but does not affect results as long as matches are verified afterwards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allocate about one 64-bit cell per hash, clamped to between 512 KB and 32 MB in total.
_FEWEST_CELLS, _MOST_CELLS = 1 << 16, 1 << 22
# Offsets of the 6-bit fields of a hash that select which bits to set in its cell.
_SHIFTS = (40, 46, 52, 58)
# Number of hashes at which the largest filter has a false positive rate of about 50%.
CAPACITY = 30 * _MOST_CELLS


class BloomFilter:
    """Bloom filter built from a single-column DataFrame of hashes and broadcast to executors."""

    def __init__(self, hashes: DataFrame) -> None:
        n_cells = min(max(1 << hashes.count().bit_length(), _FEWEST_CELLS), _MOST_CELLS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in _SHIFTS
        )
        by_cell = hashes.toDF("hash").groupBy(
            F.col("hash").bitwiseAND(n_cells - 1).alias("cell")
        )
        cell_masks = by_cell.agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the filter."""
        cells = self._cells.value
        cell_masks = cells[(hashes & (len(cells) - 1)).view(np.int64)]
        all_bits_set = np.uint64(1)
        for shift in _SHIFTS:
            all_bits_set = all_bits_set & (cell_masks >> ((hashes >> shift) & 63))
        return all_bits_set.astype(bool)

    def may_hold(self, hashes: Column) -> Column:
        """Check whether each hash in a column may be in the filter. Hashes must not be null."""

        @F.arrow_udf("boolean")
        def might_contain(column: pa.Array) -> pa.Array:
            return pa.array(self.passes(column.to_numpy().view(np.uint64)))

        return might_contain(hashes)
