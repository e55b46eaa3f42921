"""A broadcast Bloom filter that drops most non-matching rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

_CELL_BITS = 64
_MAX_CELLS = 1 << 21


class BitFilter:
    """A Bloom filter that sets one bit for each 64-bit hash in the single-column DataFrame ``hashes``.

    ``hashes`` is read twice and should be materialized. The bitmap is capped at 16 MB; exceeding its capacity only
    raises the false positive rate. The filter must be followed by an exact join to remove false positives.
    """

    def __init__(self, hashes: DataFrame, bits_per_hash: int = 128):
        n_cells = min(
            1 << (hashes.count() * bits_per_hash // _CELL_BITS).bit_length(), _MAX_CELLS
        )
        nonzero_cells = (
            hashes.toDF("hash")
            .groupBy(expr(f"shiftright(hash, 6) & {n_cells - 1}").alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) as bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        cells = self._cells.value
        return (cells[(hashes >> 6) & (len(cells) - 1)] >> (hashes & 63)) & 1 == 1

    def admits(self, hashes: Column) -> Column:
        """Apply :meth:`may_hold` to a column, which must not contain nulls."""

        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return arrow_udf(might_contain, "boolean")(hashes)
