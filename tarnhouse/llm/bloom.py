"""A bounded-size Bloom filter for pre-filtering the large side of a join before the shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import apply_arrow

# 32 MB. Having more keys than cells only adds false positives, which the exact join removes.
MAX_CELLS = 2**22
# A hash's low bits select a 64-bit cell; the 6-bit fields at these offsets select bits within it.
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Bloom filter over the 64-bit key hashes of ``rows``.

    Lookups may return false positives, but never false negatives.
    """

    def __init__(
        self, rows: DataFrame, key_hash: Column, max_cells: int = MAX_CELLS
    ) -> None:
        num_cells = min(max_cells, 2 ** (4 * rows.count()).bit_length())
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _BIT_SHIFTS
        )
        cell_masks = (
            rows.select(key_hash.alias("key"))
            .groupBy(F.expr(f"int(key & {num_cells - 1}) AS cell"))
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(num_cells, np.int64)
        self._cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        cells = self._cells[hashes & (len(self._cells) - 1)]
        matches = np.ones(len(hashes), np.int64)
        for shift in _BIT_SHIFTS:
            matches &= cells >> (hashes >> shift & 63)
        return np.flatnonzero(matches)

    def may_hold(self, key_hash: Column) -> Column:
        def might_contain(hashes: pa.Array) -> pa.Array:
            matches = np.zeros(len(hashes), bool)
            matches[self.positions(hashes.to_numpy())] = True
            return pa.array(matches)

        return apply_arrow(might_contain, "boolean", key_hash)
