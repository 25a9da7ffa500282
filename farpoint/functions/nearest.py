"""Nearest-centre search, one Arrow batch at a time.

Matrix products find each row's nearest centre.  Where rounding leaves more than
one in question, all centres are compared by their exact sums, and ties go to
the lowest position.  The distance itself is always a sum of squared differences,
added feature by feature.  The order of additions never changes,
so a row's distance is the same to the last bit wherever it is computed, and a
training row at its cluster's threshold compares equal to it.

One-hot slots are read through a row's category index: over such a block,
sum((x - c)^2) = sum(c^2) - c_i^2 + (on_i - c_i)^2.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Distances held at once: rows of a batch times centres of a block.
BLOCK_ENTRIES = 1 << 19

# Rows of one matrix product.
PRODUCT_ROWS = 2048


class CentreSearch:
    """A model's centres, ready to be searched: dense values first, then those of the one-hot blocks."""

    def __init__(self, centres: np.ndarray, dense: int, on_values: Sequence[np.ndarray] = ()):
        self.dense = np.ascontiguousarray(centres[:, :dense].T)
        self.blocks = []
        start = dense
        for on in on_values:
            part = centres[:, start : start + len(on)]
            # For each category and centre; the last row is for a value that has no slot.
            swaps = np.vstack(((on[:, None] - part.T) ** 2 - part.T**2, np.zeros(len(centres))))
            self.blocks.append((part**2).sum(axis=1) + swaps)
            start += len(on)
        self.size = len(centres)

    def squared_distances(
        self, values: Sequence[np.ndarray], indexes: Sequence[np.ndarray] = ()
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each block of centres its first position and the squared distances of all rows to it."""
        rows = len((*values, *indexes)[0])
        step = max(1, BLOCK_ENTRIES // max(rows, 1))
        for start in range(0, self.size, step):
            block = slice(start, start + step)
            total = np.zeros((rows, len(range(self.size)[block])))
            for x, centre in zip(values, self.dense, strict=True):
                difference = x[:, None] - centre[block]
                total += difference * difference
            for table, index in zip(self.blocks, indexes, strict=True):
                total += table[index, block]
            yield start, total

    def own_and_other(self, values: Sequence[np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to each row's ``own`` centre and to the nearest other one (infinite if there is none)."""
        inside, outside = np.zeros(len(own)), np.full(len(own), np.inf)
        for start, total in self.squared_distances(values):
            here = np.flatnonzero((own >= start) & (own < start + total.shape[1]))
            inside[here] = total[here, own[here] - start]
            total[here, own[here] - start] = np.inf
            outside = np.minimum(outside, total.min(axis=1))
        return inside, outside

    def nearest(self, values: Sequence[np.ndarray], indexes: Sequence[np.ndarray] = ()) -> tuple[np.ndarray, np.ndarray]:
        """(position, distance) for rows given by column; an index of -1 is a value without a slot.

        A row with an undefined value has no defined distance: it gets NaN and position 0.
        """
        position, clear = self.likely(values, indexes)
        best = np.zeros(len(position))
        for x, centre in zip(values, self.dense, strict=True):
            difference = x - centre[position]
            best += difference * difference
        for table, index in zip(self.blocks, indexes, strict=True):
            best += table[index, position]
        rest = np.flatnonzero(~clear)
        if len(rest):
            position[rest], best[rest] = self.compared([x[rest] for x in values], [i[rest] for i in indexes])
        return position, np.sqrt(np.maximum(best, 0.0))

    def likely(self, values: Sequence[np.ndarray], indexes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Nearest positions by matrix products, and whether rounding leaves no other centre in question."""
        rows, terms = len((*values, *indexes)[0]), len(self.dense) + len(self.blocks) + 4
        lengths = (self.dense**2).sum(axis=0)
        largest = lengths.max() + sum(np.abs(table).max() for table in self.blocks)
        position, clear = np.zeros(rows, dtype=np.int64), np.zeros(rows, dtype=bool)
        for start in range(0, rows, PRODUCT_ROWS):
            part = slice(start, start + PRODUCT_ROWS)
            matrix = np.zeros((len(range(rows)[part]), len(values)))
            for j, x in enumerate(values):
                matrix[:, j] = x[part]
            with np.errstate(all="ignore"):
                apart = lengths - 2 * (matrix @ self.dense)
                for table, index in zip(self.blocks, indexes, strict=True):
                    apart += table[index[part]]
                position[part] = found = apart.argmin(axis=1)
                # Many times what the additions of both ways to get a distance can be off.
                doubt = 16 * terms * np.finfo(np.float64).eps * ((matrix**2).sum(axis=1) + largest)
                clear[part] = (apart <= (apart[np.arange(len(found)), found] + doubt)[:, None]).sum(axis=1) == 1
        return position, clear

    def compared(self, values: Sequence[np.ndarray], indexes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(position, squared distance) by the exact sums of all centres."""
        rows = len((*values, *indexes)[0])
        best, position = np.full(rows, np.inf), np.zeros(rows, dtype=np.int64)
        for start, total in self.squared_distances(values, indexes):
            found = total.argmin(axis=1)
            smallest = total[np.arange(rows), found]
            closer = ~(smallest >= best)
            best[closer], position[closer] = smallest[closer], found[closer] + start
        position[np.isnan(best)] = 0
        return position, best


def numbers(column: pa.Array, missing: float = np.nan) -> np.ndarray:
    """A numeric Arrow column as doubles."""
    return column.fill_null(missing).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def category_indexes(column: pa.Array) -> np.ndarray:
    """A column of category indexes, -1 where there is none."""
    return column.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
