"""NumPy helpers for the work inside a task."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The vectors of this many entries fit the processor's cache.
_ENTRIES_PER_BATCH = 4_096


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column of arrays."""
    starts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(starts, matrix.ravel())


def downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them, to keep blocks small."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def iter_padded_batches(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch consecutive groups of entries by size, so that NumPy can handle many in one call.

    Yields group numbers and a matrix whose rows are the places of those groups' entries. Rows are
    filled up with -1, so callers end their arrays with an entry that has no effect.
    """
    sizes = sizes.astype(np.intp)
    starts = np.cumsum(sizes) - sizes
    # Six classes to each doubling of the size keep the padding near 5%.
    classes = np.ceil(6 * np.log2(sizes + 1)).astype(np.uint8)
    order = np.argsort(classes, kind="stable")
    for similar in np.split(order, np.unique(classes[order], return_index=True)[1])[1:]:
        steps = np.arange(sizes[similar].max())
        at_once = ceil(_ENTRIES_PER_BATCH / (len(steps) + 1))
        for first in range(0, len(similar), at_once):
            groups = similar[first : first + at_once, None]
            yield groups[:, 0], np.where(
                steps < sizes[groups], starts[groups] + steps, -1
            )
