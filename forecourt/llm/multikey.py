"""NumPy implementation of multikey quicksort for byte strings (Bentley and Sedgewick, 1997)."""

import numpy as np

from forecourt.llm.arrays import concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, whose width must be a multiple of 8.

    Every eight bytes form one digit. A segment of rows with a common prefix is partitioned around a
    pivot into less, equal and greater, and only the equal part advances to the next digit. Instead of
    recursing, each pass partitions all unsorted segments at once. If every row in a segment matches
    the pivot, the segment skips to the end of its longest common prefix.
    """
    digits = np.ascontiguousarray(strings).view(">u8")
    order, rows = np.empty(len(digits), np.int64), np.arange(len(digits))
    starts = np.array([0])
    sizes = np.array([len(digits)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        active = (sizes > 1) & (depths < digits.shape[1])
        is_active_row = np.repeat(active, sizes)
        order[concat_ranges(starts[~active], sizes[~active])] = rows[~is_active_row]
        if not is_active_row.any():
            return order
        rows, starts, sizes, depths = (
            rows[is_active_row],
            starts[active],
            sizes[active],
            depths[active],
        )

        offsets = sizes.cumsum() - sizes
        current = digits[rows, np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(current[offsets + rng.integers(sizes)], sizes)
        masks = [current < pivots, current == pivots, current > pivots]
        less, equal, greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks
        )
        next_depths = depths + 1
        if (all_equal := equal == sizes).any():
            next_depths[all_equal] = _count_common_prefix_digits(
                digits.view(np.uint64),
                rows[np.repeat(all_equal, sizes)],
                sizes[all_equal],
            )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        starts = np.concatenate([starts, starts + less, starts + less + equal])
        sizes = np.concatenate([less, equal, greater])
        depths = np.concatenate([depths, next_depths, depths])


def _count_common_prefix_digits(
    digits: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each segment's common prefix length in digits. Segments are stored contiguously in ``rows``."""
    offsets = sizes.cumsum() - sizes
    return np.minimum.reduceat(
        common_prefix_lengths(digits[rows], digits[np.repeat(rows[offsets], sizes)]),
        offsets,
    )


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows in two byte matrices."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )
