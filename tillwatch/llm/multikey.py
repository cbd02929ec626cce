"""Multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997)."""

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows, and a mask of sorted rows that differ from the previous row.

    Each partition is split three ways on one eight-byte digit. Only rows equal to the pivot advance to the next digit,
    so a common prefix is never compared twice. All active partitions are split in a single vectorized step.
    """
    n_rows = strings.shape[0]
    n_digits = -(-strings.shape[1] // 8)
    padded = np.zeros((n_rows, 8 * n_digits), np.uint8)
    padded[:, : strings.shape[1]] = strings
    digits = padded.view(">u8").T.astype(np.uint64, order="C").ravel()
    order = np.empty(n_rows, np.int64)
    is_new_key = np.zeros(n_rows, bool)
    rng = np.random.default_rng(0)

    # A cursor points at a row's current digit. A partition's cursors are contiguous; its start is its output offset.
    cursors = np.arange(n_rows)
    starts = np.array([0])
    sizes = np.array([n_rows])
    while len(cursors):
        offsets, keys = lengths_to_offsets(sizes), digits[cursors]
        first, second, third = keys[
            offsets[:-1] + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.clip(third, np.minimum(first, second), np.maximum(first, second)), sizes
        )
        less, greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            for mask in (less, greater)
        )
        advanced = cursors.compress(~(less | greater)) + n_rows
        cursors = np.concatenate(
            [cursors.compress(less), advanced, cursors.compress(greater)]
        )
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        starts = starts.compress(sizes > 0)
        sizes = sizes.compress(sizes > 0)

        done = (sizes == 1) | (cursors[lengths_to_offsets(sizes)[:-1]] >= len(digits))
        if done.any():
            row_done = np.repeat(done, sizes)
            done_starts = starts.compress(done)
            (
                order[concat_ranges(done_starts, sizes.compress(done))],
                is_new_key[done_starts],
            ) = (cursors.compress(row_done) % n_rows, True)
            cursors = cursors.compress(~row_done)
            starts = starts.compress(~done)
            sizes = sizes.compress(~done)
    return order, is_new_key
