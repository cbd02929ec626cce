"""Vectorized NumPy utilities for processing Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask that marks the first row of each run into run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def chunks(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into consecutive slices, each totalling at most ``target_size`` plus the size of its last row."""
    bounds = run_offsets(changes(lengths_to_offsets(sizes)[:-1] // target_size))
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit integer starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Update connected component labels with new edges. Each label is the smallest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array, such as the bytes of texts or the token ids of documents."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> Ragged:
        """Group values by row index, preserving their order within each row."""
        return cls.of_lengths(
            values[np.argsort(row_ids, kind="stable")],
            np.bincount(row_ids, minlength=num_rows),
        )

    @classmethod
    def of_distinct(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> Ragged:
        """Group unsigned 32-bit values by row index, deduplicating each row and sorting it in ascending order."""
        pairs = np.sort(row_ids.astype(np.int64) << 32 | values)
        pairs = pairs[changes(pairs)]
        return cls.of_lengths(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=num_rows)
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> Ragged:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary())
        strings = strings.fill_null(b"") if strings.null_count else strings
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets or bytes(8), np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Ragged:
        """Build rows from a numeric Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_varints(cls, encoded: pa.Array) -> Ragged:
        """Decode the output of ``to_varints``."""
        data = cls.from_strings(encoded)
        bounds = np.append(0, np.flatnonzero(data.values < 0x80) + 1)
        payloads = (data.values & 0x7F).astype(np.int64) << 7 * concat_ranges(
            0, np.diff(bounds)
        )
        return cls(cls(payloads, bounds).sums(), np.searchsorted(bounds, data.offsets))

    @classmethod
    def stack(cls, *arrays: Ragged) -> Ragged:
        values = [array.values for array in arrays]
        lengths = [array.lengths for array in arrays]
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_ids: np.ndarray) -> Ragged:
        starts = self.offsets[row_ids]
        lengths = self.offsets[1:][row_ids] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows]
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each row's values as little-endian bytes."""
        values = self.values.astype(self.values.dtype.newbyteorder("<"), copy=False)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_varints(self) -> pa.Array:
        """Encode each row's non-negative integers as varints: seven bits per byte plus a high continuation bit."""
        widths = 1 + np.searchsorted(1 << 7 * np.arange(1, 9), self.values, "right")
        data = (np.repeat(self.values, widths) >> 7 * concat_ranges(0, widths)).astype(
            np.uint8
        )
        bounds = lengths_to_offsets(widths)
        data |= 0x80
        data[bounds[1:] - 1] &= 0x7F
        return Ragged(data, bounds[self.offsets]).to_binary()


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
