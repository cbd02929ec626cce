"""Byte ranges to remove from texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import Ragged, run_offsets, make_struct_array

SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Half-open byte ranges ``[starts, ends)``, where ``owners`` holds the index of each range's text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.ListArray) -> Spans:
        text_indices = np.repeat(
            np.arange(len(span_lists)),
            span_lists.value_lengths().fill_null(0).to_numpy(),
        )
        return cls(
            text_indices,
            *(field.to_numpy() for field in span_lists.flatten().flatten()),
        )

    def __add__(self, other: Spans) -> Spans:
        field_pairs = (
            (self.owners, other.owners),
            (self.starts, other.starts),
            (self.ends, other.ends),
        )
        return Spans(*map(np.concatenate, field_pairs))

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, and return them in sorted order."""
        starts = np.sort(self.owners << 32 | self.starts)
        ends = np.sort(self.owners << 32 | self.ends)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        starts = starts[is_new_span]
        ends = ends[run_offsets(is_new_span)[1:] - 1]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def per_text(self, values: np.ndarray, num_texts: int) -> Ragged:
        """Group ``values`` (one per merged span) into one row per text."""
        return Ragged.of_lengths(values, np.bincount(self.owners, minlength=num_texts))

    def to_lists(self, num_texts: int) -> pa.ListArray:
        offsets = pa.array(self.per_text(self.starts, num_texts).offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, make_struct_array(start=self.starts, end=self.ends)
        )

    def cut_from(self, texts: Ragged) -> Ragged:
        """Return each text with these spans removed. The spans must already be merged."""
        bounds = (
            np.column_stack([self.starts, self.ends]) + texts.offsets[self.owners, None]
        )
        segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_lengths = self.per_text(self.ends - self.starts, len(texts)).sums()
        return Ragged.of_lengths(
            texts.values[keep_mask], texts.lengths - removed_lengths
        )
