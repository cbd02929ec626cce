"""A minimal acyclic finite-state transducer (FST) from words to token ids, read directly from a memory-mapped file.

Each arc emits the remaining common output prefix of all words that pass through it, so ids are emitted as early as
possible. States with identical arcs are then deduplicated, so words share suffixes as well as prefixes (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np

from tillwatch.llm.arrays import Ragged, lengths_to_offsets

# End-of-word label: a byte that never occurs in UTF-8.
_END_LABEL = 0xFF
# The dtypes of the file sections: label bitmaps, first arcs, targets, output offsets and output ids.
_SECTION_DTYPES = ("<u8", "<i4", "<i4", "<i4", "<i4")


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that maps short UTF-8 words to their token ids."""
    words = [(word + bytes([_END_LABEL]), tuple(ids)) for word, ids in entries.items()]
    states: dict[tuple, int] = {}

    def build_state(
        subtree: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, branch in groupby(subtree, lambda entry: entry[0][depth]):
            branch = list(branch)
            prefix = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            arcs.append(
                (
                    label,
                    build_state(
                        [] if label == _END_LABEL else branch, depth + 1, len(prefix)
                    ),
                    prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(sorted(words), 0, 0)
    arcs = [
        (256 * state + label, target, ids)
        for state, out_arcs in enumerate(states)
        for label, target, ids in out_arcs
    ]
    has_arc = np.zeros(256 * len(states), bool)
    has_arc[[slot for slot, _, _ in arcs]] = True
    label_bitmaps = np.packbits(has_arc, bitorder="little").view("<u8")
    arrays = (
        label_bitmaps,
        lengths_to_offsets(np.bitwise_count(label_bitmaps)),
        [target for _, target, _ in arcs],
        lengths_to_offsets([len(ids) for _, _, ids in arcs]),
        [token_id for _, _, ids in arcs for token_id in ids],
    )
    sections = [
        np.asarray(array, dtype).tobytes()
        for array, dtype in zip(arrays, _SECTION_DTYPES)
    ]
    return b"".join(
        [np.array([len(section) for section in sections], "<i8").tobytes(), *sections]
    )


@dataclass(frozen=True)
class Transducer:
    """FST with a 256-bit bitmap of arc labels per state. An arc's index is the number of set bits before its label."""

    labels: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a transducer file, so that all workers on a machine share one copy."""
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        header_size = 8 * len(_SECTION_DTYPES)
        bounds = pairwise(
            header_size + lengths_to_offsets(content[:header_size].view("<i8"))
        )
        *automaton, offsets, ids = (
            content[start:end].view(dtype)
            for (start, end), dtype in zip(bounds, _SECTION_DTYPES)
        )
        return cls(*automaton, Ragged(ids, offsets))

    @property
    def states(self) -> int:
        return len(self.labels) // 4

    def look_up(self, words: Ragged) -> Ragged:
        """Return each word's ids, or an empty row if it isn't accepted. Vectorized across words, one byte per step."""
        terminated_words = np.insert(words.values, words.offsets[1:], _END_LABEL)
        rows = np.arange(len(words))
        positions = words.offsets[:-1] + rows
        states = np.full(len(words), self.states - 1)
        accepted = np.zeros(len(words), bool)
        emitting_rows = [rows[:0]]
        emitting_arcs = [rows[:0]]
        has_output = self.outputs.lengths > 0
        while len(rows):
            label = terminated_words[positions]
            bitmap_indices = 4 * states + (label >> 6)
            bits_up_to_label = self.labels[bitmap_indices] << (63 - (label & 63))
            matched = np.flatnonzero(bits_up_to_label.view(np.int64) < 0)
            arcs = (
                self.first_arcs[bitmap_indices[matched]]
                + np.bitwise_count(bits_up_to_label[matched])
                - 1
            )
            rows = rows[matched]
            at_end = label[matched] == _END_LABEL
            emitting = np.flatnonzero(has_output[arcs])
            emitting_rows.append(rows[emitting])
            emitting_arcs.append(arcs[emitting])
            accepted[rows[at_end]] = True
            active = np.flatnonzero(~at_end)
            rows = rows[active]
            positions = positions[matched[active]] + 1
            states = self.targets[arcs[active]]
        rows = np.concatenate(emitting_rows)
        arcs = np.concatenate(emitting_arcs)
        paths = Ragged.of_owners(arcs[accepted[rows]], rows[accepted[rows]], len(words))
        ids = self.outputs.take(paths.values)
        return Ragged(ids.values, ids.offsets[paths.offsets])
