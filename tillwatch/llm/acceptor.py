"""Minimal finite-state acceptors for sets of strings, and their composition with a single-edit transducer.

The transducer has three kinds of state. In the first it copies characters. It leaves that state by substituting a
character with a greater one, or by inserting a character, after which the next character copied must differ from the
inserted one. It then copies the rest of the string. The edit is therefore made at the first position where two strings
differ, from the lexicographically smaller or shorter string to the other, and each pair has exactly one path. Strings
need an end-of-string marker to match their own one-character extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import Ragged, chunks, lengths_to_offsets, concat_ranges

# Wide enough for every Unicode code point, plus marker values above that range.
_LABEL_BITS = 21
_LABEL_MASK = (1 << _LABEL_BITS) - 1
_WILDCARD_LABEL = -1
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Acceptor:
    """A deterministic acyclic automaton with one ``initial`` state for each of several sets of strings.

    ``arcs`` is sorted, and packs each arc's source state into the high bits and its label into the low bits. Strings
    are ranked by set, then lexicographically. ``sizes`` is the number of strings accepted from each state, and
    ``skipped`` is how many of those precede each arc's own, so summing it along a path gives the string's rank in its
    set.
    """

    initial: np.ndarray
    is_final: np.ndarray
    sizes: np.ndarray
    first_arcs: np.ndarray
    arcs: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def minimal(
        cls, strings: Ragged, set_ids: np.ndarray
    ) -> tuple[Acceptor, np.ndarray]:
        """Build the minimal acceptor, and return it with an array mapping each rank to its row in ``strings``.

        ``set_ids`` gives each string's set, numbered consecutively from 0. Strings must be unique within a set.
        """
        trie, end_states, levels = cls._trie(strings, set_ids)
        ranks, heights = np.zeros((2, len(trie.sizes)), np.int64)
        ranks[trie.initial] = lengths_to_offsets(trie.sizes[trie.initial])[:-1]
        for level in levels:
            ranks[trie.targets[level]] = (
                ranks[trie.arcs[level] >> _LABEL_BITS] + trie.skipped[level]
            )
        for level in reversed(levels):
            np.maximum.at(
                heights,
                trie.arcs[level] >> _LABEL_BITS,
                heights[trie.targets[level]] + 1,
            )
        return trie._merged(heights), np.argsort(ranks[end_states])

    @classmethod
    def _trie(
        cls, strings: Ragged, set_ids: np.ndarray
    ) -> tuple[Acceptor, np.ndarray, list[slice]]:
        """Build a trie, and return it with each string's end state and the slice of arcs at each depth."""
        num_roots = num_states = set_ids.max() + 1
        states = set_ids.astype(np.int64)
        lengths = strings.lengths
        rows = np.arange(len(strings))
        arcs_by_depth = []
        for depth in range(lengths.max()):
            rows = rows[lengths[rows] > depth]
            arc_keys = (
                states[rows] << _LABEL_BITS
                | strings.values[strings.offsets[rows] + depth]
            )
            arcs, arc_indices = np.unique(arc_keys, return_inverse=True)
            states[rows], num_states = num_states + arc_indices, num_states + len(arcs)
            arcs_by_depth.append(arcs)
        levels = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(list(map(len, arcs_by_depth))))
        ]
        arcs = np.concatenate(arcs_by_depth)
        targets = np.arange(num_roots, num_states)
        sources = arcs >> _LABEL_BITS
        sizes = np.bincount(states, minlength=num_states)
        is_final = sizes > 0
        first_arcs = lengths_to_offsets(np.bincount(sources, minlength=num_states))
        for level in reversed(levels):
            np.add.at(sizes, sources[level], sizes[targets[level]])
        cumulative_sizes = lengths_to_offsets(sizes[targets])
        skipped = (
            is_final[sources]
            + cumulative_sizes[:-1]
            - cumulative_sizes[first_arcs[sources]]
        )
        return (
            cls(
                np.arange(num_roots),
                is_final,
                sizes,
                first_arcs,
                arcs,
                targets,
                skipped,
            ),
            states,
            levels,
        )

    def _merged(self, heights: np.ndarray) -> Acceptor:
        """Minimize the acceptor by merging equivalent states in order of increasing height (Revuz, 1992)."""
        representatives = np.arange(len(heights))
        states_by_height = Ragged.of_owners(representatives, heights, heights.max() + 1)
        for height in range(len(states_by_height)):
            states = states_by_height[height]
            arcs = self.arcs_of(states)
            transitions = representatives[
                self.targets[arcs.values]
            ] << _LABEL_BITS | self.labels(arcs.values)
            signatures = Ragged(
                2 * transitions + self.is_final[states][arcs.owners], arcs.offsets
            ).to_binary()
            class_ids = signatures.dictionary_encode().indices.to_numpy()
            representatives[states] = states[
                np.unique(class_ids, return_index=True)[1]
            ][class_ids]
        unique_states, new_state_ids = np.unique(representatives, return_inverse=True)
        arcs = self.arcs_of(unique_states)
        return Acceptor(
            new_state_ids[self.initial],
            self.is_final[unique_states],
            self.sizes[unique_states],
            arcs.offsets,
            arcs.owners << _LABEL_BITS | self.labels(arcs.values),
            new_state_ids[self.targets[arcs.values]],
            self.skipped[arcs.values],
        )

    def labels(self, arcs: np.ndarray) -> np.ndarray:
        return self.arcs[arcs] & _LABEL_MASK

    def arcs_of(self, states: np.ndarray) -> Ragged:
        degrees = self.first_arcs[states + 1] - self.first_arcs[states]
        return Ragged.of_lengths(
            concat_ranges(self.first_arcs[states], degrees), degrees
        )

    def arcs_for(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each state's outgoing arc with the given label, or -1 if there is none."""
        arc_keys = states << _LABEL_BITS | labels
        arcs = np.searchsorted(self.arcs, arc_keys, "right") - 1
        return np.where(self.arcs[arcs] == arc_keys, arcs, -1)

    def prefixes(self) -> Ragged:
        """Return, for each state, the partial rank of every path that reaches it from an initial state."""
        paths = [(self.initial, lengths_to_offsets(self.sizes[self.initial])[:-1])]
        while len((arcs := self.arcs_of(paths[-1][0])).values):
            paths.append(
                (
                    self.targets[arcs.values],
                    paths[-1][1][arcs.owners] + self.skipped[arcs.values],
                )
            )
        states, ranks = map(np.concatenate, zip(*paths))
        return Ragged.of_owners(ranks, states, len(self.sizes))


class _Paths(NamedTuple):
    """Partial paths through the composed automaton, starting at the edit with both acceptors in state ``origin``.

    ``left`` and ``right`` are the acceptors' current states, and ``left_skipped`` and ``right_skipped`` their rank
    offsets since the edit. ``barred`` is the transducer state: either the label it just inserted and so can't copy
    next, or ``_WILDCARD_LABEL``, which is the final state.
    """

    origin: np.ndarray
    left: np.ndarray
    right: np.ndarray
    left_skipped: np.ndarray
    right_skipped: np.ndarray
    barred: np.ndarray


def _expand_edit_arcs(acceptor: Acceptor, origins: np.ndarray) -> _Paths:
    """Return a path for every substitution and insertion that both acceptors allow from the ``origins`` states."""
    outgoing = acceptor.arcs_of(origins)
    arcs = outgoing.values
    states = origins[outgoing.owners]
    targets = acceptor.targets
    skipped = acceptor.skipped
    inserted = _Paths(
        states,
        states,
        targets[arcs],
        np.zeros_like(arcs),
        skipped[arcs],
        acceptor.labels(arcs),
    )
    num_greater = acceptor.first_arcs[states + 1] - arcs - 1
    old = np.repeat(arcs, num_greater)
    new = concat_ranges(arcs + 1, num_greater)
    wildcards = np.full(len(old), _WILDCARD_LABEL)
    replaced = _Paths(
        np.repeat(states, num_greater),
        targets[old],
        targets[new],
        skipped[old],
        skipped[new],
        wildcards,
    )
    return _Paths(*map(np.concatenate, zip(inserted, replaced)))


def _expand_matching_arcs(acceptor: Acceptor, paths: _Paths) -> _Paths:
    """Extend the paths by each label that both acceptors and the transducer can consume next."""
    outgoing = acceptor.arcs_of(paths.right)
    rows = outgoing.owners
    labels = acceptor.labels(outgoing.values)
    left_arcs = acceptor.arcs_for(paths.left[rows], labels)
    can_extend = (left_arcs >= 0) & (labels != paths.barred[rows])
    rows = rows[can_extend]
    left_arcs = left_arcs[can_extend]
    right_arcs = outgoing.values[can_extend]
    return _Paths(
        paths.origin[rows],
        acceptor.targets[left_arcs],
        acceptor.targets[right_arcs],
        paths.left_skipped[rows] + acceptor.skipped[left_arcs],
        paths.right_skipped[rows] + acceptor.skipped[right_arcs],
        np.full(len(rows), _WILDCARD_LABEL),
    )


def iter_one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of rank pairs for strings one edit apart, by composing acceptor, edit transducer and acceptor.

    Both acceptors are in the same state until the edit. The suffix paths after the edit are therefore computed once per
    state of the minimal acceptor, then joined to all prefixes that reach that state from any initial state.
    """
    prefixes = acceptor.prefixes()
    max_pairs = prefixes.lengths * (acceptor.sizes - 1) * np.diff(acceptor.first_arcs)
    origins = np.flatnonzero(max_pairs)
    for batch in chunks(max_pairs[origins], _PAIR_BATCH_SIZE):
        paths = _expand_edit_arcs(acceptor, origins[batch])
        while len(paths.origin):
            accepted = (
                acceptor.is_final[paths.left]
                & acceptor.is_final[paths.right]
                & (paths.barred == _WILDCARD_LABEL)
            )
            if accepted.any():
                prefix_ranks = prefixes.take(paths.origin[accepted])
                rows = np.flatnonzero(accepted)[prefix_ranks.owners]
                yield prefix_ranks.values + paths.left_skipped[
                    rows
                ], prefix_ranks.values + paths.right_skipped[rows]
            paths = _expand_matching_arcs(acceptor, paths)
