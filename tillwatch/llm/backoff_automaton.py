"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

The construction follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models", 2003. Each observed history is a state, with an arc for every word observed after it. For any other word, the
state's failure arc backs off to the same history without its oldest word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillwatch.llm.arrays import lengths_to_offsets

# End-of-text token, which also serves as the history for the first word of the next text.
BOUNDARY_TOKEN = 0

_EMPTY_HISTORY_STATE = 0
_CHUNK_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated smoothing, weighted by the count of each history.

    The probability of word ``w`` after history ``h`` is ``(c(h w) + m * p) / (c(h) + m)``, where ``p`` is its
    probability under the next shorter history and ``m = strength * c(h) ** power``, which grows like the number of
    distinct words that follow a history. The empty history adds ``pseudo_count`` to each known word and to one extra
    entry for all out-of-vocabulary words. As a result, the probabilities after any history sum to 1, and each depends
    only on the counts of its own n-grams.
    """

    strength: float = 5.0
    power: float = 0.75
    pseudo_count: float = 0.5

    def __post_init__(self) -> None:
        if self.strength <= 0 or self.pseudo_count <= 0:
            raise ValueError("strength and pseudo_count must be positive")


@dataclass(frozen=True)
class NgramCounts:
    """The n-grams of one order in a token sequence.

    ``numbers`` holds the id of the n-gram ending at each token, or -1, and ``counts`` holds the count for each id.
    """

    numbers: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """An n-gram backoff automaton whose weights are log10 probabilities.

    Each key in ``arcs`` packs a state into the upper 32 bits and a token into the lower 32 bits.
    """

    order: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def covering(
        cls,
        tokens: np.ndarray,
        ngrams: Sequence[NgramCounts],
        total_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ) -> BackoffAutomaton:
        """Build the states and arcs reachable from ``tokens``, given their ``ngrams`` from lowest to highest order.

        Counts come from the full training corpus, which has ``total_tokens`` tokens and ``vocab_size`` distinct ones.
        """
        level_offsets = 1 + lengths_to_offsets([len(level.counts) for level in ngrams])
        counts = np.concatenate([[total_tokens], *(level.counts for level in ngrams)])
        prior_masses = smoothing.strength * np.maximum(counts, 1) ** smoothing.power
        prior_masses[_EMPTY_HISTORY_STATE] = smoothing.pseudo_count * (vocab_size + 1)
        probs = np.full(len(counts), 1 / (vocab_size + 1))
        arcs, (targets, suffixes) = np.zeros(len(counts), np.int64), np.zeros(
            (2, len(counts)), np.int32
        )

        lower_order_ids = np.full(len(tokens), _EMPTY_HISTORY_STATE)
        start_state = (
            1 + ngrams[0].numbers[-1] if len(ngrams) > 1 else _EMPTY_HISTORY_STATE
        )
        for offset, level in zip(level_offsets, ngrams):
            ends = np.zeros(len(level.counts) + 1, np.int64)
            ends[level.numbers] = np.arange(len(tokens))
            ids = offset + np.flatnonzero(level.counts)
            ends = ends[ids - offset]
            histories, suffixes[ids], labels = (
                lower_order_ids[ends - 1],
                lower_order_ids[ends],
                tokens[ends],
            )
            prior_mass = prior_masses[histories]
            probs[ids] = (counts[ids] + prior_mass * probs[suffixes[ids]]) / (
                counts[histories] + prior_mass
            )
            arcs[ids] = histories << 32 | labels
            targets[ids] = np.where(
                labels == BOUNDARY_TOKEN,
                start_state,
                suffixes[ids] if level is ngrams[-1] else ids,
            )
            lower_order_ids = offset + level.numbers

        states = slice(level_offsets[-2])
        observed = 1 + np.flatnonzero(counts[1:])
        backoff_probs = prior_masses[states] / (counts[states] + prior_masses[states])
        backoff_probs[_EMPTY_HISTORY_STATE] *= probs[_EMPTY_HISTORY_STATE]
        weights = np.log10(probs[observed])
        return cls(
            len(ngrams),
            pd.Index(arcs[observed]),
            targets[observed],
            weights,
            suffixes[states],
            np.log10(backoff_probs),
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and the accumulated log10 probabilities.

        The empty history's failure arc is a self-loop that consumes an unknown token.
        """
        states, log_probs, pending = (
            states.astype(np.int64),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_ids = self.arcs.get_indexer(states[pending] << 32 | tokens[pending])
            matched, arc_ids, pending = (
                pending[arc_ids >= 0],
                arc_ids[arc_ids >= 0],
                pending[arc_ids < 0],
            )
            log_probs[matched] += self.weights[arc_ids]
            states[matched] = self.targets[arc_ids]
            failed_states = states[pending]
            log_probs[pending] += self.failure_weights[failed_states]
            states[pending] = self.failure_targets[failed_states]
            pending = pending[failed_states != _EMPTY_HISTORY_STATE]
        return states, log_probs

    def without_history(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self.step(np.full(len(tokens), _EMPTY_HISTORY_STATE), tokens)[1]

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its history, for a sequence of complete texts.

        A state depends only on the last ``order - 1`` tokens, so fixed-size chunks are scored in parallel, each deriving
        its initial state from the preceding tokens. One long text therefore takes no longer than many short ones.
        """
        relative_positions = np.arange(1 - self.order, _CHUNK_TOKENS)[:, None]
        token_chunks = tokens.take(
            relative_positions + np.arange(0, len(tokens), _CHUNK_TOKENS), mode="wrap"
        )
        states = np.full(token_chunks.shape[1], _EMPTY_HISTORY_STATE)
        log_probs = np.empty(token_chunks.shape)
        for position, labels in enumerate(token_chunks):
            states, log_probs[position] = self.step(states, labels)
        return log_probs[self.order - 1 :].T.ravel()[: len(tokens)]
