"""Select the terms that need a latent vector in a factorization machine, without enumerating term pairs.

A factor is one dimension of the latent vectors. The log-likelihood gradient for a term's component is the sum, over
examples, of the residual times the components of the example's other terms, so one pass gives every term's gradient.

Terms are assigned round-robin to trial factors. Each iteration sets every term's component in the direction of its
gradient, shrunk by an increasing penalty. Interacting terms reinforce each other, and the rest shrink to zero
(compare Ma, "Sparse Principal Component Analysis and Iterative Thresholding", 2013).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillwatch.llm.arrays import Ragged, lengths_to_offsets
from tillwatch.llm.batches import map_batches

# Number of trial factors that partition all terms, and of extra ones that partition only the terms with a weight.
_TRIALS, _WEIGHTED_TRIALS = 24, 8
# Fraction of the full penalty, in standard errors, applied at each iteration.
_SCHEDULE = (0.5, 0.75, 1.0, 1.0, 1.0)


@dataclass(frozen=True)
class Residuals:
    """A model's per-example ``errors``. Each row in ``parts`` holds one example's term ids, all below ``size``."""

    parts: Sequence[Ragged]
    errors: np.ndarray
    size: int

    @property
    def penalty(self) -> float:
        """Twice the logarithm of the number of terms across all trials.

        Under the null hypothesis, the maximum of that many squared z-scores rarely exceeds this (Foster and George,
        "The Risk Inflation Criterion for Multiple Regression", 1994).
        """
        return 2 * math.log((_TRIALS + _WEIGHTED_TRIALS) * self.size)

    @cached_property
    def variances(self) -> np.ndarray:
        """The estimated variance of each residual.

        It is estimated from the residual itself, so a few wrong labels can't make a rare pair significant. It is
        floored at the mean squared residual and the model's predicted variance, so tiny residuals of the same sign
        can't either.
        """
        squared_errors = self.errors**2
        return np.maximum(squared_errors, np.abs(self.errors) - squared_errors).clip(
            squared_errors.mean()
        )

    def _sums(self, *measures: np.ndarray) -> np.ndarray:
        """Sum each measure per term, separately over the examples with and without that term."""
        present_sums = np.zeros((len(measures), self.size))
        for part, offset in zip(
            self.parts, lengths_to_offsets([len(part) for part in self.parts])
        ):
            term_ids = part.values.astype(np.intp)
            for total, measure in zip(present_sums, measures):
                total += np.bincount(
                    term_ids,
                    np.repeat(measure[offset : offset + len(part)], part.lengths),
                    self.size,
                )
        return np.stack(
            [present_sums, np.sum(measures, axis=1, keepdims=True) - present_sums],
            axis=1,
        )

    @cached_property
    def _sides(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term's centred indicator, residual sum and variance sum, split by whether it is present or absent."""
        counts, errors, variances = self._sums(
            np.ones(len(self.errors)), self.errors, self.variances
        )
        return np.array([[1], [0]]) - counts[0] / len(self.errors), errors, variances

    def z_scores(self, factor: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for each term's component of ``factor``, divided by its standard error.

        Term indicators are centred so that a main effect isn't mistaken for an interaction.
        """
        totals = np.concatenate(
            [Ragged(factor[part.values], part.offsets).sums() for part in self.parts]
        )
        totals -= totals.mean()
        centred, errors, variances = self._sides
        error_moment, var_moment1, var_moment2 = self._sums(
            self.errors * totals, self.variances * totals, self.variances * totals**2
        )
        # A term doesn't interact with itself, so subtract its own contribution from each example's total.
        self_contrib = centred * factor
        gradients = (centred * (error_moment - self_contrib * errors)).sum(axis=0)
        gradient_var = (
            centred**2
            * (
                var_moment2
                - 2 * self_contrib * var_moment1
                + self_contrib**2 * variances
            )
        ).sum(axis=0)
        has_variance = (
            gradient_var > 1e-12 * self.variances.sum() * np.abs(factor).max() ** 2
        )
        return gradients / np.sqrt(np.where(has_variance, gradient_var, np.inf))

    def survivors(self, factor: np.ndarray) -> np.ndarray:
        """Refit ``factor`` by iterative thresholding and return the terms whose components remain nonzero.

        The two terms of a pair may alternate between iterations, so the result is the union of the last two.
        """
        centred, _, variances = self._sides
        scales = np.sqrt((centred**2 * variances).sum(axis=0).clip(1e-9))
        for penalty_fraction in _SCHEDULE:
            scores = self.z_scores(previous_factor := factor)
            excess = (np.abs(scores) - penalty_fraction * math.sqrt(self.penalty)).clip(
                0
            )
            # Squaring lets one strong term outweigh many that barely exceed the threshold.
            if not (factor := np.sign(scores) * excess**2 / scales).any():
                return np.flatnonzero(factor)
        return np.flatnonzero((previous_factor != 0) | (factor != 0))


def init_trial_factor(trial: int, has_weight: np.ndarray, seed: int) -> np.ndarray:
    """Initialize a factor with random signs for the terms assigned to ``trial`` and zeros elsewhere.

    Terms with a weight also get dedicated trials, so their interactions stay detectable regardless of example length.
    """
    if trial < _TRIALS:
        assigned_terms = np.arange(trial, len(has_weight), _TRIALS)
    else:
        assigned_terms = np.flatnonzero(has_weight)[trial - _TRIALS :: _WEIGHTED_TRIALS]
    factor = np.zeros(len(has_weight))
    factor[assigned_terms] = np.random.default_rng([seed, trial]).choice(
        [-1, 1], len(assigned_terms)
    )
    return factor


def find_interacting_terms(
    spark: SparkSession, residuals: Residuals, has_weight: np.ndarray, seed: int
) -> np.ndarray:
    """Return the terms selected in any trial. Residuals are broadcast, and trials are distributed across tasks."""
    broadcast_residuals = spark.sparkContext.broadcast(residuals)
    num_trials = _TRIALS + _WEIGHTED_TRIALS

    def refit_factors(trial_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        for trial in trial_ids.to_pylist():
            yield pa.record_batch(
                {
                    "term": broadcast_residuals.value.survivors(
                        init_trial_factor(trial, has_weight, seed)
                    )
                }
            )

    trials_df = spark.range(
        0, num_trials, 1, min(num_trials, spark.sparkContext.defaultParallelism)
    )
    selected_terms = (
        map_batches(trials_df, refit_factors, "term long").toArrow()["term"].to_numpy()
    )
    broadcast_residuals.destroy()
    return np.unique(selected_terms)
