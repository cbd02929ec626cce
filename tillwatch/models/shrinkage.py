"""Empirical Bayes shrinkage of small-group rates towards the overall rate.

Each group's true rate is assumed to come from a shared beta prior. If sampling noise explains the differences between
groups, the fitted prior is strong and a single return has little effect. If the groups really differ, it is weak.

The likelihood depends only on the histograms of trials, successes and failures per group, which Spark aggregates.
Fewer than sqrt(2n) distinct positive counts can sum to at most n, so a trillion trials send at most about four million
rows to the driver, regardless of the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwatch.functions.numbers import to_flag
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.scratch import materialize

WEAKEST, STRONGEST = 1.0, 10_000.0

_STRENGTH_GRID_SIZE = 41
_EXACT_TERMS = 32


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by its ``mean`` and ``strength`` (effective sample size in trials)."""

    mean: float
    strength: float

    def shrunk_rate(self, successes_col: str, trials_col: str) -> Column:
        """Return a group's posterior mean rate, which lies between its observed rate and the prior mean."""
        observed_rate = col(successes_col) / col(trials_col)
        prior_mean = lit(self.mean)
        return prior_mean + (observed_rate - prior_mean) * (
            col(trials_col) / (col(trials_col) + self.strength)
        )


class _Histogram:
    """A histogram of positive counts: the distinct ``values`` and the number of groups with each."""

    def __init__(self, values: np.ndarray, frequencies: np.ndarray) -> None:
        self.numbers = values
        self._groups = frequencies
        is_large = values > _EXACT_TERMS
        self._reaching = np.array(
            [frequencies[values > term].sum() for term in range(_EXACT_TERMS)]
        )
        self._large_numbers = values[is_large]
        self._large_groups = frequencies[is_large]

    def log_product(self, start: float) -> float:
        """Sum the log rising factorial, log(start * (start + 1) * ... * (start + n - 1)), over each group's count n."""
        return self._groups @ [
            math.lgamma(start + n) - math.lgamma(start) for n in self.numbers
        ]

    def slope(self, start: float) -> float:
        """Return the derivative of ``log_product``, using the asymptotic digamma series beyond ``_EXACT_TERMS`` terms."""

        def digamma_correction(x: np.ndarray | float) -> np.ndarray | float:
            return 1 / (2 * x) + 1 / (12 * x**2) - 1 / (120 * x**4) + 1 / (252 * x**6)

        lower = start + _EXACT_TERMS
        upper = start + self._large_numbers
        tail = (
            np.log1p((self._large_numbers - _EXACT_TERMS) / lower)
            + digamma_correction(lower)
            - digamma_correction(upper)
        )
        return (
            self._reaching @ (1 / (start + np.arange(_EXACT_TERMS)))
            + self._large_groups @ tail
        )


def _find_peak(
    is_increasing: Callable[[float], bool], low: float, high: float
) -> float:
    """Find a local maximum of a function on a positive interval by log-scale bisection."""
    while high > low * (1 + 1e-10):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if is_increasing(mid) else (low, mid)
    return low


def _fit_max_likelihood_prior(
    successes: _Histogram, failures: _Histogram, trials: _Histogram
) -> BetaPrior:
    """Maximize the likelihood, which is unimodal in the mean at a fixed strength but can be multimodal in strength."""

    def fit_mean(strength: float) -> BetaPrior:
        def increases_with_odds(odds: float) -> bool:
            return successes.slope(strength * odds / (1 + odds)) > failures.slope(
                strength / (1 + odds)
            )

        odds = _find_peak(increases_with_odds, 1e-18, 1e18)
        return BetaPrior(odds / (1 + odds), strength)

    def increases_with_strength(strength: float) -> bool:
        mean = fit_mean(strength).mean
        numerator_slope = mean * successes.slope(mean * strength) + (
            1 - mean
        ) * failures.slope((1 - mean) * strength)
        return numerator_slope >= trials.slope(strength)

    def log_likelihood(prior: BetaPrior) -> float:
        alpha = prior.mean * prior.strength
        log_numerator = successes.log_product(alpha) + failures.log_product(
            prior.strength - alpha
        )
        return log_numerator - trials.log_product(prior.strength)

    # With one trial per group, between-group variance is unidentifiable and all strengths are equally likely.
    if trials.numbers.max() == 1:
        return BetaPrior(float(successes.slope(1) / trials.slope(1)), STRONGEST)
    grid = np.geomspace(WEAKEST, STRONGEST, _STRENGTH_GRID_SIZE).tolist()
    increasing = {strength: increases_with_strength(strength) for strength in grid}
    peaks = [
        _find_peak(increases_with_strength, low, high)
        for low, high in pairwise(grid)
        if increasing[low] and not increasing[high]
    ]
    peaks += [WEAKEST] * (not increasing[WEAKEST]) + [STRONGEST] * bool(
        increasing[STRONGEST]
    )
    return max(map(fit_mean, sorted(peaks, reverse=True)), key=log_likelihood)


def fit_prior(
    group_counts: DataFrame, successes_col: str, trials_col: str
) -> BetaPrior:
    """Fit the maximum likelihood beta prior, with its strength bounded by ``WEAKEST`` and ``STRONGEST``.

    Ties go to the largest strength. The mean is 0 if there are no successes, and 1 if there are only successes.
    """
    values = group_counts.selectExpr(
        f"posexplode(array({successes_col}, {trials_col} - {successes_col}, {trials_col})) AS (kind, number)"
    )
    histograms = (
        values.where("number > 0")
        .groupBy("kind", "number")
        .count()
        .toArrow()
        .sort_by("number")
    )
    kinds, values, frequencies = (column.to_numpy() for column in histograms.columns)
    successes, failures, trials = (
        _Histogram(values[kinds == kind], frequencies[kinds == kind])
        for kind in range(3)
    )
    if not len(successes.numbers) or not len(failures.numbers):
        return BetaPrior(float(len(successes.numbers) > 0), STRONGEST)
    return _fit_max_likelihood_prior(successes, failures, trials)


def estimate_return_rates(
    orders: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each pincode's order and return counts, the fitted prior, ``shrunk_rate`` and ``high_rto_flag``.

    ``orders`` must already be joined with shipments.
    """
    counts = orders.groupBy("shipping_pincode").agg(
        expr("count(*) AS orders"), expr("sum(rto_flag) AS rto_orders")
    )
    counts = materialize(counts, "pincode-returns")
    prior = fit_prior(counts, "rto_orders", "orders")
    prior_cols = {"prior_mean": lit(prior.mean), "prior_strength": lit(prior.strength)}
    rates = counts.withColumns(
        prior_cols | {"shrunk_rate": prior.shrunk_rate("rto_orders", "orders")}
    )
    return rates.withColumn(
        "high_rto_flag", to_flag(col("shrunk_rate") >= rules.high_rto_rate)
    )
