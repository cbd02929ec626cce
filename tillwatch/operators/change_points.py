"""Change point detection: segment rate series into constant-rate regimes by minimising a penalised binomial cost.

A regime's cost is its negative log-likelihood plus a penalty, the log of the series' total trials, which discourages
splitting on noise. The exact optimum is found by dynamic programming over regime start positions (Jackson et al.,
"An Algorithm for Optimal Partitioning of Data on an Interval", 2005).

Spark first aggregates events to one row per series and period, so series length is bounded by the number of periods
regardless of event volume. Each task then processes series of equal length as one vectorised batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline_outer

from tillwatch.sources.shipping import ship_package

# Total costs within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-6


class _RegimeCosts:
    """Regime cost function for a batch of equal-length series, one series per row."""

    def __init__(self, trials: np.ndarray, hits: np.ndarray, min_periods: int) -> None:
        self.periods = trials.shape[1]
        self._min_periods = min_periods
        self._trials, self._hits = (
            np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
            for counts in (trials, hits)
        )

    def from_start(self, rows: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
        """Return each selected series' regime cost from the given start to every end, or infinity if too short."""
        trials, hits = (
            prefix_sums[rows] - prefix_sums[rows, starts, None]
            for prefix_sums in (self._trials, self._hits)
        )
        costs = np.log(self._trials[rows, -1:])
        for count in (hits, trials - hits):
            costs = costs + count * np.log1p(
                np.maximum(trials - count, 0) / np.maximum(count, 1)
            )
        return np.where(
            np.arange(self.periods + 1)
            >= np.reshape(starts, (-1, 1)) + self._min_periods,
            costs,
            np.inf,
        )


def find_change_points(
    trials: np.ndarray, hits: np.ndarray, min_periods: int
) -> np.ndarray:
    """Return a mask of regime starts, one series per row. Break ties by fewest regimes, then earliest start."""
    costs = _RegimeCosts(trials, hits, min_periods)
    rows = np.arange(len(trials))
    start_mask = np.zeros(trials.shape, bool)
    start_mask[:, 0] = True
    if costs.periods < 2 * min_periods:
        return start_mask
    starts = range(costs.periods - min_periods + 1)
    terminal_costs = np.tile(
        np.append(np.full(costs.periods, np.inf), 0), (len(rows), 1)
    )
    min_costs = terminal_costs.copy()
    for start in reversed(starts):
        min_costs[:, start] = (costs.from_start(rows, start) + min_costs).min(axis=1)
    cost_limits = min_costs[:, 0] + TIE_TOLERANCE

    # Minimum suffix costs using exactly k = 1, 2, ... regimes, kept for the series that need more than k.
    backtrack_levels = []
    suffix_costs = terminal_costs
    while len(rows):
        prev_suffix_costs = suffix_costs
        suffix_costs = np.full(suffix_costs.shape, np.inf)
        for start in starts:
            suffix_costs[:, start] = (
                costs.from_start(rows, start) + prev_suffix_costs
            ).min(axis=1)
        needs_more_regimes = suffix_costs[:, 0] > cost_limits[rows]
        rows = rows[needs_more_regimes]
        suffix_costs = suffix_costs[needs_more_regimes]
        backtrack_levels.append((rows, suffix_costs))

    positions = np.zeros(len(trials), int)
    for rows, suffix_costs in reversed(backtrack_levels):
        regime_costs = costs.from_start(rows, positions[rows])
        total_costs = regime_costs + suffix_costs
        positions[rows] = (
            total_costs
            <= np.maximum(cost_limits[rows], total_costs.min(axis=1))[:, None]
        ).argmax(axis=1)
        cost_limits[rows] -= regime_costs[np.arange(len(rows)), positions[rows]]
        start_mask[rows, positions[rows]] = True
    return start_mask


def _segment_series(
    trials: pa.ListArray, hits: pa.ListArray, min_periods: int
) -> pa.ListArray:
    lengths = trials.value_lengths().to_numpy()
    offsets, trials, hits = (
        np.append(0, np.cumsum(lengths)),
        trials.flatten().to_numpy(),
        hits.flatten().to_numpy(),
    )
    start_mask = np.zeros(len(trials), bool)
    for length in np.unique(lengths):
        indices = offsets[:-1][lengths == length, None] + np.arange(length)
        start_mask[indices] = find_change_points(
            trials[indices], hits[indices], min_periods
        )
    starts = np.flatnonzero(start_mask)
    series_offsets = np.repeat(offsets[:-1], lengths)[starts]
    bounds = (
        starts - series_offsets,
        np.append(starts[1:], len(start_mask)) - 1 - series_offsets,
    )
    sums = (np.add.reduceat(counts, starts) for counts in (trials, hits))
    regimes = pa.StructArray.from_arrays(
        [*bounds, *sums], ["first", "last", "trials", "hits"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, offsets), pa.int32()), regimes
    )


def detect_regimes(
    counts_df: DataFrame, keys: Sequence[str], min_periods: int = 3
) -> DataFrame:
    """Return one row per key and regime, with its ``first`` and ``last`` period and total ``trials`` and ``hits``.

    ``counts_df`` has one row per key and ``period``, with a positive number of ``trials`` and the ``hits`` among them.
    Missing periods are skipped. Each regime spans at least ``min_periods``, unless the whole series is shorter. Runtime
    per series is quadratic in its number of periods.
    """
    if min_periods < 1:
        raise ValueError("min_periods must be positive")

    @arrow_udf("array<struct<first: long, last: long, trials: long, hits: long>>")
    def find_regimes(trials: pa.Array, hits: pa.Array) -> pa.Array:
        return _segment_series(trials, hits, min_periods)

    ship_package(counts_df.sparkSession)
    series_df = counts_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(period, trials, hits))) AS series")
    )
    regimes_df = series_df.select(
        *keys,
        "series.period",
        find_regimes("series.trials", "series.hits").alias("found")
    )
    return regimes_df.select(*keys, "period", inline_outer("found")).selectExpr(
        *keys,
        "period[int(first)] AS first",
        "period[int(last)] AS last",
        "trials",
        "hits"
    )
