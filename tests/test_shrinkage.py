"""Test the fitted beta prior against a grid search, and the effect of shrinkage on rate estimates."""

import math

import numpy as np
import pytest

from tests.support import make_df, select, collect_sorted_rows
from tillwatch.models.shrinkage import BetaPrior, fit_prior, estimate_return_rates


def fit_prior_from_counts(spark, counts: list[tuple]) -> BetaPrior:
    return fit_prior(
        make_df(spark, "hits bigint, trials bigint", counts), "hits", "trials"
    )


def grid_search_mle(counts: list[tuple]) -> tuple[float, float]:
    """Estimate the prior mean and strength by grid refinement, with the likelihood as a product over all trials."""
    hits, trials = np.array(counts).T
    steps = np.arange(trials.max())
    tail_counts = [
        (totals[:, None] > steps).sum(axis=0)
        for totals in (hits, trials - hits, trials)
    ]
    means, strengths = np.linspace(1e-4, 1 - 1e-4, 41), np.geomspace(1, 10_000, 41)
    for _ in range(6):
        mean = means[:, None, None]
        strength = strengths[:, None]
        pseudocounts = mean * strength, (1 - mean) * strength, strength
        hit_term, miss_term, trial_term = (
            np.log(base + steps) @ tail for base, tail in zip(pseudocounts, tail_counts)
        )
        best_indices = np.unravel_index(
            (hit_term + miss_term - trial_term).argmax(), (41, 41)
        )
        bounds = (
            grid[np.clip([i - 4, i + 4], 0, 40)]
            for grid, i in zip((means, strengths), best_indices)
        )
        means, strengths = (np.linspace(low, high, 41) for low, high in bounds)
    return means[20], strengths[20]


def simulate_groups(
    mean: float, strength: float, num_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the true rates, hits and trials of simulated groups with Zipf-distributed sizes."""
    rng = np.random.default_rng(num_groups)
    rates = rng.beta(mean * strength, (1 - mean) * strength, num_groups)
    trials = np.minimum(rng.zipf(1.5, num_groups), 900)
    return rates, rng.binomial(trials, rates), trials


@pytest.mark.parametrize(
    ("mean", "strength", "groups"),
    [(0.1, 20, 3000), (0.7, 900, 500), (0.03, 3, 40), (0.5, 0.2, 99)],
)
def test_fitted_prior_maximizes_likelihood(spark, mean, strength, groups):
    counts = np.column_stack(simulate_groups(mean, strength, groups)[1:]).tolist()
    prior = fit_prior_from_counts(spark, counts)
    assert (prior.mean, prior.strength) == pytest.approx(
        grid_search_mle(counts), rel=1e-3
    )


@pytest.mark.parametrize(
    ("counts", "mean", "strength"),
    [
        ([(0, 5), (0, 1)], 0, 10_000),
        ([(5, 5), (1, 1)], 1, 10_000),
        ([(1, 1), (0, 1), (0, 1), (0, 1)], 0.25, 10_000),
        ([(20, 100)] * 3, 0.2, 10_000),
        ([(9, 9), (0, 9)], 0.5, 1),
        ([(10**11, 10**12)], 0.1, 10_000),
    ],
)
def test_edge_cases(spark, counts, mean, strength):
    assert fit_prior_from_counts(spark, counts) == BetaPrior(
        pytest.approx(mean, rel=1e-3), strength
    )


def test_shrinkage_lowers_held_out_log_loss_and_does_not_flag_single_return(spark):
    rates, hits, trials = simulate_groups(0.08, 12, 2000)
    orders = [
        (pincode, int(order < hits[pincode]))
        for pincode in range(2000)
        for order in range(trials[pincode])
    ]
    rows = collect_sorted_rows(
        estimate_return_rates(
            make_df(spark, "shipping_pincode bigint, rto_flag int", orders)
        )
    )
    held_out = np.random.default_rng(0).binomial(20, rates) / 20

    def log_loss(predicted: np.ndarray | float) -> float:
        predicted = np.clip(predicted, 0.01, 0.99)
        return -np.mean(
            held_out * np.log(predicted) + (1 - held_out) * np.log(1 - predicted)
        )

    assert log_loss(np.array([row[5] for row in rows])) < min(
        log_loss(hits / trials), log_loss(rates.mean())
    )
    assert {row[6] for row in rows if row[1:3] == (1, 1)} == {0}
    assert {row[6] for row in rows if row[1] >= 50 and row[2] >= 0.3 * row[1]} == {1}


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["pincode_rto_shrinkage"])
def test_job_shrinks_each_pincode_rate_toward_prior_mean(request, job_runs, name, data):
    query = """SELECT shipping_pincode, count(*), sum(rto_flag)::BIGINT
               FROM clean_orders JOIN order_outcomes USING (order_id) GROUP BY ALL"""
    rows = collect_sorted_rows(job_runs[name, data].result())
    counts = collect_sorted_rows(select(request.getfixturevalue(data), query))
    expected_prior = grid_search_mle(
        [(returns, orders) for _, orders, returns in counts]
    )
    assert [row[:3] for row in rows] == counts
    for _, orders, returns, mean, strength, rate, is_high in rows:
        assert (mean, strength) == pytest.approx(
            expected_prior, rel=1e-3
        ) and is_high == (rate >= 0.25)
        assert math.isclose(rate, (returns + mean * strength) / (orders + strength))
        assert min(returns / orders, mean) <= rate <= max(returns / orders, mean)
