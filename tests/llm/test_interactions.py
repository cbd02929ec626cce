"""Tests for selecting interacting terms that need latent factors, using a brute-force reference and planted pairs."""

import numpy as np
import pytest

from tillwatch.llm.arrays import Ragged
from tillwatch.llm.interactions import Residuals, find_interacting_terms


def make_residuals(has_term: np.ndarray, errors: np.ndarray) -> Residuals:
    batches = [
        Ragged.of_lengths(np.nonzero(rows)[1], rows.sum(axis=1))
        for rows in np.array_split(has_term, 3)
    ]
    return Residuals(batches, errors, has_term.shape[1])


def test_z_scores_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    has_term = rng.random((40, 7)) < 0.3
    errors = rng.uniform(-1, 1, 40)
    factor = rng.normal(size=7)
    residuals = make_residuals(has_term, errors)
    centred = has_term - has_term.mean(axis=0)
    for term, score in enumerate(residuals.z_scores(factor)):
        products = sum(
            centred[:, term] * centred[:, other] * factor[other]
            for other in range(7)
            if other != term
        )
        assert score == pytest.approx(
            errors @ products / np.sqrt(residuals.variances @ products**2)
        )


def test_z_scores_are_zero_for_self_interactions_and_constant_terms():
    rng = np.random.default_rng(1)
    residuals = make_residuals(
        rng.random((90, 3)) < [0.3, 1, 0], rng.uniform(-1, 1, 90)
    )
    assert not any(
        residuals.z_scores(factor).any() for factor in [*np.eye(3), np.zeros(3)]
    )


@pytest.mark.parametrize(("terms", "weighted"), [(300, []), (20_000, [5])])
def test_selects_only_planted_pair_even_with_many_terms_per_example(
    spark, terms, weighted
):
    has_term = np.random.default_rng(2).random((400, terms)) < 0.5
    residuals = make_residuals(has_term, (has_term[:, 5] == has_term[:, 222]) - 0.5)
    assert find_interacting_terms(
        spark, residuals, np.isin(np.arange(terms), weighted), seed=0
    ).tolist() == [5, 222]


def test_selects_no_terms_for_random_residuals(spark):
    rng = np.random.default_rng(3)
    residuals = make_residuals(
        rng.random((2000, 500)) < 0.1, (rng.random(2000) < 0.05) - 0.05
    )
    assert not len(
        find_interacting_terms(spark, residuals, np.arange(500) < 20, seed=0)
    )
