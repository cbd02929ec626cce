"""Tests for change point detection on rate series, checked against a brute-force search of all segmentations."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import select, collect_sorted_rows
from tillwatch.operators.change_points import find_change_points

Series = list[tuple[int, int]]


def enumerate_segmentations(start: int, num_weeks: int) -> Iterator[tuple[int, ...]]:
    yield start, num_weeks
    for change_point in range(start + 3, num_weeks - 2):
        yield from (
            (start, *rest) for rest in enumerate_segmentations(change_point, num_weeks)
        )


def reference_best_segmentation(series: Series) -> tuple[int, ...]:
    @cache
    def segment_cost(start: int, end: int) -> float:
        orders, hits = map(sum, zip(*series[start:end]))
        log_likelihood = sum(
            count * math.log(count / orders) for count in (hits, orders - hits) if count
        )
        return math.log(sum(week[0] for week in series)) - log_likelihood

    costs = {
        bounds: sum(map(segment_cost, bounds, bounds[1:]))
        for bounds in enumerate_segmentations(0, len(series))
    }
    min_cost = min(costs.values())
    return min(
        (len(bounds), bounds)
        for bounds, cost in costs.items()
        if cost <= min_cost + 1e-6
    )[1]


def detect_regime_starts(*series: Series) -> list[tuple[int, ...]]:
    counts = np.array(series)
    return [
        tuple(np.flatnonzero(row))
        for row in find_change_points(counts[..., 0], counts[..., 1], 3)
    ]


WEEKLY_COUNTS = st.sampled_from(
    [(1, 0), (1, 1), (40, 0), (40, 20), (40, 40), (7, 3), (900, 100)]
)


@settings(deadline=None)
@given(
    st.integers(1, 16).flatmap(
        lambda weeks: st.lists(
            st.lists(WEEKLY_COUNTS, min_size=weeks, max_size=weeks), min_size=1
        )
    )
)
def test_segmentation_matches_brute_force(batch):
    assert detect_regime_starts(*batch) == [
        reference_best_segmentation(series)[:-1] for series in batch
    ]


def test_detects_sustained_shift_but_ignores_single_week_spike():
    baseline, elevated = (200, 10), (200, 26)
    assert detect_regime_starts(
        [baseline] * 12 + [elevated] * 8, [baseline] * 12 + [elevated] + [baseline] * 7
    ) == [(0, 12), (0,)]


def test_tied_week_is_assigned_to_later_regime():
    assert detect_regime_starts([(10, 0)] * 3 + [(10, 5)] + [(10, 10)] * 3) == [(0, 3)]


def test_short_series_is_not_split_and_long_series_is_split_at_every_shift():
    assert detect_regime_starts([(99, 0)] * 3 + [(99, 99)] * 2) == [(0,)]
    assert detect_regime_starts(([(500, 10)] * 52 + [(500, 90)] * 52) * 10) == [
        tuple(range(0, 1040, 52))
    ]


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["kpi_change_points"])
def test_job_matches_reference_segmentation_for_every_series(
    request, job_runs, name, data
):
    series_by_key, expected = defaultdict(list), []
    for row in collect_sorted_rows(
        select(request.getfixturevalue(data), "FROM weekly_entity_hits")
    ):
        series_by_key[row[:3]].append(row[3:])
    for key, weeks in series_by_key.items():
        for start, end in pairwise(
            reference_best_segmentation([week[1:] for week in weeks])
        ):
            week_starts, orders, hits = zip(*weeks[start:end])
            expected.append(
                (
                    *key,
                    week_starts[0],
                    week_starts[-1],
                    sum(orders),
                    sum(hits),
                    sum(hits) / sum(orders),
                )
            )
    assert collect_sorted_rows(job_runs[name, data].result()) == expected
