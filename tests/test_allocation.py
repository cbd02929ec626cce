"""Tests for capacity-constrained allocation of controls, checked against an exact reference solver."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import select, collect_sorted_rows
from tillwatch.operators.allocation import (
    allocate,
    compute_optimal_quotas,
    evaluate_capacity_scenarios,
)
from tillwatch.plans.reports import capacity_constrained_actions

ACTIONS = {"MANUAL_REVIEW": "0.03", "CALL_VERIFICATION": "0.02", "OTP": "0.1"}
BENEFITS_SQL = """
    SELECT order_id, order_ts::DATE AS order_day, risk_band, [net_amount * coalesce(addressed, 0) / 100 FOR addressed IN
        [least(sum(points), 100), sum(points) FILTER (reason_code = 'PAYMENT_FAIL_SPIKE'),
         sum(points) FILTER (reason_code IN ('HIGH_DISCOUNT', 'NEW_USER_COUPON', 'COD_ORDER', 'HIGH_RTO_PINCODE'))]]
    FROM scored_orders LEFT JOIN signal_contributions USING (order_id) GROUP BY 1, 2, 3, net_amount"""


def reference_max_benefit(rows: list[list[float]], limits: list[int]) -> float:
    """Return the maximum total benefit of any assignment, using dynamic programming over per-option capacity."""
    best = np.zeros(np.add(limits, 1))
    for benefits in rows:
        previous = best.copy()
        for option, benefit in enumerate(benefits):
            option_view = np.moveaxis(best, option, 0)[1:]
            np.maximum(
                option_view,
                np.moveaxis(previous, option, 0)[:-1] + benefit,
                out=option_view,
            )
    return best.max()


BENEFIT_VALUES = st.integers(1, 4) | st.integers(1, 10**12) | st.just(-1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.tuples(BENEFIT_VALUES, BENEFIT_VALUES, BENEFIT_VALUES), st.integers(1, 4)
        ),
        min_size=1,
        max_size=8,
    ),
    st.tuples(*[st.integers(0, 6)] * 3),
)
def test_quotas_are_feasible_and_maximize_total_benefit(benefit_groups, limits):
    benefits, counts = map(np.array, zip(*benefit_groups))
    quotas = compute_optimal_quotas(benefits, counts, np.array(limits))
    assert (
        (quotas >= 0).all()
        and (quotas.sum(axis=0) <= limits).all()
        and (quotas.sum(axis=1) <= counts).all()
    )
    assert (quotas * benefits).sum() == reference_max_benefit(
        np.repeat(benefits, counts, axis=0), limits
    )


def run_allocation(spark, rows: list[tuple], limits: list[tuple]) -> dict[int, int]:
    rows = spark.createDataFrame(rows, "id long, day string, benefits array<double>")
    return dict(
        allocate(
            rows,
            spark.createDataFrame(limits, "day string, limits array<long>"),
            "id",
            "day",
        ).collect()
    )


def test_allocation_prefers_global_optimum_over_greedy_choice(spark):
    rows = [
        (1, "a", [10.0, 9.0]),
        (2, "a", [8.0, 0.0]),
        (3, "b", [-5.0, 0.0]),
        (4, "b", None),
        (5, "c", [7.0, -1.0]),
    ]
    assert run_allocation(
        spark, rows, [("a", [1, 1]), ("b", [5, 5]), ("c", [0, 3])]
    ) == {1: 1, 2: 0}


def test_ties_are_broken_by_key_regardless_of_input_order(sharded):
    rows = [
        (row_id, "a", [6.0, 3.0, 2.0]) for row_id in Random(0).sample(range(3000), 3000)
    ]
    expected = dict(enumerate([0] * 90 + [1] * 60 + [2] * 300))
    assert run_allocation(sharded, rows, [("a", [90, 60, 300])]) == expected


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["capacity_constrained_actions"])
def test_daily_allocation_respects_limits_and_is_near_optimal(
    request, job_runs, name, data
):
    actual = {row[0]: row for row in collect_sorted_rows(job_runs[name, data].result())}
    orders_by_day = defaultdict(list)
    for order_id, day, band, benefits in collect_sorted_rows(
        select(request.getfixturevalue(data), BENEFITS_SQL)
    ):
        benefit_by_action = (
            {"ALLOW": 0}
            if band == "Low"
            else {"MONITOR": 0, **dict(zip(ACTIONS, benefits))}
        )
        *order_fields, action, benefit = actual.pop(order_id)
        assert order_fields == [order_id, day, band] and benefit == pytest.approx(
            benefit_by_action[action]
        )
        assert (benefit > 0) == (action in ACTIONS)
        orders_by_day[day].append(
            (
                action,
                benefit,
                [benefit_by_action.get(control, 0) for control in ACTIONS],
            )
        )
    assert not actual
    for orders in orders_by_day.values():
        actions, allocated_benefits, candidate_benefits = zip(*orders)
        limits = [math.ceil(Decimal(share) * len(orders)) for share in ACTIONS.values()]
        assert all(
            Counter(actions)[action] <= limit for action, limit in zip(ACTIONS, limits)
        )
        assert sum(allocated_benefits) >= 0.995 * reference_max_benefit(
            candidate_benefits, limits
        )


@pytest.mark.runs_job
@pytest.mark.parametrize(
    ("name", "data"), [("capacity_constrained_actions", "unruly_dir")]
)
def test_allocation_is_independent_of_partitioning(
    spark, unruly_dir, job_runs, name, data
):
    assert collect_sorted_rows(
        capacity_constrained_actions(spark, unruly_dir)
    ) == collect_sorted_rows(job_runs[name, data].result())


def test_scenarios_reallocate_rows_and_fully_count_large_groups(sharded):
    rows = [
        ("a", [10.0, 9.0]),
        ("a", [8.0, 0.0]),
        ("a", None),
        ("b", [-5.0, 0.0]),
        *[("c", [2.0, 1.0])] * 3000,
    ]
    limits = [
        ("a", [[1, 1], [1, 0], [2, 1], [0, 0]]),
        ("b", [[1, 1]]),
        ("c", [[1000, 5000]]),
    ]
    result_df = evaluate_capacity_scenarios(
        sharded.createDataFrame(rows, "day string, benefits array<double>"),
        sharded.createDataFrame(limits, "day string, scenarios array<array<long>>"),
        "day",
        tolerance=1e-9,
    )
    assert [
        (*keys, round(total, 3), used)
        for *keys, total, used in collect_sorted_rows(result_df)
    ] == [
        ("a", 0, 17, [1, 1]),
        ("a", 1, 10, [1, 0]),
        ("a", 2, 18, [2, 0]),
        ("a", 3, 0, [0, 0]),
        ("c", 0, 4000, [1000, 2000]),
    ]


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["control_capacity_scenarios"])
def test_scenario_benefit_is_near_optimal_and_monotonic_in_capacity(
    request, job_runs, name, data
):
    order_counts = Counter()
    risky_benefits = defaultdict(list)
    for _, day, band, benefits in collect_sorted_rows(
        select(request.getfixturevalue(data), BENEFITS_SQL)
    ):
        order_counts[day] += 1
        risky_benefits[day] += [benefits] * (band != "Low")

    def solve_scenario(scaled_action: str, percent: int) -> tuple[int, float]:
        shares = {action: Decimal(share) for action, share in ACTIONS.items()}
        shares[scaled_action] *= Decimal(percent) / 100
        limits = {
            day: [math.ceil(share * count) for share in shares.values()]
            for day, count in order_counts.items()
        }
        capacity = sum(
            math.ceil(shares[scaled_action] * count) for count in order_counts.values()
        )
        return capacity, sum(
            reference_max_benefit(risky_benefits[day], limits[day])
            for day in order_counts
        )

    rows = collect_sorted_rows(job_runs[name, data].result())
    rounding_tolerance = 0.005 * len(order_counts)
    assert [row[:2] for row in rows] == [
        (action, percent) for action in sorted(ACTIONS) for percent in (0, 50, 200)
    ]
    for action, percent, capacity, used, benefit, gain, gain_per_slot in rows:
        (expected_capacity, optimum), (base_capacity, base_optimum) = solve_scenario(
            action, percent
        ), solve_scenario(action, 100)
        assert used <= capacity == expected_capacity and gain * (percent - 100) >= 0
        assert (
            0.995 * optimum - rounding_tolerance
            <= benefit
            <= optimum + rounding_tolerance
        )
        assert (
            0.995 * base_optimum - rounding_tolerance
            <= benefit - gain
            <= base_optimum + rounding_tolerance
        )
        assert gain_per_slot == pytest.approx(
            float(gain) / (capacity - base_capacity)
            if capacity != base_capacity
            else None
        )
