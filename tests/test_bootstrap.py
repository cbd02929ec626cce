"""Tests for bootstrap confidence intervals, using a NumPy reference, analytic standard errors and known rates."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.support import at, make_df, select, collect_sorted_rows, write_shop
from tillwatch.operators.bootstrap import (
    compute_simultaneous_intervals,
    compute_percentile_intervals,
    poisson_weight,
    bootstrap_ratio_errors,
)
from tillwatch.plans.reports import pilot_guardrail_intervals
from tillwatch.reports.pilot_guardrails import decide_rollouts

UNITS_SCHEMA = "id bigint, shop bigint, hits bigint, trials bigint"


def compute_intervals(units_df, replicates: int) -> list[tuple]:
    errors_df = bootstrap_ratio_errors(
        units_df, "id", ["shop"], {"rate": ("hits", "trials")}, replicates
    )
    return collect_sorted_rows(compute_percentile_intervals(errors_df, ["shop"]))


def test_weights_are_poisson_distributed(spark):
    draws_df = spark.range(200_000).select(xxhash64("id").alias("draw"))
    counts = dict(draws_df.groupBy(poisson_weight("draw")).count().collect())
    for weight in range(6):
        expected = 200_000 / math.e / math.factorial(weight)
        assert abs(counts[weight] - expected) < 4 * expected**0.5


def test_intervals_match_reference_bootstrap_with_same_weights(spark, sharded):
    rng = Random(0)
    rows = [
        (user_id, 0, rng.randint(0, trials := rng.randrange(9)), trials)
        for user_id in range(60)
    ]
    draws_df = spark.range(60 * 200).selectExpr(
        "id", "xxhash64(0, id % 60, int(id div 60 + 1)) AS draw"
    )
    weight_matrix = np.array(
        collect_sorted_rows(draws_df.select("id", poisson_weight("draw")))
    )[:, 1].reshape(200, 60)
    hits, trials = np.array(rows)[:, 2:].T
    estimate = hits.sum() / trials.sum()
    resampled = [
        estimate + np.repeat(hits - estimate * trials, weights).sum() / trials.sum()
        for weights in weight_matrix
    ]
    actual = compute_intervals(make_df(spark, UNITS_SCHEMA, rows), 200)
    assert actual == [
        pytest.approx((0, estimate, *np.percentile(resampled, [2.5, 97.5])))
    ]
    assert actual == compute_intervals(
        make_df(sharded, UNITS_SCHEMA, rows[::-1]).repartition(5), 200
    )


def test_coverage_is_about_95_percent_with_trials_clustered_by_user(spark):
    rng = Random(1)
    rows = [
        (user_id, user_id % 300, (n := rng.randint(1, 9)) * (rng.random() < 0.3), n)
        for user_id in range(30_000)
    ]
    covered = [
        low <= 0.3 <= high
        for _, _, low, high in compute_intervals(
            make_df(spark, UNITS_SCHEMA, rows), 300
        )
    ]
    assert 0.90 <= np.mean(covered) <= 0.98


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["large_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["pilot_guardrail_intervals"])
def test_estimates_match_sql_and_interval_widths_match_standard_error(
    request, job_runs, name, data
):
    actual = {
        row[:3]: row[3:] for row in collect_sorted_rows(job_runs[name, data].result())
    }
    expected = select(request.getfixturevalue(data), "FROM pilot_guardrail_errors")
    assert len(actual) == expected.num_rows
    for *key, expected_value, std_error, num_users in collect_sorted_rows(expected):
        estimate, low, high = actual[tuple(key)]
        if expected_value is None:
            assert estimate is low is high is None
        else:
            assert estimate == pytest.approx(expected_value) and low <= estimate <= high
            assert num_users < 30 or high - low == pytest.approx(
                3.92 * std_error, rel=0.2
            )


def test_handles_window_boundaries_empty_arms_and_users_in_both_arms(spark, tmp_path):
    def make_assignment(user_id: int, arm: str, pilot: str = "otp") -> dict:
        return {"user_id": user_id, "pilot": pilot, "arm": arm, "assigned_ts": at()}

    timestamps = [at(microseconds=-1), at(), at(days=27), at(days=28)]
    data_dir = write_shop(
        tmp_path,
        pilot_assignments=[
            *map(make_assignment, (1, 2, 2), ("Control", "control", "treatment")),
            make_assignment(3, "control", "x"),
        ],
        shop_orders=[
            {
                "order_id": 10 * user_id + n,
                "user_id": user_id,
                "order_ts": ts,
                "net_amount": 10**n,
            }
            | {"order_status": "CANCELLED" if n == 1 else None}
            for user_id in (1, 2)
            for n, ts in enumerate(timestamps)
        ],
        shop_sessions=[
            {"session_id": n, "user_id": 1, "session_ts": ts}
            for n, ts in enumerate(timestamps * 4)
        ],
        payments=[
            {"order_id": 11, "payment_status": status}
            for status in ("FAILED", "FAILED", "FAILED", "SUCCESS")
        ],
        refunds=[
            {"order_id": n, "refund_amount": 1, "refund_status": "DISPUTED"}
            for n in (10, 12, 12, 13)
        ],
    )
    rows = collect_sorted_rows(pilot_guardrail_intervals(spark, data_dir))
    assert len(rows) == 2 * 6 * 3
    assert {
        metric: value
        for pilot, metric, arm, value, *_ in rows
        if (pilot, arm) == ("otp", "control")
    } == {
        "conversion_rate": 2 / 8,
        "cancellation_rate": 1 / 2,
        "payment_success_rate": 1 / 4,
        "avg_order_value": 55,
        "repeat_refund_user_rate": 0,
        "dispute_rate": 1 / 2,
    }
    assert sum(row[3:] == (None, None, None) for row in rows) == 30


def test_simultaneous_intervals_match_reference_and_do_not_widen_under_perfect_correlation(
    sharded,
):
    noise = np.random.default_rng(0).normal(size=(3, 2000))
    independent_errors = np.array(
        [noise[0], 30 * noise[1], noise[2] ** 5, 0 * noise[0]]
    )
    families = {"apart": independent_errors, "together": noise[0] * [[1], [-2], [30]]}
    rows = [
        (family, member, replicate, 7.0, error)
        for family, members in families.items()
        for member, errors in enumerate(members)
        for replicate, error in enumerate([None, *errors])
    ]
    errors_df = make_df(
        sharded,
        "family string, member int, replicate int, value double, error double",
        rows[::-1],
    )
    actual = {
        row[:2]: row[3:]
        for row in collect_sorted_rows(
            compute_simultaneous_intervals(errors_df, ["family"], "member")
        )
    }
    for family, members in families.items():
        ranks = np.array(
            [
                np.searchsorted(np.sort(abs_errors), abs_errors)
                for abs_errors in abs(members)
            ]
        )
        margins = (abs(members) * (ranks <= np.percentile(ranks.max(axis=0), 95))).max(
            axis=1
        )
        assert (abs(members.T) <= margins).all(axis=1).mean() == pytest.approx(
            0.95, abs=0.002
        )
        for member, margin in enumerate(margins):
            assert actual[family, member] == (
                pytest.approx((7 - margin, 7 + margin)) if margin else (None, None)
            )
    # Normal critical values for three independent comparisons and for a single comparison.
    assert [actual[family, 0][1] - 7 for family in families] == pytest.approx(
        [2.39, 1.96], abs=0.15
    )


def test_rollout_requires_all_guardrails_to_pass(spark):
    # Pilot -> (users per arm, treatment cancellation rate). The control cancellation rate is 20%.
    pilots = {
        "harmless": (5000, 0.2),
        "harmful": (5000, 0.4),
        "small": (50, 0.2),
        "tiny": (10, 1.0),
    }
    rng = Random(2)
    rows = [
        (
            pilot,
            treated,
            2 * user_index + treated,
            1,
            1,
            rng.randint(3, 5),
            int(user_index % 10 < 10 * rate),
        )
        for pilot, (arm_size, treated_rate) in pilots.items()
        for treated, rate in ((False, 0.2), (True, treated_rate))
        for user_index in range(arm_size)
    ]
    rows += [("one arm", *row[1:]) for row in rows[:100]]
    totals_schema = (
        "user_id bigint, buyer bigint, orders bigint, sessions bigint, cancelled bigint"
    )
    users_df = spark.createDataFrame(
        rows, f"pilot string, treatment boolean, {totals_schema}"
    )
    result_df = decide_rollouts(
        users_df, {"conversion_rate": -0.05, "cancellation_rate": 0.25}, replicates=200
    )
    assert collect_sorted_rows(
        result_df.select("pilot", "decision", "metric", "verdict")
    ) == [
        (pilot, decision, metric, verdict)
        for pilot, decision, *verdicts in [
            ("harmful", "stop", "broken", "kept"),
            ("harmless", "roll_out", "kept", "kept"),
            ("one arm", "extend", "open", "open"),
            ("small", "extend", "open", "open"),
            ("tiny", "extend", "open", "open"),
        ]
        for metric, verdict in zip(("cancellation_rate", "conversion_rate"), verdicts)
    ]
    with pytest.raises(ValueError, match="fall or rise"):
        decide_rollouts(users_df, {"conversion_rate": 0})


@pytest.mark.runs_job
@pytest.mark.parametrize("data", ["large_dir", "unruly_dir"])
@pytest.mark.parametrize("name", ["pilot_rollout_decisions"])
def test_headroom_matches_sql_and_interval_width_is_between_one_and_six_independent_tests(
    request, job_runs, name, data
):
    actual = {
        row[:2]: row[5:10] for row in collect_sorted_rows(job_runs[name, data].result())
    }
    expected = select(request.getfixturevalue(data), "FROM pilot_guardrail_headroom")
    assert len(actual) == expected.num_rows > 0
    for *key, limit, headroom, std_error, num_users in collect_sorted_rows(expected):
        *actual_values, low, high, verdict = actual[tuple(key)]
        assert actual_values == pytest.approx([limit, headroom]) and (
            headroom is not None or verdict == "open"
        )
        assert (
            headroom is None
            or num_users < 30
            or 1.96 < (high - low) / 2 / std_error < 1.1 * 2.64
        )
