"""Tests for covariate-adjusted treatment effects, using least squares, simulations and hand-computed cases."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import MONDAY, at, make_df, to_spark
from tillwatch.operators.adjustment import adjusted_effects
from tillwatch.reports.pilots import compute_adjusted_readout

EXPERIMENTS, UNITS, TRUE_EFFECT = 400, 300, 0.5


@pytest.fixture(scope="module")
def experiments() -> pa.Table:
    rng = np.random.default_rng(0)
    size = EXPERIMENTS * UNITS
    base_rate = rng.gamma(0.5, 10, size)
    treated = rng.random(size) < 0.4
    covariate, outcome = (
        rng.poisson(mean).astype(float)
        for mean in (4 * base_rate, base_rate + TRUE_EFFECT * treated)
    )
    return pa.table(
        {
            "number": np.arange(size) // UNITS,
            "treatment": treated,
            "earlier": covariate,
            "outcome": outcome,
        }
    )


@pytest.fixture(scope="module")
def effects(spark, experiments):
    return (
        adjusted_effects(to_spark(spark, experiments), ["number"])
        .toArrow()
        .sort_by("number")
        .to_pandas()
    )


def test_effect_and_slope_match_least_squares(experiments, effects):
    _, treated, covariate, outcome = (
        column.to_numpy() for column in experiments[:UNITS].columns
    )
    _, effect, slope = np.linalg.lstsq(
        np.column_stack([np.ones(UNITS), treated, covariate]), outcome
    )[0]
    assert (effects.effect[0], effects.slope[0]) == pytest.approx((effect, slope))


def test_adjustment_reduces_variance_and_preserves_coverage(effects):
    assert effects.effect.mean() == pytest.approx(TRUE_EFFECT, abs=0.05)
    assert (
        effects.effect.std() < effects.raw_effect.std() / 2
        and effects.variance_removed.min() > 0.7
    )
    assert (
        0.92
        <= ((effects.effect - TRUE_EFFECT).abs() <= 1.96 * effects.std_error).mean()
        <= 0.98
    )


def test_handles_missing_arm_single_unit_and_constant_covariate(spark):
    units = [("one arm", True, 1, 2), ("one arm", True, 2, 5)]
    units += [("single", True, 0, 9), ("single", False, 0, 1), ("single", False, 0, 3)]
    units += [
        ("constant", treated, 7, outcome + treated)
        for treated in (False, True)
        for outcome in (0, 2)
    ]
    units = make_df(
        spark, "kind string, treatment boolean, earlier double, outcome double", units
    )
    actual = {
        row.kind: (row.slope, row.effect, row.std_error)
        for row in adjusted_effects(units, ["kind"]).collect()
    }
    assert actual == {
        "one arm": (3, None, None),
        "single": (0, 7, None),
        "constant": (0, 1, pytest.approx(2**0.5)),
    }


def test_readout_adjusts_for_pre_period_imbalance_and_respects_window_boundaries(spark):
    arms = {1: "control", 2: "control", 3: "treatment", 4: "treatment"}
    assignments = [(user_id, "otp", arm, MONDAY) for user_id, arm in arms.items()]
    # Each user spends the same in the pre-period and the pilot. User 1 only has orders outside both windows.
    order_rows = [
        (2, at(days=-112), 10),
        (2, MONDAY, 10),
        (3, at(microseconds=-1), 20),
        (3, at(days=27), 20),
    ]
    order_rows += [(4, at(days=-9), 990), (4, at(days=9), 990)]
    order_rows += [
        (1, at(days=-112, microseconds=-1), 5),
        (1, at(days=28), 6),
        (1, None, 7),
    ]
    orders_df = make_df(
        spark, "user_id bigint, order_ts timestamp_ntz, net_amount decimal", order_rows
    )
    readout_df = compute_adjusted_readout(
        make_df(
            spark,
            "user_id bigint, pilot string, arm string, assigned_ts timestamp_ntz",
            assignments,
        ),
        orders_df.selectExpr("*", "0 AS bad_outcome_flag", "0 AS loss_amount"),
    )
    revenue = readout_df.where("metric = 'revenue'").first()
    assert (
        revenue.control_users,
        revenue.earlier_gap,
        revenue.raw_effect,
        revenue.effect,
    ) == (2, 500, 500, 0)
