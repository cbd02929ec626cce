"""Test risk scores, reason codes and actions against hand-computed cases and exact arithmetic."""

from fractions import Fraction
from random import Random

import pytest

from tests.support import make_df, collect_sorted_rows
from tillwatch.risk.scoring import DECISION_COLUMNS, score, with_signals
from tillwatch.rules import REASON_CODES, MEMO_RULES, SIGNALS, STANDARD_RULES, RuleSet

SIGNAL_SCHEMA = "case_no int, " + ", ".join(
    f"{signal.column} double" for signal in SIGNALS
)

# Each case is (values keyed by 1-based signal number, expected score, band, reasons as signal numbers, action).
CASES = [
    ({}, 0, "Low", [], "ALLOW"),
    ({10: 0.05, 11: 0.05}, 1, "Low", [11, 10], "ALLOW"),
    ({10: 0.4, 11: 0.55}, 12, "Low", [11, 10], "ALLOW"),
    ({10: 0.35, 11: 0.3}, 8, "Low", [10, 11], "ALLOW"),
    ({1: 1, 10: 0.15, 11: 0.05, 13: 1}, 28, "Low", [1, 13, 10], "ALLOW"),
    (
        {1: 1, 5: 0.65, 10: 0.15, 11: 0.05},
        30,
        "Medium",
        [1, 5, 10],
        "SOFT_FRICTION_OTP",
    ),
    ({5: 1, 10: 0.05, 11: 0.05, 13: 1}, 33, "Medium", [5, 13, 11], "MONITOR"),
    (
        {1: 1, 5: 0.65, 10: 0.15, 11: 0.05, 12: 1, 13: 1},
        50,
        "High",
        [1, 5, 13],
        "CALL_VERIFICATION",
    ),
    (
        {1: 1, 2: 0.4, 8: 1, 9: 1, 10: 0.5, 11: 0.4},
        50,
        "High",
        [1, 9, 8],
        "OTP_ADDRESS_CONFIRMATION",
    ),
    (
        {4: 1, 6: 1, 7: 1, 10: 0.25, 11: 1},
        51,
        "High",
        [4, 11, 7],
        "HOLD_FOR_MANUAL_REVIEW",
    ),
    ({1: 1, 4: 1, 9: 1, 10: 0.05, 11: 1}, 57, "High", [1, 4, 9], "MANUAL_REVIEW"),
    (
        {1: 1, 3: 1, 4: 1, 5: 1, 9: 1, 10: 1, 11: 1, 13: 1},
        100,
        "High",
        [5, 1, 4],
        "CALL_VERIFICATION",
    ),
    (
        {1: 7, 3: -2, 4: None, 5: float("nan"), 8: float("inf")},
        20,
        "Low",
        [1, 8],
        "ALLOW",
    ),
]


def collect_decisions(spark, vectors, rules=STANDARD_RULES):
    orders_df = make_df(
        spark,
        SIGNAL_SCHEMA,
        [(case_no, *vector) for case_no, vector in enumerate(vectors)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            score(orders_df, rules).select("case_no", *DECISION_COLUMNS)
        )
    ]


def test_decisions_match_hand_computed_cases(spark):
    vectors = [
        [values.get(signal_no, 0) for signal_no in range(1, 14)] for values, *_ in CASES
    ]
    expected = [
        (
            risk_score,
            band,
            *([REASON_CODES[signal_no - 1] for signal_no in reasons] + [""] * 3)[:3],
            action,
        )
        for _, risk_score, band, reasons, action in CASES
    ]
    assert collect_decisions(spark, vectors) == expected


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, MEMO_RULES], ids=["standard", "memo"]
)
def test_scores_and_reasons_match_exact_arithmetic(spark, rules):
    rng = Random(1)
    vectors = [
        [Fraction(rng.choice([0, 0, 20, rng.randint(0, 20)]), 20) for _ in REASON_CODES]
        for _ in range(3000)
    ]
    for vector, (risk_score, _, *reasons, _) in zip(
        vectors, collect_decisions(spark, [map(float, v) for v in vectors], rules)
    ):
        contributions = {
            code: value * rules.weights[code]
            for code, value in zip(REASON_CODES, vector)
            if value
        }
        assert risk_score == min(round(sum(contributions.values())), 100)
        assert (
            reasons
            == (
                sorted(contributions, key=lambda code: -contributions[code]) + [""] * 3
            )[:3]
        )


def test_handles_missing_and_string_signal_columns(spark):
    orders_df = make_df(spark, "cod_flag string, new_user_flag string", [("1", "yes")])
    assert collect_sorted_rows(
        score(orders_df).select("risk_score", "reason_1", "reason_2")
    ) == [(6, "COD_ORDER", "")]


@pytest.mark.parametrize(
    ("schema", "signal", "rows"),
    [
        ("discount_pct double", "high_discount_flag", [(49.999, 0), (50, 1)]),
        (
            "failed_attempts bigint",
            "payment_failed_attempts_score",
            [(0, 0), (1, 0.35), (2, 0.65), (3, 1), (2**40, 1)],
        ),
        (
            "device_orders_count bigint",
            "device_reuse_score",
            [(1, 0.05), (20, 1), (21, 1)],
        ),
        ("net_amount_z double", "value_outlier_flag", [(-2.5, 1), (2.49, 0)]),
        (
            "days_since_signup bigint, coupon_used_flag int",
            "new_user_plus_coupon",
            [(-1, 1, 1), (7, 0, 0), (8, 1, 0)],
        ),
        (
            "pincode_orders_count bigint, pincode_rto_rate double",
            "high_rto_pincode_flag",
            [(4, 0.25, 1), (5, 0.2, 0)],
        ),
    ],
)
def test_signal_thresholds(spark, schema, signal, rows):
    features_df = make_df(spark, schema, [row[:-1] for row in rows])
    assert (
        sorted(
            collect_sorted_rows(
                with_signals(features_df).select(*features_df.columns, signal)
            )
        )
        == rows
    )


def test_rescoring_overwrites_previous_result(spark):
    orders_df = make_df(spark, "discount_pct double", [(44.0,)])
    assert collect_sorted_rows(
        score(score(orders_df), MEMO_RULES).select("risk_score", "high_discount_flag")
    ) == [(18, 1)]
    assert collect_sorted_rows(
        score(score(orders_df, MEMO_RULES)).select("risk_score", "high_discount_flag")
    ) == [(0, 0)]


def test_rule_set_json_round_trip():
    assert RuleSet.from_json(MEMO_RULES.to_json()) == MEMO_RULES
    assert RuleSet.from_json('{"weights": {"COD_ORDER": 9}}').weights == {
        **STANDARD_RULES.weights,
        "COD_ORDER": 9,
    }


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {"TYPO": 1}},
        {"weights": {"COD_ORDER": -1}},
        {"medium_from": 70},
        {"new_user_days": "seven"},
        {"full_reuse_orders": 0},
        {"failure_steps": (0, 2)},
    ],
)
def test_rule_set_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        STANDARD_RULES.changed(**settings)
