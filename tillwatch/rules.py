"""Risk scoring configuration: signals, weights, thresholds, bands and actions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from decimal import Decimal
from numbers import Real
from typing import Any

MAX_SCORE = 100
BANDS = ("Low", "Medium", "High")

# Reports count an order as flagged at or above this score, regardless of the band thresholds.
FLAG_THRESHOLD = 35

# Planning assumptions: the share of loss that is preventable, and the fraction of that captured by controls.
PREVENTABLE_SHARE = Decimal("0.20")
CAPTURE_RATE = Decimal("0.50")
SAVED_SHARE = PREVENTABLE_SHARE * CAPTURE_RATE


@dataclass(frozen=True)
class Signal:
    """A risk signal: its reason code, its value column (0 to 1), and the feature shown to analysts as evidence."""

    code: str
    column: str
    evidence: str


# Signals with equal points are reported in this order.
SIGNALS = (
    Signal("HIGH_DISCOUNT", "high_discount_flag", "discount_pct"),
    Signal("DISCOUNT_SEVERITY", "discount_severity_score", "discount_pct"),
    Signal("COUPON_REPEAT_USER", "coupon_repeat_user_flag", "coupon_orders_user"),
    Signal(
        "COUPON_DEVICE_REUSE", "coupon_device_reuse_flag", "coupon_users_per_device"
    ),
    Signal("PAYMENT_FAIL_SPIKE", "payment_failed_attempts_score", "failed_attempts"),
    Signal("NEW_USER", "new_user_flag", "days_since_signup"),
    Signal("NEW_USER_COUPON", "new_user_plus_coupon", "days_since_signup"),
    Signal("COD_ORDER", "cod_flag", "cod_flag"),
    Signal("HIGH_RTO_PINCODE", "high_rto_pincode_flag", "pincode_rto_rate"),
    Signal("PINCODE_REUSE", "pincode_reuse_score", "pincode_orders_count"),
    Signal("DEVICE_REUSE", "device_reuse_score", "device_orders_count"),
    Signal("VALUE_OUTLIER", "value_outlier_flag", "net_amount_z"),
    Signal("REFUND_HISTORY", "refund_history_user_flag", "prior_refunds_count"),
)
REASON_CODES = tuple(signal.code for signal in SIGNALS)


@dataclass(frozen=True)
class ActionRule:
    """A rule matching orders in ``band`` whose top reasons include at least one code from each group in ``needs``."""

    band: str
    action: str
    needs: tuple[tuple[str, ...], ...] = ()


# Evaluated in order; the first matching rule determines the action.
ACTION_RULES = (
    ActionRule(
        "High",
        "HOLD_FOR_MANUAL_REVIEW",
        (("DEVICE_REUSE", "PINCODE_REUSE"), ("NEW_USER_COUPON", "NEW_USER")),
    ),
    ActionRule("High", "CALL_VERIFICATION", (("PAYMENT_FAIL_SPIKE",),)),
    ActionRule(
        "High", "OTP_ADDRESS_CONFIRMATION", (("HIGH_RTO_PINCODE",), ("COD_ORDER",))
    ),
    ActionRule("High", "MANUAL_REVIEW"),
    ActionRule("Medium", "SOFT_FRICTION_OTP", (("HIGH_DISCOUNT", "NEW_USER_COUPON"),)),
    ActionRule("Medium", "MONITOR"),
    ActionRule("Low", "ALLOW"),
)


@dataclass(frozen=True)
class RuleSet:
    """Scoring parameters: weights by reason code, signal thresholds and the minimum score for each band.

    ``full_severity_pct`` is the discount at which DISCOUNT_SEVERITY saturates at 1. If unset, that signal contributes
    only when the input already has a ``discount_severity_score`` column. ``failure_steps`` holds the value of
    PAYMENT_FAIL_SPIKE for 0, 1, 2, ... failed payments; the last step applies to all higher counts.
    """

    weights: Mapping[str, int]
    high_discount_pct: float = 50
    full_severity_pct: float | None = None
    repeat_coupon_orders: int = 3
    device_coupon_users: int = 3
    failure_steps: tuple[float, ...] = (0, 0.35, 0.65, 1)
    new_user_days: int = 7
    high_rto_rate: float = 0.25
    high_rto_orders: int = 1
    full_reuse_orders: int = 20
    outlier_z: float = 2.5
    refunded_orders: int = 2
    medium_from: int = 30
    high_from: int = 50

    def __post_init__(self) -> None:
        if mismatched := sorted(set(self.weights) ^ set(REASON_CODES)):
            raise ValueError(
                f"weights must name exactly the reason codes; check {mismatched}"
            )
        settings = asdict(self) | {"full_severity_pct": self.full_severity_pct or 0}
        values = [
            *settings.pop("weights").values(),
            *settings.pop("failure_steps"),
            *settings.values(),
        ]
        if not all(isinstance(value, Real) for value in values):
            raise ValueError("weights, thresholds and bands must be numbers")
        if self.full_reuse_orders <= 0 or not all(
            0 <= step <= 1 for step in self.failure_steps
        ):
            raise ValueError(
                "full_reuse_orders must be positive, and failure_steps must lie between 0 and 1"
            )
        if not all(0 <= weight <= MAX_SCORE for weight in self.weights.values()):
            raise ValueError(f"weights must lie between 0 and {MAX_SCORE}")
        if not 0 < self.medium_from <= self.high_from <= MAX_SCORE:
            raise ValueError(
                f"bands must satisfy 0 < medium_from <= high_from <= {MAX_SCORE}"
            )

    def changed(self, **overrides: Any) -> RuleSet:
        """Return a copy with the overrides applied; ``weights`` is merged into the existing weights."""
        return replace(
            self,
            **{
                **overrides,
                "weights": {**self.weights, **overrides.get("weights", {})},
            },
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> RuleSet:
        """Return the standard rules with overrides from a JSON object applied."""
        overrides = json.loads(text)
        if "failure_steps" in overrides:
            overrides["failure_steps"] = tuple(overrides["failure_steps"])
        return STANDARD_RULES.changed(**overrides)


# The production rule set.
STANDARD_RULES = RuleSet(
    weights={
        "HIGH_DISCOUNT": 14,
        "DISCOUNT_SEVERITY": 12,
        "COUPON_REPEAT_USER": 12,
        "COUPON_DEVICE_REUSE": 14,
        "PAYMENT_FAIL_SPIKE": 20,
        "NEW_USER": 8,
        "NEW_USER_COUPON": 12,
        "COD_ORDER": 6,
        "HIGH_RTO_PINCODE": 14,
        "PINCODE_REUSE": 12,
        "DEVICE_REUSE": 14,
        "VALUE_OUTLIER": 8,
        "REFUND_HISTORY": 12,
    }
)

# Alternative rule set from the leadership memo: more sensitive signals, lower weights and higher band thresholds.
MEMO_RULES = RuleSet(
    weights={
        "HIGH_DISCOUNT": 12,
        "DISCOUNT_SEVERITY": 10,
        "COUPON_REPEAT_USER": 10,
        "COUPON_DEVICE_REUSE": 12,
        "PAYMENT_FAIL_SPIKE": 18,
        "NEW_USER": 8,
        "NEW_USER_COUPON": 10,
        "COD_ORDER": 6,
        "HIGH_RTO_PINCODE": 12,
        "PINCODE_REUSE": 10,
        "DEVICE_REUSE": 12,
        "VALUE_OUTLIER": 8,
        "REFUND_HISTORY": 10,
    },
    high_discount_pct=40,
    full_severity_pct=80,
    repeat_coupon_orders=2,
    device_coupon_users=2,
    new_user_days=14,
    high_rto_rate=0.20,
    high_rto_orders=3,
    outlier_z=2.0,
    refunded_orders=1,
    medium_from=35,
    high_from=60,
)
