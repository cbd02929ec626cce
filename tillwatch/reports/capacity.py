"""Allocate manual reviews, verification calls and one-time passwords within daily capacity limits."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
)

from tillwatch.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    multiply_by_share,
    safe_divide,
    total,
)
from tillwatch.operators.allocation import allocate, evaluate_capacity_scenarios
from tillwatch.risk.scoring import POINT_SCALE, with_points
from tillwatch.rules import REASON_CODES, MAX_SCORE, STANDARD_RULES, RuleSet
from tillwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Control:
    """A fraud control: its ``action``, its capacity as a share of daily orders, and the signals it addresses."""

    action: str
    daily_share: Decimal
    addresses: Sequence[str]


CONTROLS = (
    Control("MANUAL_REVIEW", Decimal("0.03"), REASON_CODES),
    Control("CALL_VERIFICATION", Decimal("0.02"), ("PAYMENT_FAIL_SPIKE",)),
    Control(
        "OTP",
        Decimal("0.10"),
        ("HIGH_DISCOUNT", "NEW_USER_COUPON", "COD_ORDER", "HIGH_RTO_PINCODE"),
    ),
)


def _benefit_sql(control: Control) -> str:
    points = " + ".join(
        f"signal_points[{REASON_CODES.index(code)}]" for code in control.addresses
    )
    return f"double(net_amount) * least(({points}) / {POINT_SCALE}, {MAX_SCORE}) / {MAX_SCORE}"


def _compute_order_benefits(
    scored: DataFrame, rules: RuleSet, controls: Sequence[Control]
) -> DataFrame:
    """Materialize orders with their per-control ``benefits`` and add a non-null ``day`` join key."""
    benefits_sql = f"if(risk_band = 'Low', NULL, array({', '.join(map(_benefit_sql, controls))})) AS benefits"
    orders = with_points(scored, rules).selectExpr(
        "order_id", "to_date(order_ts) AS order_day", "risk_band", benefits_sql
    )
    return materialize(orders, "benefits").withColumn(
        "day", expr("coalesce(string(order_day), '')")
    )


def _daily_limits(controls: Sequence[Control]) -> Column:
    return array(
        *(
            ceil(multiply_by_share(count("*"), control.daily_share)).cast("long")
            for control in controls
        )
    )


def plan_actions(
    scored: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    controls: Sequence[Control] = CONTROLS,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each order an ``action`` within the daily limits and report its ``benefit``, the value at risk covered.

    Benefit is the net amount times the addressed points as a fraction of the maximum score. Low-band orders are
    allowed; every other order gets one control with a positive benefit or is monitored. Each limit is the control's
    share of all that day's orders, rounded up. Orders with a null timestamp are grouped as one day. Each day's total
    benefit is within ``tolerance`` of the optimum.
    """
    orders = _compute_order_benefits(scored, rules, controls)
    limits = orders.groupBy("day").agg(_daily_limits(controls).alias("limits"))
    assignments = allocate(orders, limits, "order_id", "day", tolerance)
    action = get(lit([control.action for control in controls]), "option")
    return orders.join(assignments, "order_id", "left").select(
        "order_id",
        "order_day",
        "risk_band",
        coalesce(action, expr("if(risk_band = 'Low', 'ALLOW', 'MONITOR')")).alias(
            "action"
        ),
        expr("coalesce(get(benefits, option), 0D) AS benefit"),
    )


def simulate_capacity_changes(
    scored: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    controls: Sequence[Control] = CONTROLS,
    percents: Sequence[int] = (0, 50, 200),
    tolerance: float = 0.005,
) -> DataFrame:
    """Simulate scaling each control's capacity to each of ``percents`` while holding the others fixed.

    Every day is reallocated as in ``plan_actions``, so orders move between controls. For example, removing calls loses
    less than their current benefit because reviews absorb the highest-benefit orders.

    Returns one row per ``action`` and ``capacity_percent`` with the control's capacity (``places``) and usage
    (``places_used``) over all days, the combined ``benefit`` of all controls, and the ``gain`` over the baseline.
    ``gain_per_place`` is the marginal gain per slot added or removed, for comparison with the cost of a slot; it is
    null if rounding leaves capacity unchanged. Empty input returns no rows.
    """
    if not percents or min(percents) < 0:
        raise ValueError("give one or more percents, none of them negative")
    # Scenario 0 is the unchanged baseline that the other scenarios are compared with.
    scenarios = [
        (0, 100),
        *(
            (control_index, percent)
            for control_index in range(len(controls))
            for percent in percents
        ),
    ]

    def build_scenario_limits(control_index: int, percent: int) -> Column:
        scaled_control = replace(
            controls[control_index],
            daily_share=controls[control_index].daily_share * percent / 100,
        )
        return _daily_limits(
            [*controls[:control_index], scaled_control, *controls[control_index + 1 :]]
        )

    orders = _compute_order_benefits(scored, rules, controls)
    scenario_limits = orders.groupBy("day").agg(
        array(*(build_scenario_limits(*scenario) for scenario in scenarios)).alias(
            "scenarios"
        )
    )
    control_index, percent = (
        get(lit(list(values)), "scenario") for values in zip(*scenarios)
    )
    day_window = Window.partitionBy("day").orderBy("scenario")
    daily_results = (
        scenario_limits.selectExpr("day", "posexplode(scenarios) AS (scenario, limits)")
        .join(
            evaluate_capacity_scenarios(orders, scenario_limits, "day", tolerance),
            ["day", "scenario"],
            "left",
        )
        .withColumn("benefit", expr(f"CAST(coalesce(total, 0) AS {MONEY_TOTAL_TYPE})"))
        .withColumn("gain", col("benefit") - first("benefit").over(day_window))
        .withColumn(
            "added",
            get("limits", control_index)
            - get(first("limits").over(day_window), control_index),
        )
        .where("scenario > 0")
    )
    action = get(lit([control.action for control in controls]), control_index)
    return (
        daily_results.groupBy(
            "scenario", action.alias("action"), percent.alias("capacity_percent")
        )
        .agg(
            total(get("limits", control_index)).alias("places"),
            total(get("used", control_index)).alias("places_used"),
            money_total("benefit").alias("benefit"),
            money_total("gain").alias("gain"),
            safe_divide(money_total("gain"), total("added")).alias("gain_per_place"),
        )
        .drop("scenario")
    )
