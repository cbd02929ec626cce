"""Guardrail metrics and confidence intervals that measure whether a piloted control harms legitimate buyers."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    signum,
    when,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import to_flag, total
from tillwatch.functions.text import contains_ignore_case
from tillwatch.operators.bootstrap import (
    compute_simultaneous_intervals,
    compute_percentile_intervals,
    bootstrap_ratio_errors,
)
from tillwatch.operators.unions import union_all
from tillwatch.reports.pilots import ARMS, filter_to_pilot_windows, get_participants
from tillwatch.risk.cleaning import DISPUTED, is_order_cancelled
from tillwatch.rules import STANDARD_RULES
from tillwatch.sources.scratch import materialize

PILOT_DURATION = timedelta(days=28)
# The (numerator, denominator) columns of each guardrail metric in the per-user totals.
GUARDRAILS = {
    "conversion_rate": ("orders", "sessions"),
    "cancellation_rate": ("cancelled", "orders"),
    "payment_success_rate": ("success_attempts", "payment_attempts"),
    "avg_order_value": ("net_amount", "orders"),
    "repeat_refund_user_rate": ("repeat_refunder", "buyer"),
    "dispute_rate": ("disputed", "orders"),
}
# Maximum tolerated decrease (negative) or increase (positive) in each guardrail, relative to the control arm.
TOLERATED_CHANGES = {
    "conversion_rate": -0.05,
    "cancellation_rate": 0.10,
    "payment_success_rate": -0.02,
    "avg_order_value": -0.05,
    "repeat_refund_user_rate": 0.25,
    "dispute_rate": 0.25,
}

_FIGURES = ("value", "error")


def compute_user_totals(
    assignments: DataFrame,
    orders: DataFrame,
    sessions: DataFrame,
    refunds: DataFrame,
    duration: timedelta = PILOT_DURATION,
) -> DataFrame:
    """Aggregate the ``GUARDRAILS`` numerators and denominators per pilot and participant over their pilot window."""
    participants = get_participants(assignments)
    disputes = (
        refunds.where(contains_ignore_case("refund_status", DISPUTED))
        .selectExpr("order_id", "1 AS disputed")
        .distinct()
    )
    order_metrics = [
        "disputed",
        "success_attempts",
        "payment_attempts",
        "net_amount",
        "refund_flag",
    ]
    order_events = orders.join(disputes, "order_id", "left").select(
        "user_id",
        "order_ts",
        lit(1).alias("orders"),
        to_flag(is_order_cancelled()).alias("cancelled"),
        *order_metrics,
    )
    session_events = sessions.selectExpr("user_id", "session_ts AS at", "1 AS sessions")
    activity = filter_to_pilot_windows(
        union_all([order_events.withColumnRenamed("order_ts", "at"), session_events]),
        "at",
        participants,
        duration,
    )
    return (
        union_all([participants, activity])
        .groupBy("pilot", "treatment", "user_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("sessions", "orders", "cancelled", *order_metrics)
            )
        )
        .withColumn("buyer", to_flag(col("orders") > 0))
        .withColumn(
            "repeat_refunder",
            to_flag(col("refund_flag") >= STANDARD_RULES.refunded_orders),
        )
    )


def _pivot_arms(errors: DataFrame) -> DataFrame:
    return errors.groupBy("pilot", "metric", "replicate").agg(
        *(
            expr(
                f"max({name}) FILTER (WHERE treatment = {arm == 'treatment'}) AS {arm}_{name}"
            )
            for arm in ARMS
            for name in _FIGURES
        )
    )


def compute_guardrail_intervals(
    assignments: DataFrame,
    orders: DataFrame,
    sessions: DataFrame,
    refunds: DataFrame,
    duration: timedelta = PILOT_DURATION,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each pilot's ``GUARDRAILS`` for both arms and their ``difference``, with bootstrap confidence intervals.

    Expects current sessions and cleaned orders enriched with payments and refunds. Resampling is at the user level,
    because users are the unit of randomization and a user's orders are correlated. A ratio with a zero denominator is
    null, as are its interval and difference. With very few events, an interval can extend slightly outside [0, 1].
    """
    user_totals = compute_user_totals(assignments, orders, sessions, refunds, duration)
    by_arm = _pivot_arms(
        bootstrap_ratio_errors(
            user_totals, "user_id", ["pilot", "treatment"], GUARDRAILS, replicates, seed
        )
    )
    arm_rows = [(lit(arm), *(f"{arm}_{name}" for name in _FIGURES)) for arm in ARMS]
    arm_rows.append(
        (
            lit("difference"),
            *(expr(f"treatment_{name} - control_{name}") for name in _FIGURES),
        )
    )
    estimates = by_arm.select(
        "pilot", "metric", stack_rows(["arm", *_FIGURES], arm_rows)
    )
    return compute_percentile_intervals(
        estimates, ["pilot", "metric", "arm"], confidence
    )


def decide_rollouts(
    user_totals: DataFrame,
    tolerances: Mapping[str, float] = TOLERATED_CHANGES,
    min_buyers: int = 30,
    confidence: float = 0.95,
    replicates: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return each pilot's ``verdict`` per guardrail in ``tolerances`` and its overall rollout ``decision``.

    Expects the output of ``compute_user_totals``. A non-significant difference doesn't show that a control is harmless,
    as the pilot may be underpowered. The treatment arm is therefore tested for non-inferiority against ``limit_value``,
    the control arm's value after the tolerated change. ``headroom`` is the distance from that limit, positive on the
    acceptable side, with simultaneous confidence intervals across a pilot's guardrails. Their bounds lie further into
    the tails than those of per-metric intervals, so estimating them requires more ``replicates``.

    A guardrail is 'kept' if its entire interval is non-negative and 'broken' if it is entirely negative. It is 'open'
    if the interval is inconclusive or null, or if either arm has fewer than ``min_buyers`` buyers. The decision is
    'stop' if any guardrail is broken, 'roll_out' if all are kept, and 'extend' otherwise. The confidence level assumes
    a single analysis of a completed pilot and does not hold under daily peeking.
    """
    if not tolerances or not all(
        tolerance and metric in GUARDRAILS for metric, tolerance in tolerances.items()
    ):
        raise ValueError(
            f"give a tolerated fall or rise for one or more of {', '.join(GUARDRAILS)}"
        )
    user_totals = materialize(user_totals, "pilot-users")
    ratios = {metric: GUARDRAILS[metric] for metric in tolerances}
    by_arm = _pivot_arms(
        bootstrap_ratio_errors(
            user_totals, "user_id", ["pilot", "treatment"], ratios, replicates, seed
        )
    )
    margin = coalesce(
        *(
            when(col("metric") == metric, float(tolerance))
            for metric, tolerance in tolerances.items()
        )
    )
    limits = {name: (1 + margin) * col(f"control_{name}") for name in _FIGURES}
    headroom = {
        name: signum(margin) * (limits[name] - col(f"treatment_{name}"))
        for name in _FIGURES
    }
    intervals = compute_simultaneous_intervals(
        by_arm.withColumns(headroom), ["pilot"], "metric", confidence
    )

    smaller_arm_buyers = expr(
        "least(sum(if(treatment, buyer, 0)), sum(if(treatment, 0, buyer))) AS smaller_arm_buyers"
    )
    verdict_sql = f"""CASE WHEN smaller_arm_buyers < {min_buyers} THEN 'open'
                  WHEN ci_low >= 0 THEN 'kept' WHEN ci_high < 0 THEN 'broken' ELSE 'open' END"""
    pilot_window = Window.partitionBy("pilot")
    decision = (
        when(bool_or(col("verdict") == "broken").over(pilot_window), "stop")
        .when(bool_and(col("verdict") == "kept").over(pilot_window), "roll_out")
        .otherwise("extend")
    )
    return (
        intervals.join(user_totals.groupBy("pilot").agg(smaller_arm_buyers), "pilot")
        .withColumn("verdict", expr(verdict_sql))
        .select(
            "pilot",
            "metric",
            "smaller_arm_buyers",
            "control_value",
            "treatment_value",
            limits["value"].alias("limit_value"),
            col("value").alias("headroom"),
            "ci_low",
            "ci_high",
            "verdict",
            decision.alias("decision"),
        )
    )
