"""Headline metrics across all scored orders, for the dashboard's first page and the leadership memo."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from tillwatch.functions.columns import ColumnOrName, as_column, stack_rows
from tillwatch.functions.numbers import (
    money_total,
    coalesce_zero,
    multiply_by_share,
    safe_divide,
    rounded_ratio,
    total,
)
from tillwatch.operators.ordered import top_k_ranked
from tillwatch.reports.weekly import band_count_aggs
from tillwatch.risk.scoring import REASON_COLUMNS
from tillwatch.rules import BANDS, FLAG_THRESHOLD, SAVED_SHARE

# Pilot experiment parameters, shown below the projected metrics.
PILOT_TERMS = {
    "Experiment Window (weeks)": "2-4",
    "Primary KPI 1": "Refund Rate",
    "Primary KPI 2": "RTO Rate",
    "Primary KPI 3": "Flagged Order Share",
    "Guardrail 1": "Conversion Rate",
    "Guardrail 2": "Payment Success Rate",
}


def compute_grand_totals(scored: DataFrame) -> DataFrame:
    """Aggregate scored orders into the single row of sums and counts used by the summaries below."""
    action = col("recommended_action")
    return scored.agg(
        count("*").alias("total_orders"),
        money_total("refund_amount").alias("refund_amount"),
        total("refund_flag").alias("refunded_orders"),
        total("rto_flag").alias("rto_orders"),
        *band_count_aggs(),
        total("failed_attempts").alias("failed_attempts"),
        total("coupon_used_flag").alias("coupon_orders"),
        total("risk_score").alias("risk_total"),
        count_if(col("risk_score") >= FLAG_THRESHOLD).alias("flagged_orders"),
        count_if(action.isin("MANUAL_REVIEW", "HOLD_FOR_MANUAL_REVIEW")).alias(
            "reviews"
        ),
        count_if(action.isin("SOFT_FRICTION_OTP", "OTP_ADDRESS_CONFIRMATION")).alias(
            "otp_checks"
        ),
        count_if(action == "CALL_VERIFICATION").alias("calls"),
    )


def _stack_metrics(
    metrics: Mapping[str, ColumnOrName], notes: Mapping[str, str]
) -> Column:
    entries = [
        (metric, as_column(value).cast("double"), None)
        for metric, value in metrics.items()
    ]
    entries += [(metric, lit(None), note) for metric, note in notes.items()]
    rows = [
        (lit(pos), lit(metric), value, lit(note))
        for pos, (metric, value, note) in enumerate(entries, 1)
    ]
    return stack_rows(["position", "metric", "value", "note"], rows)


def executive_summary(totals: DataFrame) -> DataFrame:
    """Return nine metrics covering order volume, loss and risk distribution.

    'Payment Fail Rate' is failed attempts per order and can exceed 1. 'Coupon Abuse Rate' counts any coupon use.
    """

    def rate_per_order(count_col: str) -> Column:
        return coalesce_zero(rounded_ratio(count_col, "total_orders", 4))

    metrics = {
        "Total Orders": "total_orders",
        "Refund Loss": "refund_amount",
        "RTO Rate": rate_per_order("rto_orders"),
        "Payment Fail Rate": rate_per_order("failed_attempts"),
        "Coupon Abuse Rate": rate_per_order("coupon_orders"),
        "Flagged Orders": "flagged_orders",
        "High Risk Orders": "high_orders",
        "Medium Risk Orders": "medium_orders",
        "Low Risk Orders": "low_orders",
    }
    return totals.select(_stack_metrics(metrics, notes={})).drop("note")


def controls_impact(totals: DataFrame) -> DataFrame:
    """Estimate the refund loss prevented by controls and the resulting workload, and append the pilot parameters."""
    metrics = {
        "Projected Prevented Loss": bround(
            multiply_by_share("refund_amount", SAVED_SHARE), 2
        ),
        "Expected Manual Review Volume": "reviews",
        "Expected OTP Volume": "otp_checks",
        "Expected Call Verification Volume": "calls",
    }
    return totals.select(_stack_metrics(metrics, PILOT_TERMS))


def compute_headline_metrics(totals: DataFrame) -> DataFrame:
    """Return one row with loss, refund and RTO rates, risk distribution and estimated savings for the whole period."""
    return totals.select(
        "total_orders",
        "refund_amount",
        "refunded_orders",
        "rto_orders",
        "low_orders",
        "medium_orders",
        "high_orders",
        coalesce_zero(safe_divide("refunded_orders", "total_orders")).alias(
            "refund_rate"
        ),
        coalesce_zero(safe_divide("rto_orders", "total_orders")).alias("rto_rate"),
        coalesce_zero(safe_divide("high_orders", "total_orders")).alias(
            "high_risk_rate"
        ),
        coalesce_zero(safe_divide("risk_total", "total_orders")).alias("avg_risk"),
        multiply_by_share("refund_amount", SAVED_SHARE)
        .cast("double")
        .alias("estimated_savings"),
    )


def compute_band_distribution(scored: DataFrame) -> DataFrame:
    """Count the orders in each risk band, including empty bands."""
    rows = [
        (lit(position), lit(band), f"{band.lower()}_orders")
        for position, band in enumerate(BANDS, 1)
    ]
    return scored.agg(*band_count_aggs()).select(
        stack_rows(["position", "risk_band", "orders"], rows)
    )


def top_reasons(scored: DataFrame, limit: int = 6) -> DataFrame:
    """Return the most frequent reason codes among each order's top three reasons."""
    reasons = scored.select(explode(array(*REASON_COLUMNS)).alias("reason_code")).where(
        "reason_code != ''"
    )
    reason_counts = reasons.groupBy("reason_code").agg(count("*").alias("orders"))
    return top_k_ranked(reason_counts, [desc("orders"), "reason_code"], limit)
