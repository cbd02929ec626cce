"""Reporting jobs for review queues, weekly KPIs, risk patterns and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import (
    exposure,
    guardrails,
    patterns,
    pilots,
    publishing,
    queue,
    summary,
    timelines,
    weekly,
)
from tillwatch.reports.capacity import plan_actions, simulate_capacity_changes
from tillwatch.reports.maturation import build_loss_triangle, project_losses
from tillwatch.reports.payment_control import estimate_control_impact
from tillwatch.reports.pilot_guardrails import (
    compute_guardrail_intervals,
    decide_rollouts,
    compute_user_totals,
)
from tillwatch.risk import enrichment
from tillwatch.risk.cleaning import clean_orders, get_latest_sessions
from tillwatch.risk.fact import ROLLUP_COLUMNS, order_facts, scored_orders, with_details
from tillwatch.risk.point_in_time import compute_point_in_time_measures
from tillwatch.risk.scoring import score
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop

_QUEUE_COLUMNS = ("order_ts", "payment_method", "coupon_id")
_PATTERN_COLUMNS = ("coupon_id", "payment_method", "refund_amount")
_WEEKLY_COLUMNS = ("week_start", "gross_amount", "discount_amount", "refund_amount")


def _load_scored_orders(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    return scored_orders(Shop.from_parquet(spark, data_dir), carry=carry)


def _load_scored_with_sessions(
    spark: SparkSession, data_dir: str, *carry: str
) -> DataFrame:
    shop = Shop.from_parquet(spark, data_dir)
    return enrichment.with_sessions(
        scored_orders(shop, carry=["session_id", *carry]), shop.sessions
    )


def _load_orders_with_outcomes(shop: Shop) -> DataFrame:
    return enrichment.with_outcomes(
        clean_orders(shop.orders), shop.refunds, shop.shipments
    )


def investigation_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all orders ranked by review priority, with their score, reasons, action and evidence."""
    ranked = queue.investigation_queue(
        _load_scored_orders(spark, data_dir, *_QUEUE_COLUMNS)
    )
    return Output(spark, out_dir).publish("investigation_queue", ranked)


def capacity_constrained_actions(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Allocate daily reviews, calls and one-time passwords to cover the most value at risk within capacity limits."""
    return plan_actions(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=["order_ts"]),
        rules,
    )


def control_capacity_scenarios(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Simulate how removing, halving or doubling each control's daily capacity changes the value at risk covered."""
    return simulate_capacity_changes(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=["order_ts"]),
        rules,
    )


def review_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 orders by review priority, with their reasons."""
    return queue.build_queue_top_n(
        _load_scored_orders(spark, data_dir, *_QUEUE_COLUMNS)
    )


def case_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full chronological event history of every account with a high-risk order."""
    return timelines.case_timelines(
        _load_scored_orders(spark, data_dir, "order_ts"),
        Shop.from_parquet(spark, data_dir),
    )


def queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operations workload as order count and value per risk band and action."""
    return queue.summarize_workload(_load_scored_orders(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 200 random orders per risk band for blind review, to estimate the fraud that the rules miss."""
    return queue.sample_by_band(_load_scored_orders(spark, data_dir), seed=seed)


def fact_user_risk_weekly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's weekly orders, revenue, refunds, coupon use, returns and mean risk."""
    user_weeks = weekly.aggregate_user_weeks(
        _load_scored_orders(spark, data_dir, *_WEEKLY_COLUMNS)
    )
    return Output(spark, out_dir).publish("fact_user_risk_weekly", user_weeks)


def kpi_weekly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the weekly management KPIs."""
    kpis = weekly.compute_weekly_kpis(
        weekly.aggregate_user_weeks(
            _load_scored_orders(spark, data_dir, *_WEEKLY_COLUMNS)
        )
    )
    return Output(spark, out_dir).publish("kpi_weekly", kpis)


def weekly_kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week trends in refunds, returns, coupon use, payment failures and suspicious orders."""
    return weekly.compute_weekly_trends(
        _load_scored_orders(
            spark, data_dir, "week_start", "refund_amount", "payment_attempts"
        )
    )


def monthly_loss_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly refunds and returned cash-on-delivery value, and the portion that controls could prevent."""
    return weekly.compute_monthly_loss(
        _load_orders_with_outcomes(Shop.from_parquet(spark, data_dir))
    )


def loss_maturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each order week's ultimate loss from the refund and return lags observed in earlier weeks."""
    shop = Shop.from_parquet(spark, data_dir)
    return project_losses(
        build_loss_triangle(clean_orders(shop.orders), shop.refunds, shop.shipments)
    )


def coupon_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coupons by the mean risk of their orders."""
    return patterns.rank_patterns(
        _load_scored_orders(spark, data_dir, "coupon_id", "refund_amount"), "coupon"
    )


def pincode_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all shipping pincodes by mean risk, with their refunds and returns."""
    return patterns.rank_patterns(
        _load_scored_orders(spark, data_dir, "refund_amount"), "pincode"
    )


def device_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by the number of buyers that share them."""
    return patterns.rank_patterns(
        _load_scored_orders(spark, data_dir, "refund_amount"), "device"
    )


def patterns_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ten most suspicious coupons, pincodes and devices."""
    top_patterns = patterns.patterns_summary(
        _load_scored_orders(spark, data_dir, "coupon_id", "refund_amount")
    )
    return Output(spark, out_dir).publish("patterns_summary", top_patterns)


def top_pattern_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most suspicious coupon, pincode and device."""
    scored = _load_scored_orders(spark, data_dir, "coupon_id", "refund_amount")
    return patterns.select_top_patterns(patterns.patterns_summary(scored, count=1))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty riskiest payment methods, channels, devices and coupons."""
    return patterns.risk_drivers(
        _load_scored_with_sessions(spark, data_dir, *_PATTERN_COLUMNS)
    )


def risk_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payment methods by mean risk, with their refunds and returns."""
    return patterns.rank_by_risk(
        _load_scored_orders(spark, data_dir, "payment_method", "refund_amount"),
        "payment_method",
    )


def risk_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all traffic channels by the mean risk of their orders."""
    return patterns.rank_by_risk(
        _load_scored_with_sessions(spark, data_dir, "refund_amount"), "channel"
    )


def risk_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by mean risk, with their buyer counts."""
    return patterns.rank_by_risk(
        _load_scored_orders(spark, data_dir, "refund_amount"), "device"
    )


def top_coupons_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten coupons with the highest mean risk."""
    top_coupons = patterns.risk_drivers(
        _load_scored_orders(spark, data_dir, "coupon_id", "refund_amount"),
        ["coupon"],
        count=10,
    )
    return top_coupons.selectExpr("rank", "entity AS coupon_id", "avg_risk", "orders")


def segment_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk and loss by channel and device, city tier and pincode, buyer type, payment method and category."""
    return patterns.segments(
        _load_scored_with_sessions(
            spark, data_dir, "city_tier", "payment_method", "loss_amount"
        )
    )


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, risk and loss by weekday and hour."""
    return exposure.build_risk_heatmap(
        _load_scored_orders(spark, data_dir, "order_ts", "loss_amount")
    )


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total loss from the top few percent of users, devices and pincodes by loss."""
    shop = Shop.from_parquet(spark, data_dir)
    return exposure.loss_concentration(
        enrichment.with_accounts(_load_orders_with_outcomes(shop), shop.users)
    )


def review_capacity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bad orders and loss that analysts would catch by reviewing 1 to 20 percent of each day's queue."""
    shop = Shop.from_parquet(spark, data_dir)
    carry = ("order_ts", "loss_amount", "bad_outcome_flag")
    point_in_time_orders = compute_point_in_time_measures(
        order_facts(shop), shop.refunds, shop.shipments, *carry
    )
    return exposure.capacity_scenarios(score(point_in_time_orders))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each week's score drift against the preceding four weeks."""
    return exposure.score_drift(_load_scored_orders(spark, data_dir, "week_start"))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine metrics on the dashboard's first page."""
    return summary.executive_summary(
        summary.compute_grand_totals(
            _load_scored_orders(spark, data_dir, "refund_amount")
        )
    )


def memo_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for leadership: loss, refund and return rates, risk mix and estimated savings."""
    return summary.compute_headline_metrics(
        summary.compute_grand_totals(
            _load_scored_orders(spark, data_dir, "refund_amount")
        )
    )


def controls_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the loss the controls would prevent and the reviews, one-time passwords and calls they would trigger."""
    return summary.controls_impact(
        summary.compute_grand_totals(
            _load_scored_orders(spark, data_dir, "refund_amount")
        )
    )


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of orders across the low, medium and high risk bands."""
    return summary.compute_band_distribution(_load_scored_orders(spark, data_dir))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent reason codes."""
    return summary.top_reasons(_load_scored_orders(spark, data_dir))


def earliest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 rows of the full order table, for spot checks."""
    shop = Shop.from_parquet(spark, data_dir)
    return with_details(
        publishing.sample_fact(
            scored_orders(shop, carry=["order_ts", *ROLLUP_COLUMNS])
        ),
        shop,
    )


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Publish the twelve dashboard tables from one validated scoring run, and return a manifest of the output."""
    return publishing.refresh_dashboard(
        Shop.from_parquet(spark, data_dir), Output(spark, out_dir), rules
    )


def guardrail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guardrail metrics: conversion, cancellations, payment success, order value and complaint proxies."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_refunds(
        enrichment.with_payments(clean_orders(shop.orders), shop.payments), shop.refunds
    )
    return guardrails.guardrail_metrics(orders, shop.sessions, shop.refunds)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly conversion funnel from session to order to retained delivery, by channel and device."""
    shop = Shop.from_parquet(spark, data_dir)
    return guardrails.conversion_funnel(
        get_latest_sessions(shop.sessions), _load_orders_with_outcomes(shop)
    )


def pilot_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each control experiment's traffic, baseline rate, required orders per arm and duration in weeks."""
    return pilots.compute_sample_sizes(
        _load_scored_orders(
            spark, data_dir, "week_start", "loss_amount", "bad_outcome_flag"
        )
    )


def pilot_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pilot's treatment and control arms: loss prevented, its uncertainty, and the effect on ordering."""
    shop = Shop.from_parquet(spark, data_dir)
    return pilots.compute_readout(
        shop.pilot_assignments, _load_orders_with_outcomes(shop)
    )


def pilot_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pilot's effect on orders, revenue and loss per user, adjusted for pre-period arm imbalance."""
    shop = Shop.from_parquet(spark, data_dir)
    return pilots.compute_adjusted_readout(
        shop.pilot_assignments, _load_orders_with_outcomes(shop)
    )


def _load_guardrail_inputs(
    shop: Shop,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    orders = enrichment.with_refunds(
        enrichment.with_payments(clean_orders(shop.orders), shop.payments), shop.refunds
    )
    return (
        shop.pilot_assignments,
        orders,
        get_latest_sessions(shop.sessions),
        shop.refunds,
    )


def pilot_guardrail_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each pilot's guardrail metrics per arm and their difference, with 95% intervals for rollout decisions."""
    return compute_guardrail_intervals(
        *_load_guardrail_inputs(Shop.from_parquet(spark, data_dir)), seed=seed
    )


def pilot_rollout_decisions(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Decide whether to roll out, stop or extend each pilot by jointly testing its guardrails against their limits."""
    user_totals = compute_user_totals(
        *_load_guardrail_inputs(Shop.from_parquet(spark, data_dir))
    )
    return decide_rollouts(user_totals, seed=seed)


def monthly_loss_prevented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's baseline loss minus the loss with controls applied, per pilot and shop-wide."""
    shop = Shop.from_parquet(spark, data_dir)
    return pilots.monthly_loss_prevented(
        shop.pilot_assignments, _load_orders_with_outcomes(shop)
    )


def payment_control_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the workload, effect, legitimate revenue at risk and pilot size of a call after 2-3 failed payments."""
    shop = Shop.from_parquet(spark, data_dir)
    return estimate_control_impact(_load_orders_with_outcomes(shop), shop.payments)
