"""Model training and inference jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies, behaviour, returns, shrinkage, tuning, verdicts
from tillwatch.risk.cleaning import clean_orders, build_order_labels
from tillwatch.risk.enrichment import (
    with_accounts,
    with_outcomes,
    with_payments,
    with_shipments,
)
from tillwatch.risk.fact import order_facts, scored_orders
from tillwatch.risk.point_in_time import compute_point_in_time_measures
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop

TRAINING_CUT_OFF = date(2025, 2, 1)


def fraud_verdict_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = TRAINING_CUT_OFF,
) -> DataFrame:
    """Train on analyst verdicts for orders before the cut-off, and predict the fraud probability of later orders."""
    shop = Shop.from_parquet(spark, data_dir)
    scored = scored_orders(shop, carry=["order_ts"])
    return verdicts.predict_fraud_probabilities(
        scored, build_order_labels(shop.reviews), cut_off, Output(spark, out_dir)
    )


def rto_checkout_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = TRAINING_CUT_OFF,
) -> DataFrame:
    """Train on shipments of orders before the cut-off, and predict return to origin (RTO) for later orders."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_accounts(
        with_shipments(clean_orders(shop.orders), shop.shipments), shop.users
    )
    return returns.train_and_predict(orders, cut_off, Output(spark, out_dir))


def pincode_rto_shrinkage(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Estimate pincode return rates with shrinkage across all pincodes, so that a single return can't flag an area."""
    shop = Shop.from_parquet(spark, data_dir)
    return shrinkage.estimate_return_rates(
        with_shipments(clean_orders(shop.orders), shop.shipments), rules
    )


def signal_weight_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Publish each signal's coefficient fitted on analyst verdicts, alongside its manually configured weight."""
    shop = Shop.from_parquet(spark, data_dir)
    coefficients = verdicts.refit_weights(
        scored_orders(shop, rules, carry=()), build_order_labels(shop.reviews), rules
    )
    return Output(spark, out_dir).publish("signal_coefficients", coefficients)


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Publish the lookup table that maps each risk score to a probability of confirmed fraud."""
    shop = Shop.from_parquet(spark, data_dir)
    calibration = verdicts.calibrate_scores(
        scored_orders(shop, rules, carry=()), build_order_labels(shop.reviews)
    )
    return Output(spark, out_dir).publish("score_calibration", calibration)


def order_anomaly_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an anomaly detection model and compute each order's anomaly score."""
    scored = scored_orders(Shop.from_parquet(spark, data_dir), carry=["total_qty"])
    output = Output(spark, out_dir)
    anomalies.train(scored, output)
    predictions = anomalies.with_anomaly_score(scored, output)
    return predictions.select("order_id", "risk_score", "anomaly_score", "anomaly_flag")


def user_behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster buyers into five groups by their coupon use, payment failures, returns and refunds."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_outcomes(
        with_payments(clean_orders(shop.orders), shop.payments),
        shop.refunds,
        shop.shipments,
    )
    return behaviour.cluster_buyers(orders, Output(spark, out_dir), seed=seed)


def feedback_rule_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Retune the rules on each week's verdicts, promote only better-performing candidates, and publish the history."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = compute_point_in_time_measures(
        order_facts(shop), shop.refunds, shop.shipments
    )
    history = tuning.tune_rules(
        orders, build_order_labels(shop.reviews, weekly=True), rules
    )
    return Output(spark, out_dir).publish("rule_history", history)
