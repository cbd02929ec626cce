"""Jobs that detect coupon abuse, card testing, return fraud and bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.detectors import (
    coupons,
    payments,
    reconciliation,
    returns,
    traffic,
    values,
    velocity,
)
from tillwatch.detectors.retries import mine_retry_patterns
from tillwatch.detectors.segments import find_top_loss_segments
from tillwatch.detectors.shifts import detect_rate_regimes
from tillwatch.risk.cleaning import clean_orders, get_latest_sessions, get_latest_users
from tillwatch.risk.enrichment import (
    categorize_order_lines,
    with_accounts,
    with_baskets,
    with_outcomes,
    with_refunds,
    with_sessions,
    with_shipments,
)
from tillwatch.risk.scoring import with_signals
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop


def coupon_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that redeemed a coupon in violation of its terms."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_signals(with_accounts(clean_orders(shop.orders), shop.users))
    return coupons.find_rule_violations(
        orders, shop.coupons, categorize_order_lines(shop.items, shop.product_docs)
    )


def coupon_restriction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of limiting each coupon to two redemptions per device or per pincode."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_outcomes(clean_orders(shop.orders), shop.refunds, shop.shipments)
    return coupons.compute_restriction_impact(with_accounts(orders, shop.users))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed payments by a single user, across orders."""
    shop = Shop.from_parquet(spark, data_dir)
    return payments.card_testing_bursts(clean_orders(shop.orders), shop.payments)


def payment_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of payment outcomes within orders, with their associated loss."""
    shop = Shop.from_parquet(spark, data_dir)
    return mine_retry_patterns(
        with_outcomes(clean_orders(shop.orders), shop.refunds, shop.shipments),
        shop.payments,
    )


def money_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were overcharged, shipped while unpaid or cancelled, over-refunded, or are missing an amount."""
    shop = Shop.from_parquet(spark, data_dir)
    return reconciliation.money_exceptions(
        shop.orders, shop.payments, shop.shipments, shop.refunds
    )


def bulk_quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with at least ten times a product's typical order quantity."""
    shop = Shop.from_parquet(spark, data_dir)
    return values.detect_bulk_purchases(clean_orders(shop.orders), shop.items)


def cod_rto_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pincode hotspots for cash-on-delivery returns, and measure how concentrated those returns are."""
    shop = Shop.from_parquet(spark, data_dir)
    return returns.find_cod_return_hotspots(
        with_shipments(clean_orders(shop.orders), shop.shipments)
    )


def pincode_watchlist_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the periods when each pincode was on the watchlist that triggers address confirmation."""
    shop = Shop.from_parquet(spark, data_dir)
    history = returns.build_watchlist_history(
        with_shipments(clean_orders(shop.orders), shop.shipments)
    )
    return Output(spark, out_dir).publish("pincode_watchlist_history", history)


def serial_refunders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with repeated refunds, with their refund frequency, amount and stated reason."""
    shop = Shop.from_parquet(spark, data_dir)
    return returns.serial_refunders(
        with_refunds(clean_orders(shop.orders), shop.refunds), shop.refunds
    )


def weekly_entity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coupons, pincodes and devices whose order volume spiked relative to recent weeks."""
    shop = Shop.from_parquet(spark, data_dir)
    return traffic.detect_entity_spikes(
        with_accounts(clean_orders(shop.orders), shop.users)
    )


def kpi_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in weekly refund, return and coupon rates, shop-wide and per coupon and pincode."""
    shop = Shop.from_parquet(spark, data_dir)
    return detect_rate_regimes(
        with_outcomes(clean_orders(shop.orders), shop.refunds, shop.shipments)
    )


def risk_segment_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fifty combinations of up to three order attributes in which loss is most concentrated."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_outcomes(clean_orders(shop.orders), shop.refunds, shop.shipments)
    orders = with_accounts(
        with_baskets(orders, shop.items, shop.product_docs), shop.users
    )
    return find_top_loss_segments(with_signals(with_sessions(orders, shop.sessions)))


def pre_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's velocity signals from buyer and device activity in the preceding 24 hours."""
    shop = Shop.from_parquet(spark, data_dir)
    return velocity.pre_order_activity(
        clean_orders(shop.orders), get_latest_sessions(shop.sessions)
    )


def signup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account farming: bursts of signups on one device within days, with the discounts they redeemed."""
    shop = Shop.from_parquet(spark, data_dir)
    return traffic.signup_bursts(
        get_latest_users(shop.users), clean_orders(shop.orders)
    )


def heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices that generate a disproportionate share of session traffic."""
    return traffic.heavy_devices(Shop.from_parquet(spark, data_dir).sessions)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and devices per week and channel, with totals, to monitor for account farming."""
    return traffic.estimate_weekly_reach(Shop.from_parquet(spark, data_dir).sessions)
