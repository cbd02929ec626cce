"""Jobs that expose each pipeline stage, from raw tables to order signals, as a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwatch.detectors import values
from tillwatch.functions.numbers import to_flag
from tillwatch.risk import cleaning, enrichment, entities
from tillwatch.risk.scoring import with_signals
from tillwatch.sources import catalog
from tillwatch.sources.shop import Shop


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest version, normalised, with its discount, coupon and cash-on-delivery signals."""
    return with_signals(
        cleaning.clean_orders(Shop.from_parquet(spark, data_dir).orders)
    ).select(
        "order_id",
        "user_id",
        "session_id",
        "order_ts",
        "week_start",
        *cleaning.AMOUNT_COLUMNS,
        "payment_method",
        "coupon_id",
        "shipping_city",
        "shipping_pincode",
        "order_status",
        "delivery_note",
        "discount_pct",
        "high_discount_flag",
        "coupon_used_flag",
        "cod_flag",
    )


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest version and its raw row count."""
    users = Shop.from_parquet(spark, data_dir).users
    raw_row_counts = users.groupBy("user_id").agg(count("*").alias("raw_rows"))
    return (
        cleaning.get_latest_users(users)
        .drop("ingested_at")
        .join(raw_row_counts, "user_id")
    )


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the session log to each session's latest version."""
    return cleaning.get_latest_sessions(
        Shop.from_parquet(spark, data_dir).sessions
    ).drop("ingested_at")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product documents into (product, category) pairs."""
    return catalog.build_product_catalog(
        Shop.from_parquet(spark, data_dir).product_docs
    )


def coupon_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coupon dimension table that orders are joined with."""
    return cleaning.build_coupon_dimension(Shop.from_parquet(spark, data_dir).coupons)


def payment_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each payment row's status as failed, successful, both or neither."""
    flags = {
        "is_fail": to_flag(cleaning.is_payment_failed()),
        "is_success": to_flag(cleaning.is_payment_successful()),
    }
    payments = Shop.from_parquet(spark, data_dir).payments
    return payments.select("payment_id", "order_id", "payment_status").withColumns(
        flags
    )


def shipment_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each shipment row's status as returned, delivered, both or neither."""
    flags = {
        "rto_flag": to_flag(cleaning.is_shipment_returned()),
        "delivered_flag": to_flag(cleaning.is_shipment_delivered()),
    }
    shipments = Shop.from_parquet(spark, data_dir).shipments
    return shipments.select("shipment_id", "order_id", "shipment_status").withColumns(
        flags
    )


def line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line and product category."""
    shop = Shop.from_parquet(spark, data_dir)
    return enrichment.categorize_order_lines(shop.items, shop.product_docs).drop(
        "listing"
    )


def order_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its buyer's account, the account age and the new-user signals."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_signals(
        enrichment.with_accounts(cleaning.clean_orders(shop.orders), shop.users)
    )
    user_cols = ("user_id", "signup_ts", "home_pincode", "city_tier", "device_id")
    return orders.select(
        "order_id",
        *user_cols,
        "days_since_signup",
        "new_user_flag",
        "new_user_plus_coupon",
    )


def order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the session it was placed in."""
    shop = Shop.from_parquet(spark, data_dir)
    columns = (
        "session_id",
        "user_id_session",
        "session_ts",
        "channel",
        "device",
        "device_id_session",
        "landing_page",
    )
    return enrichment.with_sessions(
        cleaning.clean_orders(shop.orders), shop.sessions
    ).select("order_id", *columns)


def order_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's applied discount alongside its coupon's listed discount."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_coupons(cleaning.clean_orders(shop.orders), shop.coupons)
    return orders.select("order_id", "coupon_id", "discount_pct", "coupon_discount_pct")


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's distinct product count, total quantity and top category."""
    shop = Shop.from_parquet(spark, data_dir)
    return enrichment.with_baskets(
        shop.orders.select("order_id").distinct(), shop.items, shop.product_docs
    )


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's payment attempts and derive its payment failure signal."""
    shop = Shop.from_parquet(spark, data_dir)
    return with_signals(
        enrichment.with_payments(
            shop.orders.select("order_id").distinct(), shop.payments
        )
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's refund, delivery and return outcomes, and the resulting loss."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_outcomes(
        cleaning.clean_orders(shop.orders), shop.refunds, shop.shipments
    )
    outcome_cols = (
        "refund_amount",
        "refund_flag",
        "rto_flag",
        "delivered_flag",
        "loss_amount",
        "bad_outcome_flag",
    )
    return orders.select("order_id", *outcome_cols)


def user_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's refund history and repeat coupon use signals."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_refunds(cleaning.clean_orders(shop.orders), shop.refunds)
    return with_signals(entities.compute_user_statistics(orders)).select(
        "user_id",
        "user_orders_count",
        "prior_refunds_count",
        "refund_history_user_flag",
        "coupon_orders_user",
        "coupon_repeat_user_flag",
    )


def device_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reuse signals and coupon user count of each account device."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_accounts(cleaning.clean_orders(shop.orders), shop.users)
    return with_signals(entities.compute_device_statistics(orders)).select(
        "device_id",
        "device_orders_count",
        "device_reuse_score",
        "coupon_users_per_device",
        "coupon_device_reuse_flag",
    )


def pincode_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipping pincode's order volume and return rate signals."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = enrichment.with_shipments(
        cleaning.clean_orders(shop.orders), shop.shipments
    )
    return with_signals(entities.compute_pincode_statistics(orders)).select(
        "shipping_pincode",
        "pincode_orders_count",
        "pincode_reuse_score",
        "pincode_rto_rate",
        "high_rto_pincode_flag",
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's value relative to its top category and flag outliers."""
    return values.flag_value_outliers(
        _load_orders_with_baskets(Shop.from_parquet(spark, data_dir))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles per category, for use as thresholds that are robust to outliers."""
    return values.compute_value_percentiles(
        _load_orders_with_baskets(Shop.from_parquet(spark, data_dir))
    )


def _load_orders_with_baskets(shop: Shop) -> DataFrame:
    return enrichment.with_baskets(
        cleaning.clean_orders(shop.orders), shop.items, shop.product_docs
    )
