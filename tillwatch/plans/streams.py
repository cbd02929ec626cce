"""Run each streaming job over the available data. Reruns with the same ``out_dir`` process only new files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop
from tillwatch.streaming.devices import CouponDeviceAlerts, DeviceBursts
from tillwatch.streaming.job import read_stream
from tillwatch.streaming.orders import (
    OrderScoring,
    WeeklyOrderKpis,
    get_or_create_snapshot,
)
from tillwatch.streaming.payments import (
    PaymentFailureAlerts,
    UnpaidOrders,
    union_checkouts_and_payments,
)


def stream_order_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 2, 1),
) -> DataFrame:
    """Score incoming orders against a persisted snapshot of the orders placed before the cutoff."""
    shop = Shop.from_parquet(spark, data_dir)
    output = Output(spark, out_dir)
    job = OrderScoring(output, shop, get_or_create_snapshot(shop, cut_off, output))
    return job.catch_up(read_stream(spark, data_dir, "shop_orders"))


def stream_weekly_order_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update weekly order KPIs incrementally, retracting an order's previous version when a correction arrives."""
    return WeeklyOrderKpis(Output(spark, out_dir)).catch_up(
        read_stream(spark, data_dir, "shop_orders")
    )


def stream_payment_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when an order has three failed payments within ten minutes."""
    return PaymentFailureAlerts(Output(spark, out_dir)).catch_up(
        read_stream(spark, data_dir, "payments")
    )


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Put prepaid checkouts on hold if they are not paid within 30 minutes."""
    orders, payments = (
        read_stream(spark, data_dir, table) for table in ("shop_orders", "payments")
    )
    return UnpaidOrders(Output(spark, out_dir)).catch_up(
        union_checkouts_and_payments(orders, payments)
    )


def stream_coupon_device_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a third account redeems a coupon from the same device."""
    job = CouponDeviceAlerts(
        Output(spark, out_dir), Shop.from_parquet(spark, data_dir).users
    )
    return job.catch_up(read_stream(spark, data_dir, "shop_orders"))


def stream_device_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bot traffic as bursts of sessions from a single device."""
    return DeviceBursts(Output(spark, out_dir)).catch_up(
        read_stream(spark, data_dir, "shop_sessions")
    )
