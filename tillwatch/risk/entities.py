"""Statistics per user, device, pincode and category, computed across all orders.

These are aggregated and joined back rather than computed over windows because the keys are skewed: a reseller, the
'unknown' device or a large category can hold a third of all orders, and only aggregations are reduced map-side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.operators.joins import lookup
from tillwatch.operators.zscores import compute_group_moments, with_z_score


def compute_user_statistics(orders: DataFrame) -> DataFrame:
    """Count orders, refunded orders and coupon orders per user, excluding guest orders."""
    return (
        orders.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS user_orders_count"),
            expr("sum(refund_flag) AS prior_refunds_count"),
            expr("sum(coupon_used_flag) AS coupon_orders_user"),
        )
    )


def compute_device_statistics(orders: DataFrame) -> DataFrame:
    """Count orders and distinct coupon users per account device."""
    return orders.groupBy("device_id").agg(
        expr("count(*) AS device_orders_count"),
        expr(
            "count(DISTINCT if(coupon_used_flag = 1, user_id, NULL)) AS coupon_users_per_device"
        ),
    )


def compute_pincode_statistics(orders: DataFrame) -> DataFrame:
    """Compute the order count and RTO rate per shipping pincode."""
    return orders.groupBy("shipping_pincode").agg(
        expr("count(*) AS pincode_orders_count"),
        expr("avg(rto_flag) AS pincode_rto_rate"),
    )


def compute_category_statistics(orders: DataFrame) -> DataFrame:
    """Compute the statistical moments of ``net_amount`` per ``top_category``."""
    return compute_group_moments(orders, "top_category", "net_amount")


def with_net_amount_zscore(orders: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Add ``net_amount_z``, the order value's z-score within its category, using ``compute_category_statistics``."""
    return with_z_score(
        lookup(orders, category_stats, "top_category"), "net_amount", "net_amount_z"
    )


class EntityStatistics(NamedTuple):
    """The four entity statistics tables used to score orders."""

    users: DataFrame
    devices: DataFrame
    pincodes: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, orders: DataFrame) -> EntityStatistics:
        return cls(
            compute_user_statistics(orders),
            compute_device_statistics(orders),
            compute_pincode_statistics(orders),
            compute_category_statistics(orders),
        )

    def attach_to(self, orders: DataFrame, bucketed: bool = False) -> DataFrame:
        """Join entity statistics onto each order, filling missing statistics with 0.

        If the shop does not record devices, ``device_orders_count`` is 1. Orders stored ``bucketed`` by their unique id
        are not shuffled: only that id and one join key take part in each statistics lookup.
        """
        base_orders, added_cols = orders, []
        for statistics in (self.users, self.devices, self.pincodes):
            join_key, *measures = statistics.columns
            if bucketed:
                order_stats = lookup(
                    base_orders.select("order_id", join_key),
                    statistics,
                    join_key,
                    "inner",
                ).drop(join_key)
                orders = orders.join(order_stats.hint("merge"), "order_id", "left")
            else:
                orders = lookup(orders, statistics, join_key)
            added_cols += measures
        orders = orders.withColumn(
            "device_orders_count", expr("if(device_id IS NULL, 1, device_orders_count)")
        )
        return with_net_amount_zscore(orders, self.categories).fillna(0, added_cols)
