"""Detect return-to-origin (RTO) hotspots and serial refunders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, expr, lag, lead

from tillwatch.functions.numbers import money_total, safe_divide
from tillwatch.functions.text import normalize_text
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_running_totals
from tillwatch.operators.versions import first_per_group
from tillwatch.risk.cleaning import is_known
from tillwatch.sources.scratch import materialize

# Minimum order count and return rate for a pincode to qualify as a hotspot.
HOTSPOT_MIN_ORDERS = 3
HOTSPOT_MIN_RETURN_RATE = 0.20


def _is_hotspot(orders_col: str, returns_col: str) -> Column:
    return expr(
        f"{orders_col} >= {HOTSPOT_MIN_ORDERS} AND {returns_col} >= {HOTSPOT_MIN_RETURN_RATE} * {orders_col}"
    )


def find_cod_return_hotspots(orders: DataFrame) -> DataFrame:
    """Rank cash-on-delivery (COD) hotspot pincodes by return count, with their cumulative share of all COD returns."""
    pincode_stats = (
        orders.where("cod_flag = 1")
        .groupBy("shipping_pincode")
        .agg(
            count("*").alias("cod_orders"),
            F.sum("rto_flag").alias("rto_orders"),
            avg("rto_flag").alias("cod_rto_rate"),
            expr("count(DISTINCT if(rto_flag = 1, user_id, NULL))").alias("rto_users"),
            money_total("net_amount", where=expr("rto_flag = 1")).alias("rto_value"),
        )
    )
    pincode_stats = materialize(pincode_stats.where("rto_orders > 0"), "cod-pincodes")
    hotspots = pincode_stats.where(
        is_known("shipping_pincode") & _is_hotspot("cod_orders", "rto_orders")
    )
    sort_order = [desc("rto_orders"), desc("rto_value"), "shipping_pincode"]
    increments = hotspots.selectExpr("*", "1 AS rank", "rto_orders AS so_far")
    ranked_hotspots = with_running_totals(
        increments, keys=[], order=sort_order, sums=["rank", "so_far"]
    )
    total_returns = pincode_stats.agg(F.sum("rto_orders")).scalar()
    return ranked_hotspots.select(
        "rank",
        *pincode_stats.columns,
        safe_divide("so_far", total_returns).alias("cumulative_share"),
    )


def build_watchlist_history(orders: DataFrame) -> DataFrame:
    """Return the validity intervals during which each pincode was a return hotspot, based on its cumulative orders.

    ``valid_to`` is null for an interval that is still open.
    """
    # Window partitions stay small because there is only one row per pincode and calendar week.
    weekly_window = Window.partitionBy("shipping_pincode").orderBy("valid_from")
    return (
        orders.where(is_known("shipping_pincode") & col("week_start").isNotNull())
        .groupBy("shipping_pincode", col("week_start").alias("valid_from"))
        .agg(count("*").alias("orders"), F.sum("rto_flag").alias("returned"))
        .withColumn("orders_at_entry", F.sum("orders").over(weekly_window))
        .withColumn("rto_at_entry", F.sum("returned").over(weekly_window))
        .withColumn("listed", _is_hotspot("orders_at_entry", "rto_at_entry"))
        .withColumn("was_listed", lag("listed", default=False).over(weekly_window))
        .where("listed != was_listed")
        .withColumn("valid_to", lead("valid_from").over(weekly_window))
        .where("listed")
        .select(
            "shipping_pincode",
            "valid_from",
            "valid_to",
            "orders_at_entry",
            "rto_at_entry",
        )
    )


def _get_longest_refund_streaks(orders: DataFrame) -> DataFrame:
    # Gaps and islands: refunded orders in the same streak share the same running count of non-refunded orders.
    flagged_orders = orders.selectExpr(
        "user_id", "order_ts", "order_id", "refund_flag", "1 - refund_flag AS kept"
    )
    return (
        with_running_totals(
            flagged_orders,
            ["user_id"],
            [asc_nulls_last("order_ts"), "order_id"],
            ["kept"],
        )
        .groupBy("user_id", "kept")
        .agg(F.sum("refund_flag").alias("streak"))
        .groupBy("user_id")
        .agg(F.max("streak").alias("longest_streak"))
    )


def _get_top_refund_reasons(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    reasons = refunds.select(
        "refund_id", "order_id", normalize_text("refund_reason").alias("top_reason")
    ).distinct()
    reason_counts = lookup(
        reasons.where("top_reason != ''"), orders, "order_id", "inner"
    )
    reason_counts = reason_counts.groupBy("user_id", "top_reason").count()
    return first_per_group(
        reason_counts, ["user_id"], [desc("count"), "top_reason"]
    ).drop("count")


def serial_refunders(
    orders: DataFrame, refunds: DataFrame, min_refunded_orders: int = 2
) -> DataFrame:
    """Return users with repeated refunds, with their refund rate, total, longest streak and most frequent reason."""
    columns = (
        "order_id",
        "user_id",
        "order_ts",
        "net_amount",
        "refund_amount",
        "refund_flag",
    )
    orders = materialize(
        orders.where("user_id IS NOT NULL").select(*columns), "buyer-orders"
    )
    refunders = (
        orders.where("refund_flag = 1")
        .groupBy("user_id")
        .count()
        .where(f"count >= {min_refunded_orders}")
    )
    orders = lookup(orders, refunders, "user_id", "left_semi")
    return (
        orders.groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.sum("refund_flag").alias("refunded_orders"),
            avg("refund_flag").alias("refund_rate"),
            money_total("net_amount").alias("net_revenue"),
            money_total("refund_amount").alias("refund_amount"),
        )
        .join(_get_longest_refund_streaks(orders), "user_id")
        .join(_get_top_refund_reasons(orders, refunds), "user_id", "left")
    )
