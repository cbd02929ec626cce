"""Detect volume anomalies: order spikes, sign-up bursts and heavy-hitter devices in the session log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from tillwatch.functions.numbers import money_total, coalesce_zero, safe_divide, total
from tillwatch.functions.text import normalize_text, blank_to_null, strip
from tillwatch.functions.times import DAY, week_start
from tillwatch.operators.bursts import assign_cells_to_bursts, filter_burst_events
from tillwatch.risk.cleaning import NO_COUPON, UNKNOWN
from tillwatch.sources.scratch import materialize

# 2^14 registers give distinct counts a standard error below 1%, in sketches of at most 16 KB.
_HLL_PRECISION = 14


def detect_entity_spikes(
    orders: DataFrame, min_orders: int = 5, factor: int = 3, baseline_weeks: int = 4
) -> DataFrame:
    """Return the weeks in which a coupon, pincode or device had at least ``factor`` times its trailing mean orders.

    The first ``baseline_weeks`` weeks of data have an incomplete baseline and raise no alerts. ``orders`` must include
    account columns.
    """
    dated_orders = orders.where("week_start IS NOT NULL").selectExpr(
        "week_start",
        "user_id",
        f"nullif(coupon_id, '{NO_COUPON}') AS coupon",
        f"nullif(shipping_pincode, '{UNKNOWN}') AS pincode",
        f"nullif(device_id, '{UNKNOWN}') AS device",
    )
    dated_orders = materialize(dated_orders, "dated-orders")
    # Window partitions stay small because there is only one row per entity and calendar week.
    weekly_window = Window.partitionBy("entity", "entity_type").orderBy(
        unix_date("week_start")
    )
    baseline_days = 7 * baseline_weeks
    return (
        dated_orders.unpivot(
            ["week_start", "user_id"],
            ["coupon", "pincode", "device"],
            "entity_type",
            "entity",
        )
        .where("entity != ''")
        .groupBy("entity_type", "entity", "week_start")
        .agg(count("*").alias("orders"), count_distinct("user_id").alias("users"))
        .withColumn(
            "baseline",
            coalesce_zero(
                F.sum("orders").over(weekly_window.rangeBetween(-baseline_days, -1))
            )
            / baseline_weeks,
        )
        .where(f"orders >= greatest({min_orders}, {factor} * baseline)")
        .where(
            col("week_start")
            >= dated_orders.agg(F.min("week_start") + baseline_days).scalar()
        )
    )


def signup_bursts(
    users: DataFrame,
    orders: DataFrame,
    max_gap: timedelta = 3 * DAY,
    min_accounts: int = 3,
) -> DataFrame:
    """Detect bursts of sign-ups on the same device, with the accounts' coupon order counts and discount totals.

    Expects current users. Consecutive sign-ups in a burst are at most ``max_gap`` apart.
    """
    signups = users.where("device_id != '' AND signup_ts IS NOT NULL")
    signups = materialize(
        signups.select("user_id", "device_id", "signup_ts", "home_pincode"), "signups"
    )
    burst_buckets = assign_cells_to_bursts(
        signups, ["device_id"], "signup_ts", max_gap
    ).where(f"burst_events >= {min_accounts}")
    coupon_usage = (
        orders.where("coupon_used_flag = 1")
        .groupBy("user_id")
        .agg(
            count("*").alias("coupon_orders"),
            F.sum("discount_amount").alias("discount_amount"),
        )
    )
    return (
        filter_burst_events(signups, burst_buckets, ["device_id"], "signup_ts", max_gap)
        .join(coupon_usage, "user_id", "left")
        .groupBy("device_id", "burst_start", "burst_end")
        .agg(
            count("*").alias("accounts"),
            expr("count(DISTINCT nullif(home_pincode, ''))").alias("home_pincodes"),
            total("coupon_orders").alias("coupon_orders"),
            money_total("discount_amount").alias("discount_amount"),
        )
    )


def heavy_devices(raw_sessions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return devices that account for at least ``min_share`` of session rows with a device ID, using exact counts."""
    device_sessions = raw_sessions.select(strip("device_id").alias("device_id")).where(
        "device_id != ''"
    )
    return (
        device_sessions.groupBy("device_id")
        .agg(count("*").alias("session_rows"))
        .withColumn(
            "share",
            safe_divide("session_rows", device_sessions.agg(count("*")).scalar()),
        )
        .where(col("share") >= min_share)
    )


def estimate_weekly_reach(raw_sessions: DataFrame) -> DataFrame:
    """Estimate distinct users and devices per week and channel, per week, per channel and overall.

    HyperLogLog sketches are built once per week and channel, then merged for the rollups to avoid rescanning the input.
    """
    return (
        raw_sessions.where("session_ts IS NOT NULL")
        .groupBy(
            week_start("session_ts").alias("week_start"),
            normalize_text("channel", UNKNOWN).alias("channel"),
        )
        .agg(
            hll_sketch_agg("user_id", _HLL_PRECISION).alias("user_sketch"),
            hll_sketch_agg(blank_to_null("device_id"), _HLL_PRECISION).alias(
                "device_sketch"
            ),
        )
        .cube("week_start", "channel")
        .agg(
            expr(
                "array('week_channel', 'week', 'channel', 'total')[int(grouping_id())]"
            ).alias("level"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
            hll_sketch_estimate(hll_union_agg("device_sketch")).alias("devices"),
        )
        .select("level", "week_start", "channel", "users", "devices")
    )
