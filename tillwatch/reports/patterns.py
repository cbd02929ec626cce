"""Risk rankings and breakdowns by coupon, pincode, device and segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    broadcast,
    col,
    desc,
    lit,
    when,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import money_total
from tillwatch.operators.ordered import with_rank
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.cleaning import UNKNOWN
from tillwatch.risk.scoring import USER_TYPE_SQL

ENTITY_COLUMNS = {
    "coupon": "coupon_id",
    "pincode": "shipping_pincode",
    "device": "device_id",
    "payment_method": "payment_method",
    "channel": "channel",
}

# Metrics included in the ranking for each pattern type.
PATTERN_METRICS = {
    "coupon": ("orders", "refund_amount", "rto", "avg_risk", "avg_discount"),
    "pincode": ("orders", "refund_amount", "rto", "avg_risk", "rto_rate"),
    "device": ("orders", "users", "refund_amount", "avg_risk"),
}


def profiles(scored: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Aggregate volume, refunds, returns and mean risk by ``kind`` and ``entity`` in a single pass over the orders.

    Distinct ``users`` are counted for devices only.
    """
    stacked_entities = stack_rows(
        ["kind", "entity"], [(lit(kind), ENTITY_COLUMNS[kind]) for kind in kinds]
    )
    return (
        scored.select(
            "user_id",
            "refund_amount",
            "rto_flag",
            "risk_score",
            "discount_pct",
            stacked_entities,
        )
        .where("entity IS NOT NULL")
        .groupBy("kind", "entity")
        .agg(
            F.count("*").alias("orders"),
            F.expr(
                "count(DISTINCT if(kind = 'device', user_id, NULL))"
                if "device" in kinds
                else "0L"
            ).alias("users"),
            money_total("refund_amount").alias("refund_amount"),
            F.sum("rto_flag").alias("rto"),
            avg("risk_score").alias("avg_risk"),
            avg("discount_pct").alias("avg_discount"),
            avg("rto_flag").alias("rto_rate"),
        )
    )


def _suspicion_order() -> list[Column]:
    """Return sort keys that rank devices by user count then risk, and other entities by risk then order count."""
    return [
        desc("users"),
        desc("avg_risk"),
        F.expr("if(kind = 'device', 0, orders)").desc(),
        asc("entity"),
    ]


def _risk_order() -> list[Column]:
    return [desc("avg_risk"), desc("orders"), asc("entity")]


def _top_n_per_kind(
    entities: DataFrame, order: Sequence[Column], count: int
) -> DataFrame:
    return top_n_per_group(entities, ["kind"], order, count, "rank").withColumn(
        "rank", F.expr("bigint(rank)")
    )


def _null_unless_kind(value: str, *kinds: str) -> Column:
    return when(col("kind").isin(*kinds), col(value)).alias(value)


def rank_patterns(scored: DataFrame, kind: str) -> DataFrame:
    """Rank all coupons, pincodes or devices from most to least suspicious."""
    ranked = with_rank(profiles(scored, [kind]), _suspicion_order())
    return ranked.selectExpr(
        "rank", f"entity AS {ENTITY_COLUMNS[kind]}", *PATTERN_METRICS[kind]
    )


def _mask_non_top_devices(scored: DataFrame, count: int) -> DataFrame:
    """Return all orders, setting ``device_id`` to null unless it is among the ``count`` most suspicious devices.

    Device cardinality is close to user cardinality, so only the two ranking metrics are shuffled per device.
    """
    devices = profiles(scored, ["device"]).select("entity", "users", "avg_risk")
    top_devices = (
        devices.orderBy(desc("users"), desc("avg_risk"), "entity")
        .limit(count)
        .select("entity")
    )
    joined = scored.join(
        broadcast(top_devices), col("device_id") == col("entity"), "left"
    )
    return joined.withColumn("device_id", col("entity")).drop("entity")


def patterns_summary(
    scored: DataFrame, count: int = 10, stored: bool = False
) -> DataFrame:
    """Return the most suspicious coupons, pincodes and devices in one table, with nulls for inapplicable metrics.

    Set ``stored`` if the orders are materialized; they are then scanned twice to reduce shuffle volume.
    """
    orders = _mask_non_top_devices(scored, count) if stored else scored
    return most_suspicious(profiles(orders, list(PATTERN_METRICS)), count)


def most_suspicious(entities: DataFrame, count: int = 10) -> DataFrame:
    """Build the ``patterns_summary`` output from precomputed ``profiles``."""
    kinds = list(PATTERN_METRICS)
    top_entities = _top_n_per_kind(
        entities.where(col("kind").isin(kinds)), _suspicion_order(), count
    )
    # The explicit limit lets Spark use a top-K sort on these few rows, avoiding sampling and a shuffle.
    sorted_entities = top_entities.orderBy(
        array_position(lit(kinds), col("kind")), "rank"
    ).limit(count * len(kinds))
    return sorted_entities.select(
        _null_unless_kind("entity", "coupon").alias("coupon_id"),
        "orders",
        "refund_amount",
        _null_unless_kind("rto", "coupon", "pincode"),
        "avg_risk",
        _null_unless_kind("avg_discount", "coupon"),
        col("kind").alias("pattern_type"),
        _null_unless_kind("entity", "pincode").alias("shipping_pincode"),
        _null_unless_kind("rto_rate", "pincode"),
        _null_unless_kind("entity", "device").alias("device_id"),
        _null_unless_kind("users", "device"),
        "rank",
    )


def select_top_patterns(summary: DataFrame) -> DataFrame:
    """Select the top-ranked coupon, pincode and device from a ``patterns_summary``."""
    entity_sql = "coalesce(coupon_id, shipping_pincode, device_id) AS entity"
    top_patterns = summary.where("rank = 1")
    return top_patterns.selectExpr(
        "pattern_type",
        entity_sql,
        "orders",
        "avg_risk",
        "refund_amount",
        "rto_rate",
        "users",
    )


def rank_by_risk(scored: DataFrame, kind: str) -> DataFrame:
    """Rank all entities of one kind by mean risk, with the metrics that ``risk_drivers`` reports for that kind."""
    extra_metrics = {"payment_method": ["rto"], "device": ["users"]}.get(kind, [])
    return with_rank(profiles(scored, [kind]), _risk_order()).selectExpr(
        "rank",
        f"entity AS {ENTITY_COLUMNS[kind]}",
        "orders",
        "avg_risk",
        "refund_amount",
        *extra_metrics,
    )


def risk_drivers(
    scored: DataFrame,
    kinds: Sequence[str] = ("payment_method", "channel", "device", "coupon"),
    count: int = 50,
) -> DataFrame:
    """Return the top entities of each kind by mean risk. Channels require orders enriched with session columns."""
    return select_riskiest_entities(profiles(scored, kinds), count)


def select_riskiest_entities(entities: DataFrame, count: int = 50) -> DataFrame:
    """Build the ``risk_drivers`` output from precomputed ``profiles``."""
    return _top_n_per_kind(entities, _risk_order(), count).select(
        col("kind").alias("driver"),
        "rank",
        "entity",
        "orders",
        "avg_risk",
        "refund_amount",
        _null_unless_kind("rto", "payment_method"),
        _null_unless_kind("users", "device"),
    )


def segments(scored: DataFrame) -> DataFrame:
    """Aggregate risk and loss by six segmentations and overall. Requires orders enriched with session columns."""
    segment_exprs = {
        "channel_device": ("lower(channel)", "lower(device)"),
        "city_tier": ("string(city_tier)", "'all'"),
        "tier_pincode": ("string(city_tier)", "shipping_pincode"),
        "user_type": (USER_TYPE_SQL, "'all'"),
        "payment_method": ("payment_method", "'all'"),
        "category": ("top_category", "'all'"),
        "total": ("'all'", "'all'"),
    }
    group_cols = ["segment", "value_1", "value_2"]
    segment_rows = [
        (lit(segment), *(F.expr(f"coalesce({expr}, '{UNKNOWN}')") for expr in exprs))
        for segment, exprs in segment_exprs.items()
    ]
    return (
        scored.select("*", stack_rows(group_cols, segment_rows))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("orders"),
            money_total("net_amount").alias("net_revenue"),
            money_total("loss_amount").alias("loss_amount"),
            avg("risk_score").alias("avg_risk"),
            avg("refund_flag").alias("refund_rate"),
            avg("rto_flag").alias("rto_rate"),
            F.expr("count_if(risk_band = 'High')").alias("high_orders"),
        )
    )
