"""Point-in-time entity statistics as of each order's timestamp, for backtesting without look-ahead bias.

Each change to a statistic is modelled as an event at the time it became known, and each order looks up the running
totals of its entities. All entity types share one timeline, so the full history is sorted only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillwatch.functions.columns import stack_rows
from tillwatch.operators.ordered import with_totals_as_of
from tillwatch.operators.unions import union_all
from tillwatch.operators.zscores import moment_terms, scaled_stddev, with_z_score
from tillwatch.risk.cleaning import is_shipment_returned
from tillwatch.risk.scoring import score
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.scratch import materialize

_HISTORY_COLUMNS = (
    "order_id",
    "order_ts",
    "user_id",
    "device_id",
    "shipping_pincode",
    "coupon_used_flag",
)
_ORDER_LEVEL_MEASURES = (
    "net_amount",
    "discount_pct",
    "cod_flag",
    "days_since_signup",
    "failed_attempts",
)

_ENTITY_TYPE_IDS = {
    "device_id": 0,
    "shipping_pincode": 1,
    "user_id": 2,
    "top_category": 3,
}

# Each measure is an entity's running count of its orders ("placed") or of its follow-up events ("followed").
_CUMULATIVE_MEASURES = {
    "device_orders_count": ("device_id", "placed"),
    "pincode_orders_count": ("shipping_pincode", "placed"),
    "coupon_orders_user": ("user_id", "placed"),
    "coupon_users_per_device": ("device_id", "followed"),
    "prior_refunds_count": ("user_id", "followed"),
    "pincode_returns": ("shipping_pincode", "followed"),
}


def _build_order_history(
    orders: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return timestamped orders with their first refund and return times, clamped to no earlier than ``order_ts``."""
    first_refunds = (
        refunds.where("refund_amount > 0")
        .groupBy("order_id")
        .agg(expr("min(refund_ts) AS refunded_at"))
    )
    first_returns = (
        shipments.where(is_shipment_returned())
        .groupBy("order_id")
        .agg(expr("min(shipment_ts) AS returned_at"))
    )
    history = (
        orders.where("order_ts IS NOT NULL")
        .join(first_refunds, "order_id", "left")
        .join(first_returns, "order_id", "left")
        .withColumns(
            {
                ts_col: expr(f"if({ts_col} < order_ts, order_ts, {ts_col})")
                for ts_col in ("refunded_at", "returned_at")
            }
        )
    )
    return materialize(history, "order-history")


def _build_follow_up_events(history: DataFrame) -> DataFrame:
    """Build events other than order placement: a user's first coupon redemption on a device, returns and refunds."""
    first_redemptions = (
        history.where("coupon_used_flag = 1 AND user_id IS NOT NULL")
        .groupBy("device_id", "user_id")
        .agg(expr("min(order_id) AS order_id"), expr("min(order_ts) AS redeemed_at"))
    )
    sources = {
        "device_id": (first_redemptions, "redeemed_at"),
        "shipping_pincode": (history, "returned_at"),
        "user_id": (history, "refunded_at"),
    }
    return union_all(
        df.selectExpr(
            "order_id",
            f"{ts_col} AS at",
            f"{_ENTITY_TYPE_IDS[entity]} AS kind",
            f"string({entity}) AS entity",
        )
        for entity, (df, ts_col) in sources.items()
    ).withColumn("followed", lit(1))


def _compute_running_totals(
    history: DataFrame, category_terms: Mapping[str, Column]
) -> DataFrame:
    """Compute ``_CUMULATIVE_MEASURES`` and the per-category running sums of ``category_terms`` as of each order."""
    entities = [
        entity
        for entity in _ENTITY_TYPE_IDS
        if category_terms or entity != "top_category"
    ]
    unpivot_expr = stack_rows(
        ["kind", "entity"],
        [
            (lit(_ENTITY_TYPE_IDS[entity]), col(entity).cast("string"))
            for entity in entities
        ],
    )
    order_entities = history.select("*", expr("order_ts AS at"), unpivot_expr).where(
        "entity IS NOT NULL"
    )
    lookup_keys = order_entities.select("order_id", "at", "kind", "entity")

    is_category = col("kind") == _ENTITY_TYPE_IDS["top_category"]
    terms = [
        when(is_category, term).alias(name) for name, term in category_terms.items()
    ]
    # For the user entity, count only orders that used a coupon.
    order_events = order_entities.where(
        f"kind != {_ENTITY_TYPE_IDS['user_id']} OR coupon_used_flag = 1"
    )
    events = union_all(
        [
            order_events.select(*lookup_keys.columns, expr("1 AS placed"), *terms),
            _build_follow_up_events(history),
        ]
    )

    sum_cols = ["placed", "followed", *category_terms]
    measure_exprs = [
        f"sum(if(kind = {_ENTITY_TYPE_IDS[key]}, {count_col}, 0)) AS {name}"
        for name, (key, count_col) in _CUMULATIVE_MEASURES.items()
    ]
    return (
        with_totals_as_of(
            lookup_keys,
            events.dropna(subset=["entity", "at"]),
            ["entity", "kind"],
            sum_cols,
        )
        .groupBy("order_id")
        .agg(
            *map(expr, measure_exprs),
            *(F.sum(name).alias(name) for name in category_terms),
        )
        .withColumn("pincode_rto_rate", expr("pincode_returns / pincode_orders_count"))
        .drop("pincode_returns")
    )


def compute_point_in_time_signals(
    orders: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute user, device and pincode measures for each timestamped order, as of the time it was placed."""
    return _compute_running_totals(
        _build_order_history(orders.select(*_HISTORY_COLUMNS), refunds, shipments),
        category_terms={},
    )


def compute_point_in_time_measures(
    orders: DataFrame, refunds: DataFrame, shipments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute the point-in-time inputs to ``score`` for each timestamped order, passing through ``extra_cols``."""
    columns = dict.fromkeys(
        [*_HISTORY_COLUMNS, *_ORDER_LEVEL_MEASURES, "top_category", *extra_cols]
    )
    history = _build_order_history(orders.select(*columns), refunds, shipments)
    totals = _compute_running_totals(history, moment_terms("net_amount"))
    measures = history.select(
        "order_id", "coupon_used_flag", *_ORDER_LEVEL_MEASURES, *extra_cols
    ).join(totals, "order_id")
    return with_z_score(
        measures.withColumn("spread", scaled_stddev()), "net_amount", "net_amount_z"
    )


def compute_point_in_time_scores(
    scored: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Rescore each order using only data known when it was placed, keeping the original as ``hindsight_score``."""
    orders = scored.withColumnRenamed("risk_score", "hindsight_score")
    rescored = score(
        compute_point_in_time_measures(orders, refunds, shipments, "hindsight_score"),
        rules,
    )
    return rescored.select(
        "order_id", "risk_score", "risk_band", "reason_1", "hindsight_score"
    )
