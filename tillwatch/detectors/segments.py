"""Use subgroup discovery to surface unknown fraud patterns: order segments where loss is concentrated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.operators.subgroups import SearchConfig, find_best_segments
from tillwatch.risk.cleaning import UNKNOWN
from tillwatch.risk.scoring import USER_TYPE_SQL

SEGMENT_ATTRIBUTES = {
    "channel": "lower(channel)",
    "device": "lower(device)",
    "city_tier": "string(city_tier)",
    "user_type": USER_TYPE_SQL,
    "payment_method": "payment_method",
    "category": "top_category",
    "coupon_id": "coupon_id",
    "shipping_pincode": "shipping_pincode",
}


def find_top_loss_segments(
    orders: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top segments by loss, running ``find_best_segments`` over ``SEGMENT_ATTRIBUTES``.

    Expects order facts with session and signal columns.
    """
    attributes = {
        name: expr(f"coalesce({sql_expr}, '{UNKNOWN}')")
        for name, sql_expr in SEGMENT_ATTRIBUTES.items()
    }
    segments = find_best_segments(orders, attributes, "loss_amount", config)
    return segments.withColumnsRenamed(
        {"rows": "orders", "amount": "loss_amount", "share": "loss_share"}
    )
