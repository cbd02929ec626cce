"""Change point detection on weekly rates, to distinguish sustained shifts from one-week spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillwatch.functions.columns import stack_rows
from tillwatch.operators.change_points import detect_regimes

ENTITY_KEYS = {"shop": "'all'", "coupon": "coupon_id", "pincode": "shipping_pincode"}
# Maps each rate metric to the flag column that is summed for its numerator.
RATE_FLAGS = {
    "refund_rate": "refund_flag",
    "rto_rate": "rto_flag",
    "coupon_rate": "coupon_used_flag",
}


def detect_rate_regimes(orders: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Run ``detect_regimes`` on each rate in ``RATE_FLAGS`` for the whole shop, each coupon and each pincode.

    Expects cleaned orders with outcome columns; orders without a timestamp are excluded. A series with no change points
    has one row, and each additional row starts at a sustained shift. ``coupon_rate`` is not computed for coupons.
    """
    entities = [
        (lit(entity_type), expr(key_expr))
        for entity_type, key_expr in ENTITY_KEYS.items()
    ]
    series_keys = ["entity_type", "entity", "metric"]
    weekly_counts = (
        orders.where("week_start IS NOT NULL")
        .select(
            col("week_start").alias("period"),
            *RATE_FLAGS.values(),
            stack_rows(series_keys[:2], entities)
        )
        .groupBy(*series_keys[:2], "period")
        .agg(
            count("*").alias("trials"),
            *(F.sum(flag_col).alias(flag_col) for flag_col in RATE_FLAGS.values())
        )
        .select(
            "*",
            stack_rows(
                ["metric", "hits"],
                [(lit(metric), flag_col) for metric, flag_col in RATE_FLAGS.items()],
            ),
        )
        .where("entity_type != 'coupon' OR metric != 'coupon_rate'")
    )
    return detect_regimes(weekly_counts, series_keys, min_weeks).selectExpr(
        *series_keys,
        "first AS first_week",
        "last AS last_week",
        "trials AS orders",
        "hits",
        "hits / trials AS rate"
    )
