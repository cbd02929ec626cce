"""Detect redemptions that violate coupon terms and estimate the impact of usage limits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    when,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import money_total
from tillwatch.functions.text import normalize_text, blank_to_null
from tillwatch.operators.joins import lookup
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.cleaning import is_known
from tillwatch.sources.scratch import materialize

# SQL predicate for each violation, evaluated per order and coupon definition. A null term or timestamp evaluates to
# null, which does not count as a violation.
VIOLATION_CONDITIONS = {
    "UNKNOWN_CODE": "listed IS NULL",
    "OUT_OF_DATES": "to_date(order_ts) < start_date OR to_date(order_ts) > end_date",
    "BELOW_MIN_CART": "gross_amount < min_cart_value",
    "OVER_MAX_DISCOUNT": "discount_amount > max_discount",
    "NOT_NEW_USER": "new_user_only = 1 AND new_user_flag = 0",
    "WRONG_CATEGORY": "category IS NOT NULL AND in_basket IS NULL",
}


def find_rule_violations(
    orders: DataFrame, coupons: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return one row per coupon order and violated term.

    If a code has multiple definitions, a violation is reported only when it applies to all of them. ``orders`` must
    include ``new_user_flag``, and ``order_lines`` is the output of ``categorize_order_lines``.
    """
    coupon_terms = coupons.select(
        normalize_text("coupon_id").alias("coupon_id"),
        lit(True).alias("listed"),
        lower(blank_to_null("allowed_category")).alias("category"),
        *("start_date", "end_date", "min_cart_value", "max_discount", "new_user_only"),
    )
    coupon_orders = orders.where("coupon_used_flag = 1")
    coupon_orders = coupon_orders.select(
        "order_id",
        "coupon_id",
        "order_ts",
        "gross_amount",
        "discount_amount",
        "new_user_flag",
    )
    redemptions = materialize(
        lookup(coupon_orders, coupon_terms.distinct(), "coupon_id"), "redemptions"
    )

    join_keys = ["order_id", "category"]
    required_categories = redemptions.select(join_keys).dropna()
    matched_categories = lookup(
        order_lines.select(join_keys), required_categories, join_keys, "left_semi"
    ).distinct()
    return (
        redemptions.join(
            matched_categories.withColumn("in_basket", lit(True)), join_keys, "left"
        )
        .groupBy("order_id", "coupon_id", "discount_amount")
        .agg(
            *(
                expr(f"bool_and(({condition}) IS TRUE)").alias(name)
                for name, condition in VIOLATION_CONDITIONS.items()
            )
        )
        .unpivot(
            ["order_id", "coupon_id", "discount_amount"],
            list(VIOLATION_CONDITIONS),
            "violation",
            "broken",
        )
        .where("broken")
        .select("order_id", "violation", "coupon_id", "discount_amount")
    )


def compute_restriction_impact(orders: DataFrame, max_uses: int = 2) -> DataFrame:
    """Compute the impact of limiting each coupon to ``max_uses`` redemptions per device or per pincode.

    ``orders`` must include account and outcome columns. Orders with an unknown device or pincode are never blocked by
    the corresponding limit.
    """
    scopes = stack_rows(
        ["scope", "entity"],
        [(lit("device"), "device_id"), (lit("pincode"), "shipping_pincode")],
    )
    order_columns = (
        "order_id",
        "user_id",
        "order_ts",
        "coupon_id",
        "discount_amount",
        "net_amount",
        "loss_amount",
    )
    redemptions = materialize(
        orders.where("coupon_used_flag = 1").select(*order_columns, scopes),
        "coupon-uses",
    )

    # Select only the first N redemptions to avoid ranking every row of a skewed device or pincode in a single task.
    sort_order = [asc_nulls_last("order_ts"), "order_id"]
    allowed_redemptions = top_n_per_group(
        redemptions, ["scope", "coupon_id", "entity"], sort_order, max_uses, "use_no"
    )
    is_blocked = is_known("entity") & col("use_no").isNull()
    return (
        redemptions.join(
            allowed_redemptions.select("scope", "order_id", "use_no"),
            ["scope", "order_id"],
            "left",
        )
        .groupBy("scope", "coupon_id")
        .agg(
            count("*").alias("coupon_orders"),
            count_if(is_blocked).alias("blocked_orders"),
            count_distinct(when(is_blocked, col("user_id"))).alias("blocked_users"),
            money_total("discount_amount", where=is_blocked).alias("discount_saved"),
            money_total("net_amount", where=is_blocked).alias("revenue_at_risk"),
            money_total("loss_amount", where=is_blocked).alias("loss_avoided"),
        )
    )
