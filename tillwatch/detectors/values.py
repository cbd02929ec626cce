"""Detect outliers in order value (per top category) and purchase quantity (per product)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.text import strip
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import exact_median
from tillwatch.risk.entities import compute_category_statistics, with_net_amount_zscore
from tillwatch.risk.scoring import with_signals
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.scratch import materialize


def flag_value_outliers(
    orders: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each order's net amount z-score within its category and an outlier flag."""
    order_values = materialize(
        orders.select("order_id", "top_category", "net_amount"), "order-values"
    )
    flagged_orders = with_signals(
        with_net_amount_zscore(order_values, compute_category_statistics(order_values)),
        rules,
    )
    return flagged_orders.select(
        *order_values.columns, "net_amount_z", "value_outlier_flag"
    )


def compute_value_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per category, using mergeable sketches with a rank error of ``1 / accuracy``."""
    amounts = percentile_approx(
        "net_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_rows = [
        (lit(percentile), col("amounts")[index])
        for index, percentile in enumerate(percentiles)
    ]
    return (
        orders.groupBy("top_category")
        .agg(count("*").alias("orders"), amounts.alias("amounts"))
        .select(
            "top_category",
            "orders",
            stack_rows(["percentile", "amount"], percentile_rows),
        )
        .select("top_category", "percentile", "orders", "amount")
    )


def detect_bulk_purchases(
    orders: DataFrame, items: DataFrame, factor: int = 10, min_purchases: int = 5
) -> DataFrame:
    """Return purchases of at least ``factor`` times the product's exact median quantity.

    A purchase aggregates all line items for one order and product, and must have a positive total quantity. Products
    with fewer than ``min_purchases`` purchases are excluded.
    """
    purchases = (
        items.groupBy("order_id", strip("product_id").alias("product_id"))
        .agg(expr("sum(coalesce(qty, 1)) AS units"))
        .where("product_id != '' AND units > 0")
    )
    purchases = materialize(
        lookup(purchases, orders.select("order_id", "user_id"), "order_id", "inner"),
        "purchases",
    )
    quantity_histogram = materialize(
        purchases.groupBy("product_id", "units").agg(count("*").alias("orders")),
        "purchase-sizes",
    )
    product_stats = (
        quantity_histogram.groupBy("product_id")
        .agg(
            expr("sum(orders) AS product_orders"),
            expr("sum(orders * units) AS all_units"),
        )
        .where(f"product_orders >= {min_purchases}")
        .join(
            exact_median(quantity_histogram, "product_id", "units", "orders").toDF(
                "product_id", "usual_units"
            ),
            "product_id",
        )
    )
    return (
        lookup(purchases, product_stats, "product_id", "inner")
        .where(f"units >= {factor} * usual_units")
        .withColumn("unit_share", expr("units / all_units"))
        .select(
            "order_id",
            "product_id",
            "user_id",
            "units",
            "usual_units",
            "product_orders",
            "unit_share",
        )
    )
