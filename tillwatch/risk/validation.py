"""Data quality checks that an order table must pass before any output is published from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.rules import MAX_SCORE


class ValidationError(ValueError):
    """Raised when an order table fails pre-publish validation."""


def compute_validation_counts(orders: DataFrame, copies: str = "1") -> DataFrame:
    """Return a single-row summary counting total rows, null and duplicate order IDs, and out-of-range scores.

    ``copies`` names a column holding the number of source rows that each row represents.
    """
    if "order_id" not in orders.columns:
        raise ValidationError("the order table has no order_id column")
    is_out_of_range = (
        f"risk_score NOT BETWEEN 0 AND {MAX_SCORE}"
        if "risk_score" in orders.columns
        else "false"
    )
    return (
        orders.groupBy("order_id")
        .agg(
            expr(f"sum({copies}) AS copies"),
            expr(f"sum(if({is_out_of_range}, {copies}, 0)) AS impossible"),
        )
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies) FILTER (WHERE order_id IS NULL), 0) AS missing_order_ids",
            "coalesce(sum(copies - 1) FILTER (WHERE order_id IS NOT NULL), 0) AS surplus_rows",
            "coalesce(sum(impossible), 0) AS scores_out_of_range",
        )
        .withColumn(
            "passed", expr("missing_order_ids + surplus_rows + scores_out_of_range = 0")
        )
    )


def require_valid(orders: DataFrame) -> DataFrame:
    """Return ``orders`` if valid; otherwise raise ``ValidationError`` with the ``compute_validation_counts`` totals."""
    report = compute_validation_counts(orders).first()
    if not report.passed:
        raise ValidationError(
            f"the order table has {report.surplus_rows} surplus rows, {report.missing_order_ids} rows without an "
            f"order id and {report.scores_out_of_range} scores out of range"
        )
    return orders
