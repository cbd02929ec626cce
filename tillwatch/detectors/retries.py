"""Mine payment retry patterns and measure the loss associated with each."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE
from tillwatch.functions.text import normalize_text
from tillwatch.operators.sequences import mine_frequent_patterns


def mine_retry_patterns(
    orders: DataFrame,
    payments: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return frequent sequential patterns of two or more payment statuses per order, with aggregated order outcomes.

    Expects cleaned orders with outcome columns. Payments are deduplicated and sorted by timestamp, then ID, and their
    statuses are trimmed and lowercased. Payments without a status, timestamp or matching order are ignored. A timeout
    followed by a success is a legitimate retry, while a long run of failures with a high ``bad_rate`` indicates card
    testing. See ``mine_frequent_patterns`` for details.
    """
    attempts = payments.select(
        "order_id",
        "payment_ts",
        "payment_id",
        normalize_text("payment_status").alias("item"),
    )
    attempts = attempts.where("item != '' AND payment_ts IS NOT NULL").distinct()
    outcomes = orders.select("order_id", "bad_outcome_flag", "loss_amount")
    patterns = mine_frequent_patterns(
        attempts,
        outcomes,
        "order_id",
        ["payment_ts", "payment_id"],
        min_orders,
        min_support,
    )
    return patterns.where("size(pattern) > 1").selectExpr(
        "array_join(pattern, '>') AS pattern",
        "size(pattern) AS pattern_length",
        "sequences AS orders",
        "support",
        "bad_outcome_flag / sequences AS bad_rate",
        f"CAST(loss_amount AS {MONEY_TOTAL_TYPE}) AS loss_amount",
    )
