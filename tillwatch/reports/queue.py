"""Build the investigation queue and summarize its review workload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, count, desc, lit, xxhash64

from tillwatch.functions.numbers import money_total
from tillwatch.operators.ordered import top_k_ranked, with_rank
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.scoring import SCORE_COLUMNS
from tillwatch.sources.scratch import materialize

QUEUE_COLUMNS = (
    "order_id",
    "user_id",
    "order_ts",
    "net_amount",
    "payment_method",
    "coupon_id",
    "shipping_pincode",
    *SCORE_COLUMNS,
    "recommended_action",
    "discount_pct",
    "failed_attempts",
    "device_orders_count",
    "pincode_orders_count",
    "days_since_signup",
    "prior_refunds_count",
)


def review_sort_order() -> list[Column]:
    return [desc("risk_score"), desc("net_amount"), asc("order_id")]


def investigation_queue(scored: DataFrame) -> DataFrame:
    """Rank all orders for review by descending risk score, then net amount, including their reasons and evidence."""
    return with_rank(scored.select(*QUEUE_COLUMNS), review_sort_order())


def build_queue_top_n(scored: DataFrame, n: int = 1000) -> DataFrame:
    """Return the top ``n`` rows of ``investigation_queue`` without ranking the remaining orders."""
    return top_k_ranked(scored.select(*QUEUE_COLUMNS), review_sort_order(), n)


def summarize_workload(scored: DataFrame) -> DataFrame:
    """Aggregate order count and total value by risk band and recommended action."""
    return (
        scored.groupBy("risk_band", "recommended_action")
        .agg(count("*").alias("orders"), money_total("net_amount").alias("total_value"))
        .selectExpr(
            "row_number() OVER (ORDER BY risk_band, orders DESC, recommended_action) AS position",
            "*",
        )
    )


def sample_by_band(scored: DataFrame, per_band: int = 200, seed: int = 0) -> DataFrame:
    """Draw a random sample stratified by risk band, with a sampling ``weight`` for extrapolating to all orders.

    Orders are selected by a seeded hash of their ID, so the sample is independent of row order and task retries.
    """
    scores = materialize(scored.select("order_id", "risk_band", "risk_score"), "scores")
    band_counts = scores.groupBy("risk_band").agg(count("*").alias("band_orders"))
    sampled = top_n_per_group(
        scores,
        ["risk_band"],
        [xxhash64(lit(seed), "order_id"), "order_id"],
        per_band,
        "draw",
    )
    return sampled.join(band_counts, "risk_band").selectExpr(
        *scores.columns,
        "band_orders",
        f"band_orders / least(band_orders, {per_band}) AS weight",
    )
