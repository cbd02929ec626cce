"""Estimate the impact of the payment control: a verification call triggered by repeated failed payments on an order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    to_date,
)

from tillwatch.functions.numbers import money_total, coalesce_zero, total
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.operators.versions import top_n_per_group
from tillwatch.reports.pilots import with_sample_size
from tillwatch.risk.cleaning import is_payment_failed, is_payment_successful
from tillwatch.sources.scratch import materialize


def find_triggered_orders(
    orders: DataFrame, payments: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return one row per order and failure threshold (``min_failures``) reached with no earlier successful payment.

    Adds ``trigger_ts``, the earliest ``success_ts`` and the count of ``later_failures``. Payments with a null
    timestamp are ignored.
    """
    dated_payments = payments.where("payment_ts IS NOT NULL")
    failures = (
        dated_payments.where(is_payment_failed())
        .select("payment_id", "order_id", "payment_ts")
        .distinct()
    )
    successes = (
        dated_payments.where(is_payment_successful())
        .groupBy("order_id")
        .agg(F.min("payment_ts").alias("success_ts"))
    )
    triggers = (
        top_n_per_group(
            failures, ["order_id"], ["payment_ts"], max(thresholds), "min_failures"
        )
        .where(col("min_failures").isin(*thresholds))
        .selectExpr("order_id", "min_failures", "payment_ts AS trigger_ts")
    )
    return (
        lookup(failures, triggers, "order_id", "inner")
        .groupBy(triggers.columns)
        .agg(expr("count_if(payment_ts > trigger_ts) AS later_failures"))
        .join(successes, "order_id", "left")
        .where("(success_ts < trigger_ts) IS NOT TRUE")
        .join(orders, "order_id")
    )


def estimate_control_impact(
    orders: DataFrame, payments: DataFrame, thresholds: Sequence[int] = (2, 3)
) -> DataFrame:
    """Estimate call volume, prevented failures, legitimate revenue at risk and pilot sample size for each threshold.

    ``orders`` must be enriched with outcome columns. An order counts as good if it was paid and had no bad outcome.
    """
    orders = orders.where("order_ts IS NOT NULL")
    order_facts = orders.select(
        "order_id", "user_id", "net_amount", "loss_amount", "bad_outcome_flag"
    )
    calls = materialize(
        find_triggered_orders(order_facts, payments, thresholds), "calls"
    )
    daily_calls = calls.groupBy("min_failures", to_date("trigger_ts")).count()
    peak_calls = daily_calls.groupBy("min_failures").agg(F.max("count").alias("peak"))
    week_count = orders.agg(count_distinct("week_start").alias("weeks"))
    scenarios = week_count.withColumn("min_failures", explode(lit(list(thresholds))))
    is_good_order = expr("success_ts IS NOT NULL AND bad_outcome_flag = 0")
    impact = (
        union_all([scenarios, peak_calls, calls])
        .groupBy("min_failures")
        .agg(
            count("order_id").alias("target_orders"),
            count_distinct("user_id").alias("target_users"),
            coalesce_zero(F.max("peak")).alias("peak_daily_calls"),
            total("later_failures").alias("failures_stopped"),
            count_if(is_good_order).alias("good_orders"),
            money_total("net_amount", where=is_good_order).alias("revenue_at_risk"),
            money_total("loss_amount").alias("loss_amount"),
            total("bad_outcome_flag").alias("bad_orders"),
            F.max("weeks").alias("weeks"),
        )
    )
    return with_sample_size(impact)
