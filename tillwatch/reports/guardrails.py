"""Guardrail metrics that show whether fraud controls are harming legitimate customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, when

from tillwatch.functions.numbers import coalesce_zero, safe_divide, total
from tillwatch.functions.text import contains_ignore_case
from tillwatch.functions.times import week_start
from tillwatch.risk.cleaning import DISPUTED, UNKNOWN, is_order_cancelled
from tillwatch.rules import STANDARD_RULES

FUNNEL_STAGES = ("ordered", "confirmed", "delivered", "kept")


def guardrail_metrics(
    orders: DataFrame, raw_sessions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return one row with conversion, cancellation and payment success rates, order value and two complaint proxies.

    ``orders`` must be enriched with payment and refund columns.
    """
    disputes = (
        refunds.where(contains_ignore_case("refund_status", DISPUTED))
        .selectExpr("order_id", "true AS disputed")
        .distinct()
    )
    user_totals = (
        orders.join(disputes, "order_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("placed"),
            count_if(is_order_cancelled()).alias("cancelled"),
            count("disputed").alias("disputed"),
            F.sum("success_attempts").alias("success_attempts"),
            F.sum("payment_attempts").alias("payment_attempts"),
            F.sum("net_amount").alias("net_amount"),
            F.sum("refund_flag").alias("refunded"),
        )
    )
    repeat_refund_users = expr(
        f"count(user_id) FILTER (WHERE refunded >= {STANDARD_RULES.refunded_orders})"
    )
    ratio_operands = {
        "cancellation_rate": (F.sum("cancelled"), F.sum("placed")),
        "payment_success_rate": (F.sum("success_attempts"), F.sum("payment_attempts")),
        "avg_order_value": (F.sum("net_amount"), F.sum("placed")),
        "repeat_refund_user_rate": (repeat_refund_users, count("user_id")),
        "dispute_rate": (F.sum("disputed"), F.sum("placed")),
    }
    rates = [
        coalesce_zero(safe_divide(*operands)).alias(name)
        for name, operands in ratio_operands.items()
    ]
    return (
        user_totals.agg(total("placed").alias("orders"), *rates)
        .withColumn("sessions", raw_sessions.agg(count_distinct("session_id")).scalar())
        .select(
            "sessions",
            "orders",
            coalesce_zero(safe_divide("orders", "sessions")).alias("conversion_rate"),
            *ratio_operands,
        )
    )


def conversion_funnel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel stage by week, channel and device, using their orders' furthest stage.

    ``sessions`` must hold the latest record per session, and ``orders`` must be enriched with outcome columns.
    """
    stage = (
        when(is_order_cancelled(), 1)
        .when(expr("delivered_flag = 0 OR rto_flag = 1"), 2)
        .when(expr("refund_flag = 1"), 3)
        .otherwise(4)
    )
    session_stages = orders.groupBy("session_id").agg(F.max(stage).alias("stage"))
    return (
        sessions.where("session_ts IS NOT NULL")
        .join(session_stages, "session_id", "left")
        .groupBy(
            week_start("session_ts").alias("week_start"),
            *(
                expr(f"coalesce(lower({name}), '{UNKNOWN}') AS {name}")
                for name in ("channel", "device")
            ),
        )
        .agg(
            count("*").alias("sessions"),
            *(
                expr(f"count_if(stage >= {stage_number}) AS {name}")
                for stage_number, name in enumerate(FUNNEL_STAGES, 1)
            ),
        )
        .withColumn("conversion_rate", safe_divide("ordered", "sessions"))
    )
