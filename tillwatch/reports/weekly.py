"""Weekly and monthly metrics. Refunds and returns are attributed to the period in which the order was placed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, to_date, trunc

from tillwatch.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    multiply_by_share,
    safe_divide,
    rounded_ratio,
)
from tillwatch.rules import BANDS, FLAG_THRESHOLD, SAVED_SHARE


def band_count_aggs() -> list[Column]:
    """Return aggregate expressions for ``low_orders``, ``medium_orders`` and ``high_orders``."""
    return [
        expr(f"count_if(risk_band = '{band}') AS {band.lower()}_orders")
        for band in BANDS
    ]


def _mean_discount_pct() -> Column:
    """Return the exact mean discount percentage, rounded half to even to 2 decimal places.

    Ratios are computed to 20 decimal places. Rounding their mean to 18 removes the division error, so exact ties are
    detected. Falls back to the floating-point mean only when extreme amounts overflow the sum.
    """
    mean_ratio_sql = (
        "try_sum(greatest(try_divide(discount_amount, gross_amount), 0)) / count(*)"
    )
    return expr(
        f"coalesce(double(bround(round({mean_ratio_sql}, 18), 4) * 100), avg(discount_pct))"
    )


def aggregate_user_weeks(scored: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, refunds, coupon use, returns and mean risk per user for each week with orders."""
    return (
        scored.where("user_id IS NOT NULL AND week_start IS NOT NULL")
        .groupBy("user_id", "week_start")
        .agg(
            count("*").alias("orders_count"),
            money_total("net_amount").alias("net_revenue"),
            F.sum("refund_flag").alias("refunds_count"),
            money_total("refund_amount").alias("refund_amount"),
            F.sum("coupon_used_flag").alias("coupon_orders_count"),
            _mean_discount_pct().alias("avg_discount_pct"),
            F.sum("cod_flag").alias("cod_orders_count"),
            F.sum("rto_flag").alias("rto_count"),
            F.sum("failed_attempts").alias("payment_failures_count"),
            rounded_ratio(F.sum("risk_score"), count("*"), 1).alias("risk_score_avg"),
        )
    )


def compute_weekly_kpis(user_weeks: DataFrame) -> DataFrame:
    """Compute weekly KPIs from the output of ``aggregate_user_weeks``. ``avg_risk`` weights all users equally."""
    return (
        user_weeks.groupBy("week_start")
        .agg(
            F.sum("orders_count").alias("orders"),
            money_total("net_revenue").alias("net_revenue"),
            F.sum("refunds_count").alias("refunds"),
            money_total("refund_amount").alias("refund_amount"),
            F.sum("rto_count").alias("rto"),
            F.sum("coupon_orders_count").alias("coupon_orders"),
            F.sum("payment_failures_count").alias("payment_failures"),
            expr("sum(rint(risk_score_avg * 10)) / (10 * count(*))").alias("avg_risk"),
        )
        .withColumn("refund_rate", rounded_ratio("refunds", "orders", 4))
        .withColumn("rto_rate", rounded_ratio("rto", "orders", 4))
    )


def compute_weekly_trends(scored: DataFrame) -> DataFrame:
    """Compute gap-filled weekly rates and counts with week-over-week changes, including guest orders."""
    weeks = (
        scored.where("week_start IS NOT NULL")
        .groupBy("week_start")
        .agg(
            count("*").alias("orders"),
            money_total("refund_amount").alias("refund_amount"),
            avg("refund_flag").alias("refund_rate"),
            expr("avg(rto_flag) FILTER (WHERE cod_flag = 1)").alias("cod_rto_rate"),
            avg("coupon_used_flag").alias("coupon_rate"),
            avg("discount_pct").alias("avg_discount_pct"),
            safe_divide(F.sum("failed_attempts"), F.sum("payment_attempts")).alias(
                "payment_failure_rate"
            ),
            count_if(col("risk_score") >= FLAG_THRESHOLD).alias("suspicious_orders"),
            *band_count_aggs(),
        )
    )
    rate_cols = (
        "refund_rate",
        "cod_rto_rate",
        "coupon_rate",
        "avg_discount_pct",
        "payment_failure_rate",
    )

    def weekly_change(name: str) -> Column:
        return expr(f"{name} - lag({name}) OVER (ORDER BY week_start)")

    # The unpartitioned windows see only one row per week. Explode each row to fill in the missing weeks after it.
    return (
        weeks.withColumn(
            "until",
            expr(
                "coalesce(lead(week_start) OVER (ORDER BY week_start) - 7, week_start)"
            ),
        )
        .withColumn(
            "days_later", expr("explode(sequence(0, datediff(until, week_start), 7))")
        )
        .selectExpr(
            "week_start + days_later AS week_start",
            *(
                f"if(days_later = 0, {name}, {'NULL' if name in rate_cols else 0}) AS {name}"
                for name in weeks.columns[1:]
            ),
        )
        .withColumn(
            "refund_amount_change",
            weekly_change("refund_amount").cast(MONEY_TOTAL_TYPE),
        )
        .withColumns(
            {
                f"{name}_change": weekly_change(name)
                for name in (*rate_cols, "suspicious_orders")
            }
        )
    )


def compute_monthly_loss(orders: DataFrame) -> DataFrame:
    """Compute monthly loss from refunds and returned cash-on-delivery orders, and how much controls could prevent."""
    return (
        orders.where("order_ts IS NOT NULL")
        .groupBy(trunc(to_date("order_ts"), "month").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            money_total("net_amount").alias("net_revenue"),
            money_total("refund_amount").alias("refund_loss"),
            money_total(
                "net_amount", where=expr("cod_flag = 1 AND rto_flag = 1")
            ).alias("cod_rto_loss"),
            money_total("loss_amount").alias("loss_amount"),
        )
        .withColumn("loss_rate", safe_divide("loss_amount", "net_revenue"))
        .withColumn(
            "preventable_loss",
            multiply_by_share("loss_amount", SAVED_SHARE).cast("double"),
        )
    )
