"""Project each order week's ultimate loss with the chain-ladder method, since refunds and returns lag their orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, product

from tillwatch.functions.numbers import money_total, total
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.risk.cleaning import is_shipment_returned
from tillwatch.sources.scratch import materialize


def _lag_weeks(timestamp_col: str) -> Column:
    return expr(
        f"greatest(datediff(to_date({timestamp_col}), week_start) div 7, 0) AS lag"
    )


def build_loss_triangle(
    orders: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Aggregate the ``loss`` of cleaned orders by order week and ``lag`` in whole weeks, and add each week's age.

    Losses with a null or backdated timestamp get lag 0. The lag 0 row also holds the week's ``orders`` count.
    """
    orders = orders.where("week_start IS NOT NULL").select(
        "order_id", "week_start", "cod_flag", "net_amount"
    )
    returns = (
        shipments.where(is_shipment_returned())
        .groupBy("order_id")
        .agg(F.min("shipment_ts").alias("returned_ts"))
    )
    returned_cod_orders = orders.where("cod_flag = 1").join(returns, "order_id")
    order_refunds = lookup(refunds, orders, "order_id", "inner")
    event_dfs = [
        orders.selectExpr("week_start", "0L AS lag", "1 AS orders"),
        order_refunds.select(
            "week_start", _lag_weeks("refund_ts"), col("refund_amount").alias("loss")
        ),
        returned_cod_orders.select(
            "week_start", _lag_weeks("returned_ts"), col("net_amount").alias("loss")
        ),
    ]
    return (
        union_all(event_dfs)
        .groupBy("week_start", "lag")
        .agg(total("orders").alias("orders"), money_total("loss").alias("loss"))
        .withColumn(
            "age_weeks", expr("datediff(max(week_start) OVER (), week_start) div 7")
        )
    )


def project_losses(triangle: DataFrame) -> DataFrame:
    """Return each week's loss observed at its current age, its projected ultimate loss and its hindsight loss.

    The development factor for a lag is the cumulative loss through that lag divided by the cumulative loss before it,
    over weeks at least that old. It is 1 unless both are positive. Row counts here are bounded by weeks and lags.
    """
    triangle = materialize(triangle, "loss-triangle")
    is_observed = expr("lag <= age_weeks")
    weekly_losses = triangle.groupBy("week_start", "age_weeks").agg(
        F.sum("orders").alias("orders"),
        money_total("loss", where=is_observed).alias("known_loss"),
        money_total("loss").alias("hindsight_loss"),
    )
    # A loss contributes to the running total from its own lag through its week's age.
    development_factors = (
        triangle.where(is_observed)
        .selectExpr(
            "stack(2, lag, loss, loss, age_weeks + 1, -loss, NULL) AS (lag, change, fresh)"
        )
        .groupBy("lag")
        .agg(F.sum("change").alias("change"), total("fresh").alias("fresh"))
        .withColumn("so_far", expr("sum(change) OVER (ORDER BY lag)"))
        .where("so_far > 0 AND so_far > fresh")
        .selectExpr(
            "lag - 1 AS age_weeks", "double(so_far) / double(so_far - fresh) AS growth"
        )
    )
    cumulative_factor = coalesce(
        product("growth").over(Window.orderBy(desc("age_weeks"))), lit(1.0)
    )
    return (
        union_all([weekly_losses, development_factors])
        .withColumn("projected_loss", col("known_loss") * cumulative_factor)
        .where("week_start IS NOT NULL")
        .select(
            "week_start",
            "orders",
            "age_weeks",
            "known_loss",
            "projected_loss",
            "hindsight_loss",
        )
    )
