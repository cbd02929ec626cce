"""Reports on loss timing, loss concentration, review coverage and score drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    hour,
    lit,
    to_date,
    unix_date,
    weekday,
)

from tillwatch.functions.columns import ColumnOrName, stack_rows
from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, money_total, safe_divide
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_running_totals
from tillwatch.reports.queue import review_sort_order
from tillwatch.risk.cleaning import is_known
from tillwatch.sources.scratch import materialize

# Conventional population stability index (PSI) threshold for a distribution shift.
PSI_DRIFT_THRESHOLD = 0.1

_SCORE_BINS = 10
# 99th percentile of the chi-squared distribution with nine degrees of freedom. Under sampling noise alone, PSI
# approximately follows this distribution scaled by (1/n + 1/m), where n and m are the two sample sizes.
_CHI2_CRITICAL_VALUE = 21.67


def build_risk_heatmap(scored: DataFrame) -> DataFrame:
    """Aggregate orders, risk and loss by weekday (1 is Monday) and hour, for scheduling analyst shifts."""
    return (
        scored.where("order_ts IS NOT NULL")
        .groupBy(
            (weekday(to_date("order_ts")) + 1).alias("weekday"),
            hour("order_ts").alias("hour"),
        )
        .agg(
            count("*").alias("orders"),
            avg("risk_score").alias("avg_risk"),
            expr("count_if(risk_band = 'High')").alias("high_orders"),
            money_total("loss_amount").alias("loss_amount"),
        )
    )


def _aggregate_top_percents(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute the row count (``size``) and column sums over the top ``percent`` of each key's rows.

    The row count is rounded up. Totals over all of the key's rows have the prefix ``all_``.
    """
    totals = df.groupBy(key).agg(
        count("*").alias("all_size"),
        *(F.sum(name).alias(f"all_{name}") for name in sum_cols),
    )
    return (
        lookup(
            with_running_totals(
                df.withColumn("size", lit(1)), [key], order_by, ["size", *sum_cols]
            ),
            totals,
            key,
        )
        .withColumn("percent", explode(lit(list(percents))))
        .where("size = (all_size * percent + 99) div 100")
    )


def loss_concentration(
    orders: DataFrame, percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute the order and loss shares of the top ``percents`` of known users, devices and pincodes by loss.

    Blocking a few entities is worthwhile when their loss share far exceeds their order share. ``orders`` must be
    enriched with account and outcome columns.
    """
    entity_cols = {
        "user": col("user_id").cast("string"),
        "device": "device_id",
        "pincode": "shipping_pincode",
    }
    stacked_entities = stack_rows(
        ["entity_type", "entity"],
        [(lit(kind), column) for kind, column in entity_cols.items()],
    )
    losses = (
        orders.select("loss_amount", stacked_entities)
        .where(is_known("entity"))
        .groupBy("entity_type", "entity")
        .agg(count("*").alias("orders"), money_total("loss_amount").alias("loss"))
    )
    order_by = [desc("loss"), "entity"]
    return _aggregate_top_percents(
        materialize(losses, "losses"),
        "entity_type",
        order_by,
        ["orders", "loss"],
        percents,
    ).select(
        "entity_type",
        col("percent").alias("top_percent"),
        col("size").alias("entities"),
        col("loss").cast(MONEY_TOTAL_TYPE).alias("loss_amount"),
        safe_divide("loss", "all_loss").alias("loss_share"),
        safe_divide("orders", "all_orders").alias("order_share"),
    )


def capacity_scenarios(
    scored: DataFrame, percents: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Estimate the bad orders and loss caught by reviewing only the top ``percents`` of each day's queue.

    Pass point-in-time scores, since hindsight scores leak the outcomes being evaluated.
    """
    outcome_exprs = ("bad_outcome_flag AS bad", "loss_amount AS loss")
    orders = scored.where("order_ts IS NOT NULL")
    orders = orders.selectExpr(
        "to_date(order_ts) AS day",
        "risk_score",
        "net_amount",
        "order_id",
        *outcome_exprs,
    )
    return (
        _aggregate_top_percents(
            materialize(orders, "daily-queues"),
            "day",
            review_sort_order(),
            ["bad", "loss"],
            percents,
        )
        .groupBy(col("percent").alias("reviewed_percent"))
        .agg(
            F.sum("size").alias("reviews"),
            F.max("size").alias("peak_daily_reviews"),
            avg("risk_score").alias("avg_cut_off_score"),
            F.sum("bad").alias("bad_orders_caught"),
            safe_divide(F.sum("bad"), F.sum("size")).alias("hit_rate"),
            money_total("loss").alias("loss_caught"),
            safe_divide(F.sum("loss"), F.sum("all_loss")).alias("loss_share"),
        )
    )


def score_drift(scored: DataFrame, baseline_weeks: int = 4) -> DataFrame:
    """Compute each week's population stability index (PSI) against the preceding weeks, using ten-point score bins.

    A spike indicates a new attack or a broken input. Bin counts are smoothed by adding 0.5 so that empty bins keep the
    PSI finite. A week is flagged as ``drifted`` if all its ``baseline_weeks`` had orders and its PSI reaches
    ``drift_threshold``, which is higher for small samples.
    """
    bin_cols = [f"bin_{i}" for i in range(_SCORE_BINS)]
    bin_count_exprs = [
        f"count_if(least(risk_score div 10, {_SCORE_BINS - 1}) = {i}) AS {name}"
        for i, name in enumerate(bin_cols)
    ]
    # An unpartitioned window is safe here because there is only one row per calendar week.
    baseline_window = Window.orderBy(unix_date("week_start")).rangeBetween(
        -7 * baseline_weeks, -1
    )
    noise_threshold = f"{_CHI2_CRITICAL_VALUE}D * (1 / orders + 1 / baseline_orders)"

    def build_psi_term(bin_col: str) -> str:
        actual, expected = (
            f"(({prefix}{bin_col} + 0.5D) / ({prefix}orders + {_SCORE_BINS / 2}D))"
            for prefix in ("", "baseline_")
        )
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    return (
        scored.where("week_start IS NOT NULL")
        .groupBy("week_start")
        .agg(
            count("*").alias("orders"),
            avg("risk_score").alias("avg_risk"),
            *map(expr, bin_count_exprs),
        )
        .withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in ("orders", *bin_cols)
            }
        )
        .withColumn("stability_index", expr(" + ".join(map(build_psi_term, bin_cols))))
        .select(
            "week_start", "orders", "avg_risk", "baseline_orders", "stability_index"
        )
        .withColumn("baseline_weeks", count("*").over(baseline_window))
        .withColumn(
            "drift_threshold",
            expr(f"greatest({PSI_DRIFT_THRESHOLD}D, {noise_threshold})"),
        )
        .withColumn(
            "drifted",
            expr(
                f"baseline_weeks = {baseline_weeks} AND stability_index >= drift_threshold"
            ),
        )
    )
