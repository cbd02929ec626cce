"""Design and analysis of the experiments that test each control."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import money_total, safe_divide, total
from tillwatch.functions.text import normalize_text
from tillwatch.functions.times import DAY, MICROSECOND, micros_between, month_start
from tillwatch.operators.adjustment import adjusted_effects
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.sources.literals import create_literal_df

ARMS = ("control", "treatment")
# Per-user outcome metrics, mapped to the SQL expression for each order's contribution.
OUTCOMES = {
    "orders": "1",
    "revenue": "net_amount",
    "bad_orders": "bad_outcome_flag",
    "loss": "loss_amount",
}

# The squared sum of the normal quantiles for two-sided 5% significance and 80% power.
POWER_FACTOR = Decimal("7.85")


@dataclass(frozen=True)
class Pilot:
    """A control under test, with the SQL predicate that selects its scored orders and its dashboard descriptions."""

    name: str
    condition: str
    control: str
    target_segment: str
    success_metrics: str


PILOTS = (
    Pilot(
        "coupon_limit",
        "coupon_used_flag = 1 AND coupon_device_reuse_flag = 1",
        "Limit each coupon per device and pincode",
        "Coupon orders from devices that several coupon users share",
        "Refund rate and share of orders with a coupon",
    ),
    Pilot(
        "new_user_otp",
        "new_user_plus_coupon = 1",
        "Ask for a one-time password",
        "New accounts that redeem a coupon",
        "Confirmed fraud, weighed against lost conversion",
    ),
    Pilot(
        "cod_confirmation",
        "cod_flag = 1 AND high_rto_pincode_flag = 1",
        "Confirm the address before shipping",
        "Cash-on-delivery orders to pincodes with many returns",
        "Return-to-origin rate and deliveries completed",
    ),
    Pilot(
        "manual_review",
        "risk_band = 'High'",
        "Have an analyst review the order",
        "Orders in the High band",
        "Loss prevented and share of reviews that confirm fraud",
    ),
)


def experiment_plan(spark: SparkSession) -> DataFrame:
    rows = [
        (pilot.control, pilot.target_segment, pilot.success_metrics) for pilot in PILOTS
    ]
    return create_literal_df(
        spark, rows, "control string, target_segment string, success_metrics string"
    )


def with_sample_size(
    targets: DataFrame, relative_fall: Decimal = Decimal("0.1")
) -> DataFrame:
    """Add the ``orders_per_arm`` and ``weeks_needed`` to detect a relative reduction in the bad outcome rate.

    Each input row holds the ``target_orders`` and ``bad_orders`` observed over a number of ``weeks``.
    The ``bad_orders`` and ``weeks`` columns are dropped from the result.
    """
    # With p = bad / orders and q = rate_ratio * p, the standard sample size factor * (p(1-p) + q(1-q)) / (p-q)^2 is a
    # quotient of two exact decimals, so floating-point error cannot affect its ceiling.
    rate_ratio = 1 - relative_fall
    dividend = f"({POWER_FACTOR * (1 + rate_ratio)} * target_orders - {POWER_FACTOR * (1 + rate_ratio**2)} * bad_orders)"
    divisor = f"({relative_fall**2} * nullif(bad_orders, 0))"
    return (
        targets.withColumn("baseline_rate", safe_divide("bad_orders", "target_orders"))
        .withColumn(
            "orders_per_arm",
            expr(f"{dividend} div {divisor} + int({dividend} % {divisor} > 0)"),
        )
        .withColumn(
            "weeks_needed",
            safe_divide(expr("2D * orders_per_arm * weeks"), "target_orders"),
        )
        .drop("bad_orders", "weeks")
    )


def compute_sample_sizes(
    scored: DataFrame, relative_fall: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute the orders per arm and weeks each pilot needs to detect a relative reduction in the bad outcome rate."""
    weekly_aggs, pilot_rows = [], []
    for pilot in PILOTS:
        for name, value_sql in {
            "orders": "1",
            "bad": "bad_outcome_flag",
            "loss": "loss_amount",
        }.items():
            weekly_aggs.append(
                expr(
                    f"sum({value_sql}) FILTER (WHERE {pilot.condition}) AS {pilot.name}_{name}"
                )
            )
        totals = (
            total(f"{pilot.name}_orders"),
            total(f"{pilot.name}_bad"),
            money_total(f"{pilot.name}_loss"),
        )
        pilot_rows.append((lit(pilot.name), *totals, count("*")))
    return (
        scored.where("week_start IS NOT NULL")
        .groupBy("week_start")
        .agg(*weekly_aggs)
        .select(
            stack_rows(
                ["pilot", "target_orders", "bad_orders", "loss_amount", "weeks"],
                pilot_rows,
            )
        )
        .transform(with_sample_size, relative_fall)
    )


def get_participants(assignments: DataFrame) -> DataFrame:
    """Return one row per pilot and user with their first assignment time, excluding users assigned to both arms."""
    return (
        assignments.withColumns(
            {"pilot": normalize_text("pilot"), "arm": normalize_text("arm")}
        )
        .where(col("arm").isin(*ARMS))
        .groupBy("pilot", "user_id")
        .agg(
            F.min("assigned_ts").alias("joined_ts"),
            *(expr(f"bool_or(arm = '{arm}') AS {arm}") for arm in ARMS),
        )
        .where("control != treatment")
    )


def filter_to_pilot_windows(
    df: DataFrame, ts_col: str, participants: DataFrame, duration: timedelta
) -> DataFrame:
    """Join each row to its user's pilots, keeping matches with ``ts_col`` in ``[joined_ts, joined_ts + duration)``."""
    in_window = (col(ts_col) >= col("joined_ts")) & (
        col(ts_col) < col("joined_ts") + lit(duration)
    )
    return lookup(df, participants, "user_id", "inner").where(in_window)


def compute_readout(
    assignments: DataFrame, orders: DataFrame, duration: timedelta = timedelta(days=28)
) -> DataFrame:
    """Compute each pilot's mean loss and orders per user by arm, and the loss prevented with its standard error."""
    participants = get_participants(assignments)
    activity = (
        filter_to_pilot_windows(orders, "order_ts", participants, duration)
        .groupBy("pilot", "user_id")
        .agg(expr("count(*) AS orders"), expr("double(sum(loss_amount)) AS loss"))
    )
    metrics = {
        "users": "count(*)",
        "loss": "avg(loss)",
        "orders": "avg(orders)",
        "variance": "var_samp(loss)",
    }
    arm_aggs = [
        expr(f"{metrics[name]} FILTER (WHERE {arm}) AS {arm}_{name}")
        for name in metrics
        for arm in ARMS
    ]
    return (
        participants.join(activity, ["pilot", "user_id"], "left")
        .fillna(0, ["orders", "loss"])
        .groupBy("pilot")
        .agg(*arm_aggs)
        .selectExpr(
            "* EXCEPT (control_variance, treatment_variance)",
            "control_loss - treatment_loss AS loss_prevented",
            "sqrt(try_divide(control_variance, control_users) + try_divide(treatment_variance, treatment_users))"
            " AS std_error",
        )
    )


def compute_adjusted_readout(
    assignments: DataFrame,
    orders: DataFrame,
    duration: timedelta = 28 * DAY,
    lookback: timedelta = 112 * DAY,
) -> DataFrame:
    """Compute each pilot's ``adjusted_effects`` on the ``OUTCOMES``, using the ``lookback`` pre-period as a covariate.

    Expects cleaned orders with their outcomes. Controls apply at checkout, so they cannot affect pre-period orders.
    Users with no orders in a period contribute 0, and orders with a null timestamp are excluded from both periods.
    """
    participants = get_participants(assignments)
    order_ts = col("order_ts")
    joined_ts = col("joined_ts")
    in_window = (order_ts >= joined_ts - lit(lookback)) & (
        order_ts < joined_ts + lit(duration)
    )
    activity = lookup(orders, participants, "user_id", "inner").where(in_window)
    periods = {"earlier": order_ts < joined_ts, "outcome": order_ts >= joined_ts}
    period_aggs = (
        total(when(in_period, expr(value_sql)))
        .cast("double")
        .alias(f"{period}_{metric}")
        for metric, value_sql in OUTCOMES.items()
        for period, in_period in periods.items()
    )
    metric_rows = [
        (lit(metric), *(f"{period}_{metric}" for period in periods))
        for metric in OUTCOMES
    ]
    return (
        union_all([participants, activity])
        .groupBy("pilot", "treatment", "user_id")
        .agg(*period_aggs)
        .select("pilot", "treatment", stack_rows(["metric", *periods], metric_rows))
        .transform(adjusted_effects, ["pilot", "metric"])
        .withColumnsRenamed({f"{arm}_units": f"{arm}_users" for arm in ARMS})
    )


def monthly_loss_prevented(
    assignments: DataFrame, orders: DataFrame, duration: timedelta = 28 * DAY
) -> DataFrame:
    """Compare treatment loss per pilot and month with a baseline derived from the control arm's loss per exposure day.

    Rows with a null ``pilot`` are shop-wide. They pool all pilots into one to avoid double-counting users.
    """
    participants = get_participants(union_all([assignments, assignments.drop("pilot")]))
    joined_ts = col("joined_ts")
    end_ts = col("joined_ts") + lit(duration)
    months = sequence(
        month_start(joined_ts),
        month_start(end_ts - lit(MICROSECOND)),
        expr("INTERVAL 1 MONTH"),
    )
    month_start_ts, next_month_ts = (
        add_months("month_start", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    micros = micros_between(
        greatest(joined_ts, month_start_ts), least(end_ts, next_month_ts)
    ).cast("decimal(18,0)")
    exposure = participants.withColumn("month_start", explode(months)).withColumn(
        "micros", micros
    )
    losses = filter_to_pilot_windows(
        orders, "order_ts", participants, duration
    ).withColumn("month_start", month_start("order_ts"))
    exposure_days = {
        arm: safe_divide(total(when(col(arm), col("micros"))), lit(DAY // MICROSECOND))
        for arm in ARMS
    }
    return (
        union_all(
            [exposure, losses.select("pilot", "month_start", *ARMS, "loss_amount")]
        )
        .groupBy("pilot", "month_start")
        .agg(
            *(exposure_days[arm].alias(f"{arm}_days") for arm in ARMS),
            money_total("loss_amount", where=col("control")).alias("control_loss"),
            money_total("loss_amount", where=col("treatment")).alias(
                "post_control_loss"
            ),
        )
        .withColumn(
            "baseline_loss",
            safe_divide(expr("control_loss * treatment_days"), "control_days"),
        )
        .withColumn("loss_prevented", expr("baseline_loss - post_control_loss"))
    )
