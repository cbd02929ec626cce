"""Detect suspicious payment behaviour: card testing, repeated failures and unpaid checkouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import money_total
from tillwatch.functions.times import MICROSECOND, time_bucket
from tillwatch.operators.bursts import assign_cells_to_bursts, filter_burst_events
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_totals_as_of
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.cleaning import is_payment_failed, is_payment_successful
from tillwatch.sources.scratch import materialize

RAPID_FAILURE_WINDOW = timedelta(minutes=10)
MIN_SUSPICIOUS_FAILURES = 3

# Time window around a checkout within which payments are attributed to it.
PAYMENT_WINDOW_BEFORE = timedelta(minutes=5)
PAYMENT_WINDOW_AFTER = timedelta(minutes=30)


def deduplicate_attempts(payments: DataFrame) -> DataFrame:
    """Return distinct payments that have an order ID and timestamp, with ``failed`` and ``succeeded`` flags."""
    status_flags = is_payment_failed().alias("failed"), is_payment_successful().alias(
        "succeeded"
    )
    valid_payments = payments.where("order_id IS NOT NULL AND payment_ts IS NOT NULL")
    return valid_payments.select(
        "order_id", "payment_id", "payment_ts", "amount", *status_flags
    ).distinct()


def card_testing_bursts(
    orders: DataFrame,
    payments: DataFrame,
    max_gap: timedelta = RAPID_FAILURE_WINDOW,
    min_failures: int = MIN_SUSPICIOUS_FAILURES,
) -> DataFrame:
    """Detect bursts of failed payments per user, across orders.

    ``got_through`` is true if a payment succeeded during the burst or within ``max_gap`` after it.
    """
    order_users = orders.select("order_id", "user_id").dropna()
    attempts = materialize(
        lookup(deduplicate_attempts(payments), order_users, "order_id", "inner"),
        "attempts",
    )
    failures = attempts.where("failed")
    burst_buckets = assign_cells_to_bursts(
        failures, ["user_id"], "payment_ts", max_gap
    ).where(f"burst_events >= {min_failures}")
    bursts = (
        filter_burst_events(failures, burst_buckets, ["user_id"], "payment_ts", max_gap)
        .groupBy("user_id", "burst_start", "burst_end")
        .agg(
            count("*").alias("failures"),
            count_distinct("order_id").alias("orders"),
            money_total("amount").alias("attempted_amount"),
        )
    )

    # The search window is at least one time bucket long, so it reaches a boundary of every bucket it overlaps. It is
    # therefore enough to check the first and last success in each bucket.
    successes = (
        attempts.where("succeeded")
        .groupBy("user_id", time_bucket("payment_ts", max_gap).alias("cell"))
        .agg(F.min("payment_ts").alias("first"), F.max("payment_ts").alias("last"))
    )
    window_bounds = col("burst_start"), col("burst_end") + lit(max_gap)
    has_success = col("first").between(*window_bounds) | col("last").between(
        *window_bounds
    )
    return (
        bursts.withColumn(
            "cell",
            explode(
                sequence(*(time_bucket(bound, max_gap) for bound in window_bounds))
            ),
        )
        .join(successes, ["user_id", "cell"], "left")
        .groupBy(*bursts.columns)
        .agg((count_if(has_success) > 0).alias("got_through"))
    )


def find_first_alert_times(
    failures: DataFrame,
    window_duration: timedelta = RAPID_FAILURE_WINDOW,
    min_failures: int = MIN_SUSPICIOUS_FAILURES,
) -> DataFrame:
    """Return the first time each order reached ``min_failures`` distinct failures within ``window_duration``."""
    # Any ``min_failures`` failures in one time bucket trigger the alert, so later ones in that bucket can be dropped.
    bucketed_failures = failures.withColumn(
        "cell", time_bucket("payment_ts", window_duration)
    )
    earliest_failures = top_n_per_group(
        bucketed_failures,
        ["order_id", "cell"],
        ["payment_ts"],
        min_failures,
        "failure_no",
    )
    run_start = lag("payment_ts", min_failures - 1).over(
        Window.partitionBy("order_id").orderBy("payment_ts")
    )
    return (
        earliest_failures.withColumn(
            "completes_run", col("payment_ts") <= run_start + lit(window_duration)
        )
        .where("completes_run")
        .groupBy("order_id")
        .agg(F.min("payment_ts").alias("alert_ts"))
    )


def match_checkout_attempts(
    checkouts: DataFrame,
    attempts: DataFrame,
    before: timedelta = PAYMENT_WINDOW_BEFORE,
    after: timedelta = PAYMENT_WINDOW_AFTER,
) -> DataFrame:
    """Aggregate the payment attempts in the time window around each distinct ``order_id`` and ``order_ts``.

    ``attempts`` is the output of ``deduplicate_attempts``. ``paid`` is true if any attempt in the window succeeded.
    """
    signed_bounds = [
        (col("order_ts") - lit(before + MICROSECOND), lit(-1)),
        (col("order_ts") + lit(after), lit(1)),
    ]
    probes = checkouts.select(
        "order_id", "order_ts", stack_rows(["at", "sign"], signed_bounds)
    )
    events = attempts.selectExpr(
        "order_id",
        "payment_id",
        "payment_ts",
        "payment_ts AS at",
        "1 AS tried",
        "int(failed) AS failed",
        "int(succeeded) AS succeeded",
    )
    return (
        with_totals_as_of(
            probes,
            events,
            ["order_id"],
            sums=["tried", "failed", "succeeded"],
            maxima=["payment_ts"],
        )
        .groupBy("order_id", "order_ts")
        .agg(
            expr("sum(sign * tried) AS attempts"),
            expr("sum(sign * failed) AS failed_attempts"),
            expr("if(sum(sign * tried) > 0, max(payment_ts), NULL) AS last_attempt_ts"),
            expr("sum(sign * succeeded) > 0 AS paid"),
        )
    )
