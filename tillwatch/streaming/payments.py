"""Streaming jobs that detect repeated payment failures and unpaid orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.detectors.payments import (
    PAYMENT_WINDOW_BEFORE,
    PAYMENT_WINDOW_AFTER,
    RAPID_FAILURE_WINDOW,
    find_first_alert_times,
    match_checkout_attempts,
    deduplicate_attempts,
)
from tillwatch.functions.text import contains_ignore_case
from tillwatch.operators.unions import union_all
from tillwatch.risk.cleaning import CASH_ON_DELIVERY
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.history import HistoryStore
from tillwatch.streaming.job import StreamJob, open_state_table

_PAYMENT_SCHEMA = "order_id bigint, payment_id bigint, payment_ts timestamp_ntz"
_CHECKOUT_SCHEMA = "order_id bigint, order_ts timestamp_ntz"
_CHECKOUT_KEY = ["order_id", "order_ts"]


class PaymentFailureAlerts(StreamJob):
    """Consumes the payment stream and maintains an alert for each order with three failures within ten minutes.

    Per-order aggregates are updated from each batch's new failures and the stored failures within ten minutes of them.
    """

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self._failures = HistoryStore(
            output, "failures", _PAYMENT_SCHEMA, ["payment_ts"]
        )
        stats_schema = "order_id bigint, alert_ts timestamp_ntz, first_failure_ts timestamp_ntz, failures bigint"
        self._tallies = open_state_table(
            output, "failure_tallies", ["order_id"], stats_schema
        )
        self._alerts = open_state_table(
            output, "payment_failure_alerts", ["order_id"], stats_schema
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        incoming_failures = self._failures.add(
            batch_id, deduplicate_attempts(rows).where("failed")
        )
        existing_failures = self._failures.near(
            batch_id,
            incoming_failures,
            ["payment_ts"],
            RAPID_FAILURE_WINDOW,
            RAPID_FAILURE_WINDOW,
        )
        new_failures = incoming_failures.join(existing_failures, "payment_id", "anti")
        partial_stats = [
            self._tallies.read(
                before=batch_id, matching=incoming_failures.select("order_id")
            ),
            new_failures.selectExpr(
                "order_id", "payment_ts AS first_failure_ts", "1 AS failures"
            ),
            find_first_alert_times(new_failures.unionByName(existing_failures)),
        ]
        agg_exprs = F.min("alert_ts"), F.min("first_failure_ts"), F.sum("failures")
        failure_stats = (
            union_all(partial_stats)
            .groupBy("order_id")
            .agg(*agg_exprs)
            .toDF(*self._tallies.schema.names)
        )
        self._alerts.commit(
            batch_id,
            self._tallies.commit(batch_id, failure_stats).where("alert_ts IS NOT NULL"),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def union_checkouts_and_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union prepaid checkouts from the order stream with the payment stream, as input for ``UnpaidOrders``."""
    prepaid_orders = orders.where(
        col("order_ts").isNotNull()
        & ~contains_ignore_case("payment_method", CASH_ON_DELIVERY)
    )
    return union_all([prepaid_orders.select(_CHECKOUT_KEY), payments])


class UnpaidOrders(StreamJob):
    """Tracks each prepaid checkout as unpaid until a matching successful payment arrives, however late.

    Each batch evaluates its incoming checkouts and re-evaluates stored checkouts that its payments may match.
    """

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self._checkouts = HistoryStore(
            output, "checkouts", _CHECKOUT_SCHEMA, ["order_ts"]
        )
        self._attempts = HistoryStore(
            output,
            "attempts",
            f"{_PAYMENT_SCHEMA}, failed boolean, succeeded boolean",
            ["payment_ts"],
        )
        unpaid_schema = f"{_CHECKOUT_SCHEMA}, attempts bigint, failed_attempts bigint, last_attempt_ts timestamp_ntz"
        self._held = open_state_table(
            output, "held_checkouts", _CHECKOUT_KEY, unpaid_schema
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        checkouts = self._checkouts.add(
            batch_id, rows.select(_CHECKOUT_KEY).dropna().distinct()
        )
        attempts = self._attempts.add(batch_id, deduplicate_attempts(rows))
        if batch_id:
            affected_checkouts = self._checkouts.near(
                batch_id,
                attempts,
                ["payment_ts"],
                before=PAYMENT_WINDOW_AFTER,
                after=PAYMENT_WINDOW_BEFORE,
            )
            checkouts = materialize(
                checkouts.unionByName(affected_checkouts).distinct(), "checkouts"
            )
            attempts = self._attempts.near(
                batch_id + 1,
                checkouts,
                ["order_ts"],
                before=PAYMENT_WINDOW_BEFORE,
                after=PAYMENT_WINDOW_AFTER,
            )
        unpaid_checkouts = materialize(
            match_checkout_attempts(checkouts, attempts).where("NOT paid"), "unpaid"
        )
        paid_checkouts = self._held.read(before=batch_id, matching=checkouts).join(
            unpaid_checkouts, _CHECKOUT_KEY, "anti"
        )
        self._held.commit(batch_id, unpaid_checkouts, deletes=paid_checkouts)

    def result(self) -> DataFrame:
        return self._held.read()
