"""Velocity features: user and device activity in the lookback window before each order.

Joining orders to sessions would be quadratic on a busy device. Instead, each count is the difference between the
running totals at the two ends of the order's window. For distinct counts, the sessions of each entity and partner (a
user's device, or a device's user) are merged into intervals with no gap longer than the window. A window then overlaps
at most one interval per partner, so its distinct partner count is the number of intervals that began by its end, minus
those that ended before its start.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.times import DAY, MICROSECOND, time_bucket
from tillwatch.operators.bursts import find_burst_boundaries
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_totals_as_of
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import materialize

_ENTITY_KEYS = ("entity", "by_device")


def _explode_user_and_device() -> Column:
    """Explode each row into two: one keyed by user with the device as ``partner``, and one the other way around."""
    user = col("user_id").cast("string")
    device = col("device_id")
    return stack_rows(
        [*_ENTITY_KEYS, "partner"],
        [(user, lit(False), device), (device, lit(True), user)],
    )


def _get_order_entities(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    timed_orders = orders.where("order_ts IS NOT NULL").select(
        "order_id", "user_id", "session_id", "order_ts"
    )
    joined = lookup(
        timed_orders, sessions.select("session_id", "device_id"), "session_id"
    )
    # No session has the entity '', so an order with a missing user or device gets zero counts for that entity.
    return (
        joined.select("order_id", "order_ts", _explode_user_and_device())
        .drop("partner")
        .fillna({"entity": ""})
    )


def _filter_sessions_near_orders(
    order_entities: DataFrame, sessions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Explode sessions by user and device, pruning the many that are too far from any of their entity's orders."""
    bucket = time_bucket("order_ts", lookback)
    order_keys = order_entities.select(
        *_ENTITY_KEYS, explode(array(bucket - 1, bucket)).alias("cell")
    ).distinct()
    visits = sessions.select(
        "session_id",
        "at",
        time_bucket("at", lookback).alias("cell"),
        _explode_user_and_device(),
    )
    return lookup(visits, order_keys, [*_ENTITY_KEYS, "cell"], "left_semi").drop("cell")


def _get_interval_boundaries(visits: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the boundary timestamps of each partner's activity intervals, flagged as ``began``, ``ended`` or both."""
    return (
        find_burst_boundaries(
            visits.where("partner IS NOT NULL"),
            [*_ENTITY_KEYS, "partner"],
            "at",
            lookback,
        )
        .withColumn("at", expr("explode(array_distinct(array(first, last)))"))
        .withColumn("began", expr("int(opens_burst AND at = first)"))
        .withColumn("ended", expr("int(closes_burst AND at = last)"))
        .where("began + ended > 0")
        .select(*_ENTITY_KEYS, "partner", "at", "began", "ended")
    )


def pre_order_activity(
    orders: DataFrame, sessions: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Compute exact activity counts over the lookback window of each cleaned order that has a timestamp.

    The counts are the user's sessions and distinct devices, and the device's sessions and distinct users.
    """
    sessions = sessions.selectExpr(
        "session_id",
        "user_id",
        "session_ts AS at",
        "nullif(device_id, '') AS device_id",
    )
    sessions = materialize(sessions, "sessions")
    order_entities = materialize(
        _get_order_entities(orders, sessions), "order-entities"
    )
    visits = materialize(
        _filter_sessions_near_orders(order_entities, sessions, lookback), "visits"
    )

    events = union_all(
        [
            visits.withColumn("visits", lit(1)),
            _get_interval_boundaries(visits, lookback),
        ]
    )
    window_bounds = [
        (col("order_ts") - lit(lookback + MICROSECOND), lit(False)),
        ("order_ts", lit(True)),
    ]
    probes = order_entities.select(
        "order_id", *_ENTITY_KEYS, stack_rows(["at", "closes"], window_bounds)
    )
    visit_count = "sum(if(closes, visits, -visits))"
    partner_count = "sum(if(closes, began, -ended))"
    return (
        with_totals_as_of(probes, events, _ENTITY_KEYS, ["visits", "began", "ended"])
        .groupBy("order_id")
        .agg(
            expr(f"{visit_count} FILTER (WHERE NOT by_device) AS user_sessions"),
            expr(f"{partner_count} FILTER (WHERE NOT by_device) AS user_devices"),
            expr(f"{visit_count} FILTER (WHERE by_device) AS device_sessions"),
            expr(f"{partner_count} FILTER (WHERE by_device) AS device_users"),
        )
    )
