"""Full event timelines for the accounts that analysts need to investigate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, lit

from tillwatch.functions.text import strip
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_running_totals
from tillwatch.operators.unions import union_with_label
from tillwatch.risk.cleaning import get_latest_sessions, get_latest_users
from tillwatch.sources.scratch import materialize
from tillwatch.sources.shop import Shop

# Event type -> its id, timestamp, detail and optional amount columns. Key order breaks timestamp ties.
EVENT_COLUMNS = {
    "signup": ("user_id", "signup_ts", "device_id"),
    "session": ("session_id", "session_ts", "device_id"),
    "order": ("order_id", "order_ts", "recommended_action", "net_amount"),
    "payment": ("payment_id", "payment_ts", "payment_status", "amount"),
    "shipment": ("shipment_id", "shipment_ts", "shipment_status"),
    "refund": ("refund_id", "refund_ts", "refund_reason", "refund_amount"),
    "review": ("review_id", "reviewed_ts", "verdict"),
}


def _union_events(keys: list[str], **tables: DataFrame) -> DataFrame:
    def event_cols(event_type: str) -> list[Column]:
        aliases = ("event_id", "event_ts", "detail", "amount")
        return [
            col(source).alias(alias)
            for source, alias in zip(EVENT_COLUMNS[event_type], aliases)
        ]

    return union_with_label(
        "event_type",
        {name: df.select(*keys, *event_cols(name)) for name, df in tables.items()},
    )


def case_timelines(scored: DataFrame, shop: Shop) -> DataFrame:
    """Return all events for each user with an order in the High band, numbered chronologically by ``step``.

    Events with null timestamps sort last, and duplicate rows count as one event. Skewed users are split across tasks.
    """
    scored = materialize(
        scored.select("user_id", "risk_band", *EVENT_COLUMNS["order"]), "decisions"
    )
    high_risk_users = scored.where("risk_band = 'High'").select("user_id").distinct()
    orders = lookup(scored, high_risk_users, "user_id", "left_semi")
    user_events = _union_events(
        ["user_id"],
        signup=get_latest_users(shop.users),
        session=get_latest_sessions(shop.sessions),
    )
    outcome_events = _union_events(
        ["order_id"],
        payment=shop.payments,
        shipment=shop.shipments,
        refund=shop.refunds,
        review=shop.reviews,
    )
    events = (
        _union_events(["user_id", "order_id"], order=orders)
        .unionByName(
            lookup(user_events, high_risk_users, "user_id", "left_semi"),
            allowMissingColumns=True,
        )
        .unionByName(
            lookup(
                outcome_events,
                orders.select("order_id", "user_id"),
                "order_id",
                "inner",
            ).distinct()
        )
    )
    precedence = array_position(lit(list(EVENT_COLUMNS)), col("event_type"))
    events = events.withColumns(
        {"detail": strip("detail"), "precedence": precedence, "step": lit(1)}
    )
    sort_keys = [asc_nulls_last("event_ts"), "precedence", "event_id"]
    return with_running_totals(
        materialize(events, "events"), ["user_id"], sort_keys, ["step"]
    ).select(
        "user_id",
        "step",
        "event_type",
        "event_id",
        "event_ts",
        "order_id",
        "detail",
        "amount",
    )
