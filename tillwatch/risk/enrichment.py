"""Enrich orders with basket, payment, outcome, account and session data.

Child tables are aggregated to one row per order before joining. This avoids join fan-out, lets an order with millions
of child rows be reduced map-side, and allows all these joins to share one partitioning.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, to_flag, coalesce_zero
from tillwatch.functions.text import strip
from tillwatch.functions.times import DAY, periods_between
from tillwatch.operators.joins import lookup, lookup_even, lookup_with_suffix
from tillwatch.operators.sieve import apply_bloom_filter
from tillwatch.operators.versions import ARRIVAL_COLUMNS
from tillwatch.risk import cleaning
from tillwatch.risk.cleaning import UNKNOWN
from tillwatch.sources.catalog import parse_product_listings
from tillwatch.sources.schemas import is_source_column
from tillwatch.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

UNKNOWN_AGE_DAYS = 9999

# Skew threshold: a session with more orders than this is too large for one task.
_HOT_SESSION_ORDERS = 100_000
# Skew threshold: an order with more lines than this is too large for one task.
_HOT_ORDER_LINES = 100_000


def categorize_order_lines(items: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Explode order lines by product category, defaulting to 'unknown'. ``listing`` is the 0-based category index."""
    # The set is bounded by the shop's number of categories. Sorting keeps the indexes deterministic across retries.
    categories_agg = expr("sort_array(collect_set(category)) AS categories")
    categories = (
        parse_product_listings(product_docs).groupBy("product_id").agg(categories_agg)
    )
    lines = items.select(
        "order_id",
        strip("product_id").alias("product_id"),
        expr("coalesce(qty, 1) AS qty"),
    )
    return (
        lookup(lines, categories, "product_id")
        .selectExpr(
            "order_id",
            "product_id",
            "qty",
            "posexplode_outer(categories) AS (listing, category)",
        )
        .withColumns(
            {
                "listing": coalesce_zero("listing"),
                "category": expr(f"coalesce(lower(category), '{UNKNOWN}')"),
            }
        )
    )


def has_skewed_order(items: DataFrame) -> bool:
    """Return whether any order has too many lines for one task."""
    return (
        items.groupBy("order_id").count().agg(coalesce_zero(F.max("count"))).first()[0]
        > _HOT_ORDER_LINES
    )


def with_baskets(
    orders: DataFrame, items: DataFrame, product_docs: DataFrame, even: bool = False
) -> DataFrame:
    """Add ``item_count`` (distinct products), ``total_qty`` and ``top_category`` (by quantity, then name).

    Set ``even`` when no order is skewed, to repartition lines by order once instead of aggregating in three shuffles.
    """
    lines = categorize_order_lines(items, product_docs)
    baskets = (
        (lines.repartition("order_id") if even else lines)
        .groupBy("order_id", "category")
        .agg(
            expr("sum(qty) AS qty"),
            expr("count(DISTINCT if(listing = 0, product_id, NULL)) AS products"),
        )
        .groupBy("order_id")
        .agg(
            expr("sum(products) AS item_count"),
            expr("sum(qty) AS total_qty"),
            expr("min(struct(-qty, category)).category AS top_category"),
        )
    )
    return orders.join(baskets, "order_id", "left").fillna(
        {"item_count": 0, "total_qty": 0, "top_category": UNKNOWN}
    )


def attempt_counts(payments: DataFrame) -> DataFrame:
    """Count ``payment_attempts``, ``failed_attempts`` and ``success_attempts`` per order."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_attempts"),
        count_if(cleaning.is_payment_failed()).alias("failed_attempts"),
        count_if(cleaning.is_payment_successful()).alias("success_attempts"),
    )


def with_attempt_counts(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    return orders.join(attempts, "order_id", "left").fillna(0, attempts.columns[1:])


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the ``attempt_counts`` columns, defaulting to 0 for orders without payments."""
    return with_attempt_counts(orders, attempt_counts(payments))


def with_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add ``refund_amount``, net of reversals, and ``refund_flag``, set when that amount is positive."""
    refund_totals = refunds.groupBy("order_id").agg(
        expr("sum(refund_amount) AS refund_amount")
    )
    return orders.join(refund_totals, "order_id", "left").withColumns(
        {
            "refund_amount": coalesce_zero("refund_amount"),
            "refund_flag": expr("if(refund_amount > 0, 1, 0)"),
        }
    )


def with_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``rto_flag`` (returned to origin) and ``delivered_flag``, each set if any shipment has that status."""
    shipment_flags = shipments.groupBy("order_id").agg(
        F.max(to_flag(cleaning.is_shipment_returned())).alias("rto_flag"),
        F.max(to_flag(cleaning.is_shipment_delivered())).alias("delivered_flag"),
    )
    return orders.join(shipment_flags, "order_id", "left").fillna(
        0, ["rto_flag", "delivered_flag"]
    )


def with_outcomes(
    orders: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add refund and shipment columns, ``bad_outcome_flag`` and ``loss_amount`` (refunds plus returned COD value)."""
    return with_shipments(with_refunds(orders, refunds), shipments).selectExpr(
        "*",
        f"CAST(refund_amount + if(cod_flag = 1 AND rto_flag = 1, net_amount, 0) AS {MONEY_TOTAL_TYPE}) AS loss_amount",
        "greatest(refund_flag, rto_flag) AS bad_outcome_flag",
    )


def with_account_columns(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Join the latest version of the buyer's account, including its ``device_id``.

    A null device id becomes 'unknown', unless the shop does not record devices at all, in which case it stays null.
    """
    has_devices = is_source_column(users, "device_id") or is_source_column(
        orders, "device_id"
    )
    accounts = cleaning.get_latest_users(users).drop(*ARRIVAL_COLUMNS)
    device_id = coalesce("device_id", lit(UNKNOWN if has_devices else None))
    return lookup_with_suffix(orders, accounts, "user_id", "_user").withColumn(
        "device_id", device_id
    )


def with_account_age(orders: DataFrame) -> DataFrame:
    """Add ``days_since_signup`` to orders that already have account columns."""
    age_days = coalesce(
        periods_between("signup_ts", "order_ts", DAY), lit(UNKNOWN_AGE_DAYS)
    )
    return orders.withColumn("days_since_signup", age_days)


def with_accounts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Join the latest version of the buyer's account, including its ``device_id``, and add ``days_since_signup``."""
    return with_account_age(with_account_columns(orders, users))


def with_sessions(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join the session in which each order was placed, suffixing its user and device ids with ``_session``."""
    order_counts = orders.where("session_id IS NOT NULL").groupBy("session_id").count()
    order_counts = materialize(
        order_counts, "ordering-sessions", **COMPACT_PARQUET_OPTIONS
    )
    num_sessions, max_orders = order_counts.agg(
        count("*"), coalesce_zero(F.max("count"))
    ).first()
    # Most sessions have no orders. The Bloom filter drops nearly all of those before the shuffle.
    latest_sessions = cleaning.get_latest_sessions(
        apply_bloom_filter(sessions, order_counts.select("session_id"), num_sessions)
    )
    latest_sessions = latest_sessions.withColumnsRenamed(
        {"user_id": "user_id_session", "device_id": "device_id_session"}
    )
    join_fn = (
        lookup
        if max_orders > _HOT_SESSION_ORDERS
        else partial(lookup_even, row_id="order_id")
    )
    return lookup_with_suffix(
        orders,
        latest_sessions.drop(*ARRIVAL_COLUMNS),
        "session_id",
        "_session",
        join_fn,
    )


def with_coupons(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add ``coupon_discount_pct``. A code with two percentages duplicates its orders, which validation catches."""
    return lookup(orders, cleaning.build_coupon_dimension(coupons), "coupon_id")
