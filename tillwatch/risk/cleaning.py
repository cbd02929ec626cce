"""Per-table cleaning of raw data: deduplication, text normalisation and status flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from tillwatch.functions.numbers import coalesce_zero
from tillwatch.functions.text import normalize_text, contains_ignore_case, strip
from tillwatch.functions.times import week_start
from tillwatch.operators.versions import first_per_group, keep_latest_version

UNKNOWN = "unknown"
NO_COUPON = "none"

# Substrings used to classify a status or payment method, matched anywhere in the value.
FAILED = "fail"
SUCCEEDED = "success"
RETURNED = "rto"
DELIVERED = "deliver"
CASH_ON_DELIVERY = "cod"
CANCELLED = "cancel"
DISPUTED = "disput"

AMOUNT_COLUMNS = ("gross_amount", "discount_amount", "net_amount")


def is_known(col_name: str) -> Column:
    """Return whether a cleaned device id or pincode is neither missing nor blank."""
    return ~col(col_name).isin(UNKNOWN, "")


def is_payment_failed() -> Column:
    return contains_ignore_case("payment_status", FAILED)


def is_payment_successful() -> Column:
    return contains_ignore_case("payment_status", SUCCEEDED)


def is_shipment_returned() -> Column:
    return contains_ignore_case("shipment_status", RETURNED)


def is_shipment_delivered() -> Column:
    return contains_ignore_case("shipment_status", DELIVERED)


def is_order_cancelled() -> Column:
    return contains_ignore_case("order_status", CANCELLED)


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Fill nulls, normalise values and add row-level derived columns to orders."""
    normalized = {
        **{amount: coalesce_zero(amount) for amount in AMOUNT_COLUMNS},
        "payment_method": normalize_text("payment_method", UNKNOWN),
        "coupon_id": normalize_text("coupon_id", NO_COUPON),
        "shipping_city": normalize_text("shipping_city", UNKNOWN),
        "shipping_pincode": coalesce(strip("shipping_pincode"), lit(UNKNOWN)),
        "order_status": strip("order_status"),
        "delivery_note": strip("delivery_note"),
    }
    derived = {
        "week_start": week_start("order_ts"),
        # Scale both operands to integers so only the division rounds, and a discount exactly at a threshold meets it.
        "discount_pct": expr(
            "greatest(0D, try_divide(double(discount_amount * 10000), double(gross_amount * 100)))"
        ),
        "coupon_used_flag": expr(f"int(coupon_id != '{NO_COUPON}')"),
        "cod_flag": expr(f"int(contains(payment_method, '{CASH_ON_DELIVERY}'))"),
    }
    return orders.withColumns(normalized).withColumns(derived)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest version and normalise them."""
    return normalize_orders(keep_latest_version(orders, "order_id", "order_ts"))


def get_latest_users(users: DataFrame) -> DataFrame:
    """Return the latest version of each account, with whitespace stripped from its text columns."""
    stripped = {name: strip(name) for name in ("home_pincode", "device_id")}
    return keep_latest_version(users, "user_id", "signup_ts").withColumns(stripped)


def get_latest_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest version of each session, with whitespace stripped from its text columns."""
    stripped = {
        name: strip(name) for name in ("channel", "device", "device_id", "landing_page")
    }
    return keep_latest_version(sessions, "session_id", "session_ts").withColumns(
        stripped
    )


def build_coupon_dimension(coupons: DataFrame) -> DataFrame:
    """Return the distinct pairs of normalised coupon code and discount percentage."""
    code = normalize_text("coupon_id", NO_COUPON).alias("coupon_id")
    return coupons.select(
        code, col("discount_pct").alias("coupon_discount_pct")
    ).distinct()


def build_order_labels(reviews: DataFrame, weekly: bool = False) -> DataFrame:
    """Return each reviewed order's latest conclusive verdict as ``label`` (1 = fraud, 0 = legit), with its timestamp.

    With ``weekly``, return one label per order and review week, so that later reviews don't change past weeks.
    """
    label = when(normalize_text("verdict") == "fraud", 1).when(
        normalize_text("verdict") == "legit", 0
    )
    labelled_reviews = reviews.withColumn("label", label).where("label IS NOT NULL")
    keys = ["order_id", week_start("reviewed_ts")] if weekly else ["order_id"]
    latest = first_per_group(
        labelled_reviews, keys, [desc("reviewed_ts"), desc("review_id")]
    )
    return latest.select("order_id", "label", "reviewed_ts")
