"""Schemas of the shop's tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "shop_users": """
        user_id bigint, signup_ts timestamp_ntz, home_pincode string, city_tier int, device_id string,
        ingested_at timestamp_ntz""",
    "shop_sessions": """
        session_id bigint, user_id bigint, session_ts timestamp_ntz, channel string, device string, device_id string,
        landing_page string, ingested_at timestamp_ntz""",
    "shop_orders": """
        order_id bigint, user_id bigint, session_id bigint, order_ts timestamp_ntz, gross_amount decimal(18,2),
        discount_amount decimal(18,2), net_amount decimal(18,2), payment_method string, coupon_id string,
        shipping_city string, shipping_pincode string, order_status string, delivery_note string,
        ingested_at timestamp_ntz""",
    "order_items": "order_id bigint, product_id string, qty int, unit_price decimal(18,2)",
    "payments": """
        payment_id bigint, order_id bigint, payment_ts timestamp_ntz, payment_status string, amount decimal(18,2),
        ingested_at timestamp_ntz""",
    "shipments": """
        shipment_id bigint, order_id bigint, shipment_ts timestamp_ntz, shipment_status string,
        ingested_at timestamp_ntz""",
    "refunds": """
        refund_id bigint, order_id bigint, refund_ts timestamp_ntz, refund_amount decimal(18,2), refund_reason string,
        refund_status string, ingested_at timestamp_ntz""",
    "coupons": """
        coupon_id string, coupon_type string, discount_value decimal(18,2), max_discount decimal(18,2),
        min_cart_value decimal(18,2), new_user_only int, allowed_category string, start_date date, end_date date,
        discount_pct double""",
    "product_docs": "doc_id bigint, body string",
    "order_files": "file_id bigint, file_name string, csv_text string",
    "case_reviews": "review_id bigint, order_id bigint, reviewed_ts timestamp_ntz, verdict string, note string",
    "pilot_assignments": "user_id bigint, pilot string, arm string, assigned_ts timestamp_ntz",
}

# Metadata that marks a column as missing from the source files.
ADDED_COLUMN_METADATA = {"absent_from_files": True}


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def is_source_column(df: DataFrame, column: str) -> bool:
    """Return whether a column came from the source files, rather than being added with a default value."""
    return column in df.columns and df.schema[column].metadata != ADDED_COLUMN_METADATA
