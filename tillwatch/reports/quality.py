"""Data quality reports on defects in the raw tables and their impact on the order fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower

from tillwatch.functions.columns import quoted, stack_rows
from tillwatch.functions.numbers import to_flag, money_total, total
from tillwatch.functions.text import normalize_text, strip
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_with_label, union_all
from tillwatch.risk import cleaning
from tillwatch.risk.validation import compute_validation_counts
from tillwatch.sources.catalog import build_product_catalog
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw_folder import CSV_INPUTS
from tillwatch.sources.scratch import materialize
from tillwatch.sources.shop import Shop

# String columns known to arrive with missing values, surrounding whitespace and inconsistent casing.
DIRTY_COLUMNS = {
    "shop_users": ("home_pincode", "device_id"),
    "shop_sessions": ("channel", "device"),
    "shop_orders": ("payment_method", "coupon_id", "shipping_pincode"),
    "payments": ("payment_status",),
    "shipments": ("shipment_status",),
    "refunds": ("refund_reason", "refund_status"),
}


def _compute_value_counts(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return a column lookup keyed by ``column_no`` and the value counts of each column, scanning each table once."""
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_columns = list(enumerate(df.columns, len(columns)))
        columns += [
            (column_no, table_name, name) for column_no, name in indexed_columns
        ]
        values = [
            (lit(column_no), col(quoted(name)).cast("string"))
            for column_no, name in indexed_columns
        ]
        unpivoted_dfs.append(df.select(stack_rows(["column_no", "value"], values)))
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("occurrences"))
    )
    return (
        create_literal_df(
            counts.sparkSession,
            columns,
            "column_no int, table_name string, column_name string",
        ),
        counts,
    )


def _sum_occurrences_where(condition: str) -> Column:
    return total(expr(f"if({condition}, occurrences, 0)"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null and exact distinct counts for every column of the given tables."""
    columns, counts = _compute_value_counts(tables)
    column_stats = counts.groupBy("column_no").agg(
        F.sum("occurrences").alias("row_count"),
        _sum_occurrences_where("value IS NULL").alias("null_count"),
        count("value").alias("distinct_count"),
    )
    return columns.join(column_stats, "column_no", "left").drop("column_no").fillna(0)


def profile_inputs(shop: Shop) -> DataFrame:
    """Run ``profile_columns`` on the nine scoring inputs, including the flattened catalog as 'products'."""
    tables = {name: shop.table(name) for name in CSV_INPUTS}
    return profile_columns(
        {**tables, "products": build_product_catalog(shop.product_docs)}
    )


def profile_defects(shop: Shop) -> DataFrame:
    """Count null, blank, whitespace-padded and inconsistently cased values in each of the ``DIRTY_COLUMNS``.

    Values are aggregated before cleaning, so each distinct value is cleaned only once.
    """
    columns, counts = _compute_value_counts(
        {
            name: shop.table(name).select(*text_cols)
            for name, text_cols in DIRTY_COLUMNS.items()
        }
    )
    defect_counts = (
        counts.withColumn("spelling", strip("value"))
        .groupBy("column_no", "spelling")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            _sum_occurrences_where("spelling NOT IN ('', value)").alias("padded"),
        )
        .groupBy("column_no", lower("spelling").alias("word"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.max("occurrences").alias("usual"),
            F.sum("padded").alias("padded"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("occurrences").alias("row_count"),
            _sum_occurrences_where("word IS NULL").alias("null_rows"),
            _sum_occurrences_where("word = ''").alias("blank_rows"),
            F.sum("padded").alias("padded_rows"),
            expr("sum(if(word != '', occurrences - usual, 0))").alias("off_case_rows"),
            expr("count_if(word != '')").alias("distinct_values"),
        )
    )
    return columns.join(defect_counts, "column_no", "left").drop("column_no").fillna(0)


def audit_join(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count child rows with a null join key, or with zero, one or multiple matching parent rows.

    Both inputs are single-column DataFrames. Only the per-key counts are joined.
    """
    child_counts = (
        child_keys.toDF("key").groupBy("key").agg(count("*").alias("occurrences"))
    )
    parent_counts = (
        parent_keys.toDF("key").groupBy("key").agg(count("*").alias("partners"))
    )
    return child_counts.join(parent_counts, "key", "left").agg(
        total("occurrences").alias("child_rows"),
        _sum_occurrences_where("key IS NULL").alias("null_keys"),
        _sum_occurrences_where("key IS NOT NULL AND partners IS NULL").alias(
            "orphan_rows"
        ),
        _sum_occurrences_where("partners = 1").alias("single_rows"),
        _sum_occurrences_where("partners > 1").alias("fanout_rows"),
        expr("count_if(key IS NOT NULL AND partners IS NULL)").alias("orphan_keys"),
    )


def audit_join_integrity(shop: Shop) -> DataFrame:
    """Run ``audit_join`` on each of the eight joins that build the order fact table."""
    coupon_sql = f"nullif(coupon_id, '{cleaning.NO_COUPON}') AS coupon_id"
    join_keys = cleaning.clean_orders(shop.orders).selectExpr(
        "order_id", "user_id", "session_id", coupon_sql
    )
    orders = materialize(join_keys, "order-keys")
    order_ids = orders.select("order_id")
    product_ids = build_product_catalog(shop.product_docs).select("product_id")
    relations = {
        "orders_users": (
            orders.select("user_id"),
            shop.users.select("user_id").distinct(),
        ),
        "orders_sessions": (
            orders.select("session_id"),
            shop.sessions.select("session_id").distinct(),
        ),
        "orders_coupons": (
            orders.select("coupon_id"),
            cleaning.build_coupon_dimension(shop.coupons).select("coupon_id"),
        ),
        "items_products": (shop.items.select(strip("product_id")), product_ids),
        "items_orders": (shop.items.select("order_id"), order_ids),
        "payments_orders": (shop.payments.select("order_id"), order_ids),
        "shipments_orders": (shop.shipments.select("order_id"), order_ids),
        "refunds_orders": (shop.refunds.select("order_id"), order_ids),
    }
    return union_with_label(
        "relation", {name: audit_join(*key_dfs) for name, key_dfs in relations.items()}
    )


def repeated_row_impact(shop: Shop) -> DataFrame:
    """Return orders whose quantity, payment failures or refund total would change if exact duplicates were removed."""
    measures = {
        "qty": (shop.items, expr("coalesce(qty, 1)"), total),
        "failures": (shop.payments, to_flag(cleaning.is_payment_failed()), total),
        "refund": (shop.refunds, col("refund_amount"), money_total),
    }
    measure_dfs, agg_exprs = [], []
    for name, (df, value, agg_fn) in measures.items():
        deduplicated = df.groupBy(*map(quoted, df.columns)).agg(
            count("*").alias("_copies")
        )
        raw_value = value * col("_copies")
        measure_dfs.append(
            deduplicated.select(
                "order_id", raw_value.alias(f"raw_{name}"), value.alias(f"once_{name}")
            )
        )
        agg_exprs += [
            agg_fn(column).alias(column) for column in (f"raw_{name}", f"once_{name}")
        ]
    return (
        union_all(measure_dfs)
        .groupBy("order_id")
        .agg(*agg_exprs)
        .where(" OR ".join(f"raw_{name} != once_{name}" for name in measures))
        .join(shop.orders.select("order_id").distinct(), "order_id")
    )


def estimate_raw_join_fanout(shop: Shop) -> DataFrame:
    """Compute the fan-out of joining raw orders to raw users, sessions and coupons, as ``copies`` per order row.

    Multiplies per-key match counts instead of running the full join, whose row count could explode.
    """
    normalized_coupon = {"coupon_id": normalize_text("coupon_id")}
    joined = shop.orders.withColumns({**normalized_coupon, "copies": lit(1)})
    dimensions = {
        "user_id": shop.users,
        "session_id": shop.sessions,
        "coupon_id": shop.coupons.withColumns(normalized_coupon),
    }
    for join_key, df in dimensions.items():
        joined = lookup(
            joined, df.groupBy(join_key).agg(count("*").alias("matches")), join_key
        )
        joined = joined.withColumn(
            "copies", expr("copies * coalesce(matches, 1)")
        ).drop("matches")
    return joined.select("order_id", "copies")


def build_validation_report(curated: DataFrame, shop: Shop) -> DataFrame:
    """Report the pre-publish checks for the curated order table and for the same table without deduplication."""
    checks = {
        "curated": compute_validation_counts(curated),
        "raw_join": compute_validation_counts(
            estimate_raw_join_fanout(shop), copies="copies"
        ),
    }
    return union_with_label("candidate", checks)
