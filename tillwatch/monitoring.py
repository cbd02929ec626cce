"""End-to-end batch pipeline, from a raw folder to the curated tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from tillwatch.operators.joins import lookup
from tillwatch.reports import publishing
from tillwatch.risk.cleaning import get_latest_sessions
from tillwatch.risk.fact import (
    REPORT_INPUT_COLUMNS,
    score_facts,
    select_scoring_inputs,
    materialize_detailed_facts,
    widened,
)
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.session import partitions_at_least
from tillwatch.sources.output import FileFormat, Output
from tillwatch.sources.raw_folder import Dialect, read_raw_folder
from tillwatch.sources.schemas import is_source_column
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.shop import Shop

# Each task sorts a bucket's full-width order rows (about 1 KB each) and spills to disk if they exceed its memory.
_ORDERS_PER_TASK = 200_000


class PublishedOutputs(NamedTuple):
    """A run's outputs, read back from storage: ``curated`` tables by name, their ``totals`` and any ``memo`` lines."""

    curated: dict[str, DataFrame]
    totals: DataFrame
    memo: DataFrame | None


def _resolve_device_source(shop: Shop) -> Shop:
    """Fall back to the session's ``device_id`` if neither the orders nor the users source has that column."""
    has_device_id = is_source_column(shop.orders, "device_id") or is_source_column(
        shop.users, "device_id"
    )
    if has_device_id or not is_source_column(shop.sessions, "device_id"):
        return shop
    session_devices = get_latest_sessions(shop.sessions).select(
        "session_id", "device_id"
    )
    return shop.replacing(
        shop_orders=lookup(shop.orders, session_devices, "session_id")
    )


def _fill_missing_products(shop: Shop) -> Shop:
    """Give each order line a unique placeholder ``product_id`` if the source lacks that column."""
    if is_source_column(shop.items, "product_id"):
        return shop
    placeholder_id = concat(
        lit("unnamed line "), monotonically_increasing_id().cast("string")
    )
    return shop.replacing(
        order_items=shop.items.withColumn("product_id", placeholder_id)
    )


def run_monitoring(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    rules: RuleSet = STANDARD_RULES,
    dialect: Dialect = Dialect(),
    file_format: FileFormat = "csv",
    dashboard: bool = False,
    memo: bool = False,
) -> PublishedOutputs:
    """Load, score and validate the orders, then publish all tables from the same scores.

    Missing or unreadable inputs and validation failures raise before anything is written, and an interrupted run is
    safe to rerun. If ``dashboard`` or ``memo`` is set, its tables are written to a subfolder of the same name.
    """
    raw = read_raw_folder(spark, raw_dir, dialect)
    shop = _resolve_device_source(_fill_missing_products(raw))
    output = Output(spark, out_dir, file_format)
    with scratch_scope(spark), partitions_at_least(
        spark, raw.orders.count() // _ORDERS_PER_TASK + 1
    ):
        # Materialize the detailed facts once. Scoring and reports use a narrow projection; the rest is joined back last.
        details = materialize_detailed_facts(shop)
        scoring_inputs = select_scoring_inputs(
            details, *REPORT_INPUT_COLUMNS, "channel"
        )
        scored = publishing.materialize_validated_scores(
            score_facts(scoring_inputs, rules, bucketed=True), shop, bucketed=True
        )
        join_details = partial(widened, details=details, shop=shop)
        curated = publishing.publish_curated_tables(scored, output, join_details)
        if dashboard:
            publishing.publish_dashboard(
                scored, output.within("dashboard"), join_details
            )
        memo_lines = (
            publishing.publish_memo_tables(scored, curated, output.within("memo"))
            if memo
            else None
        )
    return PublishedOutputs(
        curated, publishing.compute_curated_totals(curated), memo_lines
    )
