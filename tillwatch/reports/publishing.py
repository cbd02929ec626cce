"""Publish sets of tables derived from a single validated scoring run."""

from collections import ChainMap
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, expr, lit

from tillwatch.functions.numbers import money_total, total
from tillwatch.operators.unions import union_with_label
from tillwatch.reports import patterns, pilots, queue, summary, weekly
from tillwatch.risk.enrichment import with_coupons, with_sessions
from tillwatch.risk.fact import (
    REPORT_INPUT_COLUMNS,
    ROLLUP_COLUMNS,
    enriched_orders,
    scored_orders,
    with_details,
)
from tillwatch.risk.validation import require_valid
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    materialize_bucketed,
)
from tillwatch.sources.shop import Shop

# Enriches scored orders with the remaining columns of the order fact table.
DetailEnricher = Callable[[DataFrame], DataFrame]

# SQL expressions for the (position, label, value) displayed for each row of a memo table.
_MEMO_LINES = {
    "memo_headline_figures": ("1", "'all'", "estimated_savings"),
    "risk_band_distribution": ("position", "risk_band", "orders"),
    "top_reasons": ("rank", "reason_code", "orders"),
    "top_pattern_per_type": (
        "find_in_set(pattern_type, 'coupon,pincode,device')",
        "entity",
        "avg_risk",
    ),
    "queue_examples": ("rank", "order_id", "risk_score"),
    "coupon_risk": ("rank", "coupon_id", "avg_risk"),
    "payment_method_risk": ("rank", "payment_method", "avg_risk"),
    "refund_trend": (
        "row_number() OVER (ORDER BY week_start)",
        "week_start",
        "refund_amount",
    ),
}


def build_validated_fact(shop: Shop, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Materialize and validate the order fact table. Any failure is raised before anything is published."""
    return require_valid(materialize(enriched_orders(shop, rules), "fact"))


def sample_fact(fact: DataFrame, size: int = 2000) -> DataFrame:
    """Return the earliest ``size`` orders for spot checks."""
    return fact.orderBy(asc_nulls_last("order_ts"), "order_id").limit(size)


def materialize_validated_scores(
    scored: DataFrame, shop: Shop, bucketed: bool = False
) -> DataFrame:
    """Materialize scored orders, optionally ``bucketed`` by order ID, and run the fact table's validation checks."""
    materialized = (
        materialize_bucketed(scored, "scored", "order_id")
        if bucketed
        else materialize(scored, "scored")
    )
    require_valid(with_coupons(materialized, shop.coupons))
    return materialized


def publish_curated_tables(
    scored: DataFrame, output: Output, add_details: DetailEnricher
) -> dict[str, DataFrame]:
    """Overwrite the five curated tables and return them as written. Each queue file is sorted by rank."""
    user_weeks = materialize(
        weekly.aggregate_user_weeks(scored), "user-weeks", **COMPACT_PARQUET_OPTIONS
    )
    return output.publish_all(
        {
            "fact_orders_enriched": lambda: add_details(scored),
            "fact_user_risk_weekly": lambda: user_weeks,
            "investigation_queue": lambda: queue.investigation_queue(
                scored
            ).sortWithinPartitions("rank"),
            "kpi_weekly": lambda: weekly.compute_weekly_kpis(user_weeks).orderBy(
                "week_start"
            ),
            "patterns_summary": lambda: patterns.patterns_summary(scored, stored=True),
        }
    )


def compute_curated_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, order count and total amount of each curated table."""
    # The FILTER clause makes Spark shuffle only the IDs and sum the amounts map-side rather than once per ID.
    distinct_orders = expr(
        "count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL)"
    )
    control_totals = {
        "fact_orders_enriched": (distinct_orders, "net_amount"),
        "fact_user_risk_weekly": (total("orders_count"), "net_revenue"),
        "investigation_queue": (distinct_orders, "net_amount"),
        "kpi_weekly": (total("orders"), "net_revenue"),
        "patterns_summary": (total("orders"), "refund_amount"),
    }
    table_totals = {
        name: published[name].agg(
            _row_count_agg(),
            order_count.alias("orders"),
            money_total(amount_col).alias("amount"),
        )
        for name, (order_count, amount_col) in control_totals.items()
    }
    return union_with_label("table_name", table_totals)


def publish_memo_tables(
    scored: DataFrame, curated: Mapping[str, DataFrame], output: Output
) -> DataFrame:
    """Overwrite the eight tables for the leadership memo and its charts, reusing curated tables where possible.

    Returns the table name, ``position``, and displayed ``label`` and ``value`` of each published row.
    """
    coupon_patterns = curated["patterns_summary"].where("pattern_type = 'coupon'")
    published = output.publish_all(
        {
            "memo_headline_figures": lambda: summary.compute_headline_metrics(
                summary.compute_grand_totals(scored)
            ),
            "risk_band_distribution": lambda: summary.compute_band_distribution(scored),
            "top_reasons": lambda: summary.top_reasons(scored),
            "top_pattern_per_type": lambda: patterns.select_top_patterns(
                curated["patterns_summary"]
            ),
            "queue_examples": lambda: queue.build_queue_top_n(scored, 5),
            "coupon_risk": lambda: coupon_patterns.select(
                "rank", "coupon_id", *patterns.PATTERN_METRICS["coupon"]
            ),
            "payment_method_risk": lambda: patterns.rank_by_risk(
                scored, "payment_method"
            ),
            "refund_trend": lambda: curated["kpi_weekly"].select(
                "week_start", "refund_amount"
            ),
        }
    )
    memo_rows = {
        name: published[name].selectExpr(
            f"bigint({position}) position",
            f"string({label}) label",
            f"double({value}) value",
        )
        for name, (position, label, value) in _MEMO_LINES.items()
    }
    return union_with_label("table_name", memo_rows)


def refresh_dashboard(
    shop: Shop, output: Output, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Score and validate orders, then run ``publish_dashboard`` without building the full order fact table."""
    scored = scored_orders(shop, rules, carry=REPORT_INPUT_COLUMNS + ROLLUP_COLUMNS)
    validated = materialize_validated_scores(
        with_sessions(scored, shop.sessions).select(*scored.columns, "channel"), shop
    )
    return publish_dashboard(
        validated, output, lambda sample: with_details(sample, shop)
    )


def publish_dashboard(
    fact: DataFrame, output: Output, add_details: DetailEnricher = lambda sample: sample
) -> DataFrame:
    """Overwrite the twelve dashboard tables and return their row and order counts, computed from the written data.

    ``fact`` holds validated scored orders with their channel; ``add_details`` adds any columns missing from the sample.
    """

    def publish_summary_tables() -> dict[str, DataFrame]:
        totals = materialize(summary.compute_grand_totals(fact), "totals")
        return output.publish_all(
            {
                "executive_summary": lambda: summary.executive_summary(totals),
                "controls_impact": lambda: summary.controls_impact(totals),
            }
        )

    def publish_profile_tables() -> dict[str, DataFrame]:
        profiles = materialize(
            patterns.profiles(fact, list(patterns.ENTITY_COLUMNS)), "profiles"
        )
        return output.publish_all(
            {
                "patterns": lambda: patterns.most_suspicious(profiles),
                "top_coupons": lambda: patterns.select_riskiest_entities(
                    profiles.where("kind = 'coupon'")
                ),
                "by_payment_method": lambda: patterns.select_riskiest_entities(
                    profiles.where("kind = 'payment_method'")
                ),
                "by_device": lambda: patterns.select_riskiest_entities(
                    profiles.where("kind = 'device'")
                ),
                "by_channel": lambda: patterns.select_riskiest_entities(
                    profiles.where("kind = 'channel'")
                ),
            }
        )

    def publish_order_tables() -> dict[str, DataFrame]:
        return output.publish_all(
            {
                "sample_fact": lambda: add_details(sample_fact(fact)),
                "kpi_weekly": lambda: weekly.compute_weekly_kpis(
                    weekly.aggregate_user_weeks(fact)
                ).orderBy("week_start"),
                "investigation_queue": lambda: queue.build_queue_top_n(fact),
                "queue_summary": lambda: queue.summarize_workload(fact),
                "experiment_plan": lambda: pilots.experiment_plan(output.spark),
            }
        )

    published = ChainMap(
        *run_concurrently(
            output.spark,
            publish_order_tables,
            publish_profile_tables,
            publish_summary_tables,
        )
    )

    def order_count_agg(df: DataFrame) -> Column:
        if "orders" in df.columns:
            return total("orders")
        return count("*") if "order_id" in df.columns else lit(None).cast("bigint")

    table_totals = {
        name: df.agg(_row_count_agg(), order_count_agg(df).alias("orders"))
        for name, df in published.items()
    }
    return union_with_label("table_name", table_totals)


def _row_count_agg() -> Column:
    return count("*").alias("row_count")
