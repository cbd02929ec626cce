"""Build the scored order fact table from the shop's raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.columns import quoted
from tillwatch.operators.joins import lookup
from tillwatch.operators.versions import ARRIVAL_COLUMNS
from tillwatch.risk import enrichment
from tillwatch.risk.cleaning import clean_orders
from tillwatch.risk.entities import EntityStatistics
from tillwatch.risk.scoring import DECISION_COLUMNS, score
from tillwatch.rules import SIGNALS, STANDARD_RULES, RuleSet
from tillwatch.sources.scratch import materialize, materialize_bucketed
from tillwatch.sources.shop import Shop

# Order fact columns required for scoring.
_SCORING_INPUT_COLUMNS = (
    "order_id",
    "user_id",
    "device_id",
    "shipping_pincode",
    "top_category",
    "net_amount",
    "discount_pct",
    "coupon_used_flag",
    "cod_flag",
    "days_since_signup",
    "failed_attempts",
    "refund_flag",
    "rto_flag",
)

# Additional columns used by reports on scored orders.
REPORT_INPUT_COLUMNS = (
    "session_id",
    "order_ts",
    "week_start",
    "gross_amount",
    "discount_amount",
    "payment_method",
    "coupon_id",
    "city_tier",
    "total_qty",
    "payment_attempts",
    "refund_amount",
    "loss_amount",
    "bad_outcome_flag",
)

# Per-order aggregates of lines, payments, shipments and refunds, excluding scoring inputs.
ROLLUP_COLUMNS = (
    "item_count",
    "total_qty",
    "payment_attempts",
    "success_attempts",
    "refund_amount",
    "delivered_flag",
    "loss_amount",
    "bad_outcome_flag",
)

# The key that joins each table to orders.
_JOIN_KEYS = {
    "shop_users": "user_id",
    "shop_sessions": "session_id",
    "order_items": "order_id",
    "payments": "order_id",
    "shipments": "order_id",
    "refunds": "order_id",
}


def _build_base_facts(shop: Shop, even_lines: bool = False) -> DataFrame:
    """Build one row per order with the basket, payment and outcome columns joined on ``order_id``."""
    return (
        clean_orders(shop.orders)
        .transform(enrichment.with_baskets, shop.items, shop.product_docs, even_lines)
        .transform(enrichment.with_payments, shop.payments)
        .transform(enrichment.with_outcomes, shop.refunds, shop.shipments)
    )


def order_facts(shop: Shop) -> DataFrame:
    """Build one row per order with the facts that don't depend on other orders."""
    return enrichment.with_accounts(_build_base_facts(shop), shop.users)


def filter_shop_to_orders(shop: Shop, orders: DataFrame) -> Shop:
    """Filter the shop to the given raw orders and their related rows, to avoid aggregating unrelated data."""

    def load_table(name: str) -> DataFrame:
        if join_key := _JOIN_KEYS.get(name):
            return lookup(
                shop.table(name),
                orders.select(join_key).distinct(),
                join_key,
                "left_semi",
            )
        return shop.table(name)

    return Shop(load_table).replacing(shop_orders=orders)


def select_scoring_inputs(facts: DataFrame, *carry: str) -> DataFrame:
    """Select the scoring inputs, any precomputed signals and the ``carry`` columns from ``order_facts``."""
    signal_cols = [
        signal.column for signal in SIGNALS if signal.column in facts.columns
    ]
    return facts.selectExpr(
        *dict.fromkeys([*_SCORING_INPUT_COLUMNS, *signal_cols, *carry])
    )


def score_facts(
    facts: DataFrame, rules: RuleSet = STANDARD_RULES, bucketed: bool = False
) -> DataFrame:
    """Score materialized ``order_facts`` against the entity statistics computed from them.

    The facts are scanned several times, a few columns at a time. Facts ``bucketed`` by order aren't shuffled.
    """
    statistics = EntityStatistics.of(facts)
    if bucketed:
        # Materialize the pincode statistics so Spark knows their size and can broadcast without shuffling orders first.
        statistics = statistics._replace(
            pincodes=materialize(statistics.pincodes, "pincodes")
        )
    return score(statistics.attach_to(facts, bucketed), rules)


def scored_orders(
    shop: Shop,
    rules: RuleSet = STANDARD_RULES,
    carry: Sequence[str] = REPORT_INPUT_COLUMNS,
) -> DataFrame:
    """Return every order with its measures, signals, score, reasons, action and the pass-through columns in ``carry``.

    Scores are not point-in-time: user, device and pincode statistics also include later orders.
    """
    return score_facts(
        materialize(select_scoring_inputs(order_facts(shop), *carry), "order-facts"),
        rules,
    )


def build_detailed_facts(shop: Shop) -> DataFrame:
    """Return ``order_facts`` joined with each order's session."""
    return enrichment.with_sessions(
        order_facts(shop).drop(*ARRIVAL_COLUMNS), shop.sessions
    )


def _materialize_enrichment(
    orders: DataFrame, enriched: DataFrame, label: str, changed: Sequence[str] = ()
) -> DataFrame:
    """Materialize only the new and ``changed`` columns of ``enriched`` and join them back to the bucketed orders."""
    base_df = orders.drop(*changed)
    enrichment_df = materialize_bucketed(
        enriched.drop(*base_df.drop("order_id").columns), label, "order_id"
    )
    # The left join preserves orders with a null id so that validation can detect them.
    return base_df.join(enrichment_df.hint("merge"), "order_id", "left").select(
        *map(quoted, enriched.columns)
    )


def materialize_detailed_facts(shop: Shop) -> DataFrame:
    """Return the same rows as ``build_detailed_facts``, materialized and bucketed by order.

    Order columns are shuffled only for deduplication. The account and session lookups shuffle just the keys, and
    their results are materialized separately with the same bucketing.
    """
    base_facts = _build_base_facts(
        shop, even_lines=not enrichment.has_skewed_order(shop.items)
    )
    orders = materialize_bucketed(
        base_facts.drop(*ARRIVAL_COLUMNS), "orders", "order_id"
    )
    with_accounts = enrichment.with_account_columns(orders, shop.users)
    facts = enrichment.with_account_age(
        _materialize_enrichment(
            orders, with_accounts, "order-accounts", changed=("device_id",)
        )
    )
    # Force evaluation of every user id, so that an invalid one fails the job even if its session has no orders.
    sessions = shop.sessions.where("user_id IS NULL OR user_id IS NOT NULL")
    return _materialize_enrichment(
        facts, enrichment.with_sessions(facts, sessions), "order-sessions"
    )


def _finalize_fact(scored: DataFrame, shop: Shop) -> DataFrame:
    fact = enrichment.with_coupons(scored, shop.coupons)
    return fact.selectExpr(
        f"* EXCEPT ({', '.join(DECISION_COLUMNS)})", *DECISION_COLUMNS
    )


def enriched_orders(shop: Shop, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Return ``scored_orders`` with all order, account and session columns, plus the coupon discount percentage."""
    return _finalize_fact(
        score_facts(materialize(build_detailed_facts(shop), "order-facts"), rules), shop
    )


def widened(scored: DataFrame, details: DataFrame, shop: Shop) -> DataFrame:
    """Extend scored orders to the ``enriched_orders`` schema, joining missing columns from ``build_detailed_facts``."""
    joined = scored.join(details.drop(*scored.drop("order_id").columns), "order_id")
    return _finalize_fact(
        joined.select(*map(quoted, dict.fromkeys([*details.columns, *scored.columns]))),
        shop,
    )


def with_details(scored: DataFrame, shop: Shop) -> DataFrame:
    """Extend a small set of scored orders to the ``enriched_orders`` schema.

    Child tables are not rescanned if ``scored`` already includes ``ROLLUP_COLUMNS``.
    """
    scored = materialize(scored, "chosen-orders")
    versions = materialize(
        lookup(shop.orders, scored.select("order_id"), "order_id", "left_semi"),
        "chosen-versions",
    )
    return widened(
        scored, build_detailed_facts(filter_shop_to_orders(shop, versions)), shop
    )
