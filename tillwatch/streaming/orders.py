"""Streaming jobs for order risk scoring and weekly KPIs."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.times import timestamp_literal
from tillwatch.incremental.scores import DECISION_SCHEMA
from tillwatch.operators.joins import semi_join_with_pushdown
from tillwatch.operators.versions import select_upserts
from tillwatch.risk.cleaning import UNKNOWN, clean_orders, get_latest_users
from tillwatch.risk.enrichment import with_accounts, with_baskets, with_payments
from tillwatch.risk.entities import EntityStatistics
from tillwatch.risk.fact import order_facts, select_scoring_inputs
from tillwatch.risk.scoring import score, with_signals
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.shop import Shop
from tillwatch.streaming.job import StreamJob, open_state_table

_VERSION_SCHEMA = "order_ts timestamp_ntz, ingested_at timestamp_ntz"
# Rollup columns required for scoring, with defaults for orders that have no line items or payments.
_ROLLUP_DEFAULTS = {"top_category": UNKNOWN, "failed_attempts": 0}


def _sort_partitions_by_key(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(rows.columns[0])


def get_or_create_snapshot(
    shop: Shop, cutoff_date: date, output: Output
) -> EntityStatistics:
    """Return entity statistics for orders before ``cutoff_date``. They are persisted once and reused by later calls."""
    table_names = [f"snapshot_{field}" for field in EntityStatistics._fields]
    if not all(map(output.has, table_names)):
        with scratch_scope(output.spark):
            facts = select_scoring_inputs(
                order_facts(shop).where(
                    col("order_ts") < timestamp_literal(cutoff_date)
                )
            )
            statistics = EntityStatistics.of(materialize(facts, "order-facts"))
            tables = output.publish_all(
                {
                    name: partial(_sort_partitions_by_key, df)
                    for name, df in zip(table_names, statistics)
                }
            )
            return EntityStatistics(*tables.values())
    return EntityStatistics(*map(output.read, table_names))


class OrderScoring(StreamJob):
    """Maintains a risk decision for the latest version of each streamed order, scored against a static snapshot.

    Account, basket and payment lookup tables are built once per job instance and stored sorted by key. Each
    micro-batch looks up only its own keys.
    """

    def __init__(
        self,
        output: Output,
        shop: Shop,
        snapshot: EntityStatistics,
        rules: RuleSet = STANDARD_RULES,
    ) -> None:
        super().__init__(output)
        self._shop = shop
        self._snapshot = snapshot
        self._rules = rules
        self._decisions = open_state_table(
            output, "decisions", ["order_id"], f"{DECISION_SCHEMA}, {_VERSION_SCHEMA}"
        )

    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        shop = self._shop
        order_ids = (
            shop.items.select("order_id")
            .union(shop.payments.select("order_id"))
            .distinct()
        )
        rollups = with_payments(
            with_baskets(order_ids, shop.items, shop.product_docs), shop.payments
        )
        tables = {
            "accounts": get_latest_users(shop.users),
            "order_rollups": rollups.select("order_id", *_ROLLUP_DEFAULTS),
        }
        return self.output.publish_all(
            {name: partial(_sort_partitions_by_key, df) for name, df in tables.items()}
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        existing_decisions = self._decisions.read(
            before=batch_id, matching=rows.select("order_id")
        )
        upserts = select_upserts(
            clean_orders(rows), existing_decisions, "order_id", "order_ts"
        )
        rollups = semi_join_with_pushdown(
            self._lookups["order_rollups"], rows.select("order_id")
        )
        accounts = semi_join_with_pushdown(
            self._lookups["accounts"], rows.select("user_id")
        )
        facts = with_accounts(
            upserts.join(rollups, "order_id", "left").fillna(_ROLLUP_DEFAULTS), accounts
        )
        facts = materialize(facts, "order-facts")
        matching_stats = EntityStatistics(
            *(
                semi_join_with_pushdown(table, facts.select(table.columns[0]))
                for table in self._snapshot
            )
        )
        self._decisions.commit(
            batch_id, score(matching_stats.attach_to(facts), self._rules)
        )

    def result(self) -> DataFrame:
        return self._decisions.read().drop("order_ts", "ingested_at")


class WeeklyOrderKpis(StreamJob):
    """Updates weekly KPIs incrementally by adding each upserted order and retracting its previous version."""

    # Maps each weekly metric to the per-order SQL expression that is summed to compute it.
    _FIGURES = {
        "orders": "1",
        "net_revenue": "net_amount",
        "discount_amount": "discount_amount",
        "coupon_orders": "coupon_used_flag",
        "cod_orders": "cod_flag",
        "high_discount_orders": "high_discount_flag",
    }

    def __init__(self, output: Output, rules: RuleSet = STANDARD_RULES) -> None:
        super().__init__(output)
        self._rules = rules
        order_schema = f"""
            order_id bigint, {_VERSION_SCHEMA}, week_start date, net_amount decimal(18,2), discount_amount decimal(18,2),
            coupon_used_flag int, cod_flag int, high_discount_flag int"""
        self._counted = open_state_table(
            output, "counted_orders", ["order_id"], order_schema
        )
        kpi_schema = """
            week_start date, orders bigint, net_revenue decimal(28,2), discount_amount decimal(28,2),
            coupon_orders bigint, cod_orders bigint, high_discount_orders bigint"""
        self._weeks = open_state_table(
            output, "weekly_order_kpis", ["week_start"], kpi_schema
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        existing_orders = self._counted.read(
            before=batch_id, matching=rows.select("order_id")
        )
        incoming_orders = with_signals(clean_orders(rows), self._rules)
        upserts = self._counted.commit(
            batch_id,
            select_upserts(incoming_orders, existing_orders, "order_id", "order_ts"),
        )
        previous_versions = self._counted.read(
            before=batch_id, matching=upserts.select("order_id")
        )

        deltas = self._contribution(upserts, 1).unionByName(
            self._contribution(previous_versions, -1)
        )
        agg_exprs = [
            F.sum(name).cast(self._weeks.schema[name].dataType).alias(name)
            for name in self._FIGURES
        ]
        weekly_kpis = (
            deltas.unionByName(self._weeks.read(before=batch_id))
            .groupBy("week_start")
            .agg(*agg_exprs)
        )
        weekly_kpis = materialize(weekly_kpis, "weeks")
        self._weeks.commit(
            batch_id,
            weekly_kpis.where("orders > 0"),
            deletes=weekly_kpis.where("orders = 0"),
        )

    def _contribution(self, orders: DataFrame, sign: int) -> DataFrame:
        metric_exprs = [
            f"{sign} * {expr} AS {name}" for name, expr in self._FIGURES.items()
        ]
        return orders.where("week_start IS NOT NULL").selectExpr(
            "week_start", *metric_exprs
        )

    def result(self) -> DataFrame:
        return self._weeks.read()
