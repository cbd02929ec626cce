"""Stored risk scores, refreshed incrementally as data arrives."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.incremental.coverage import iter_pending_loads
from tillwatch.operators.joins import lookup
from tillwatch.risk.fact import (
    filter_shop_to_orders,
    order_facts,
    score_facts,
    select_scoring_inputs,
)
from tillwatch.risk.validation import require_valid
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.shop import Shop
from tillwatch.sources.upsert_table import UpsertTable

DECISION_SCHEMA = """
    order_id bigint, risk_score int, risk_band string, reason_1 string, reason_2 string, reason_3 string,
    recommended_action string"""


def filter_changed_since(shop: Shop, since: date) -> Shop:
    """Filter a shop to the orders with an order, account or child row ingested on or after ``since``."""
    delta = shop.landed(since)
    order_ids = lookup(
        shop.orders, delta.users.select("user_id").distinct(), "user_id", "left_semi"
    ).select("order_id")
    for df in (delta.orders, delta.payments, delta.shipments, delta.refunds):
        order_ids = order_ids.union(df.select("order_id"))
    return filter_shop_to_orders(
        shop,
        materialize(
            lookup(shop.orders, order_ids.distinct(), "order_id", "left_semi"),
            "touched",
        ),
    )


def _get_lines_with_arrival_time(shop: Shop) -> DataFrame:
    """Return line items with their order's earliest ``ingested_at``, since they have no ingestion time of their own."""
    first_ingested = shop.orders.groupBy("order_id").agg(
        F.min("ingested_at").alias("ingested_at")
    )
    return lookup(
        shop.items.select("order_id", "product_id", "qty"),
        first_ingested,
        "order_id",
        "inner",
    )


class ScoreStore:
    """Stores the order-level facts and the risk decision for each order.

    A refresh rebuilds facts only for affected orders, which avoids most of the cleaning and joining. It then rescores
    all stored facts, because any new order shifts its category's mean, and upserts only the decisions that changed.
    """

    def __init__(self, output: Output, rules: RuleSet = STANDARD_RULES) -> None:
        self._output, self._rules = output, rules
        self._scores = UpsertTable(
            output, "order_scores", ["order_id"], DECISION_SCHEMA
        )

    def catch_up(self, shop: Shop, cutoff: date) -> None:
        """Run the initial load as of ``cutoff``, then refresh and publish a change log whenever there are new rows."""
        table_names = (
            "shop_orders",
            "shop_users",
            "payments",
            "shipments",
            "refunds",
            "product_docs",
        )
        inputs = {name: shop.table(name) for name in table_names} | {
            "order_items": _get_lines_with_arrival_time(shop)
        }
        for load in iter_pending_loads(
            self._output.within("order_scores_covered"),
            inputs,
            self.runs_done(),
            [cutoff],
        ):
            self.refresh(load.version, shop.landed(before=load.before), load.since)
        for run in range(1, self.runs_done()):
            if not self._output.has(f"score_changes/{run}"):
                self.publish_changes(run)

    def refresh(self, run: int, shop: Shop, since: date | None = None) -> None:
        """Refresh the scores and commit them as ``run`` (zero-based). An already committed run is skipped.

        ``since`` is the high-water mark of earlier runs. Omit it for the first run, and whenever the product catalog or
        the line items of existing orders have changed, since those have no ingestion timestamps.
        """
        if self._scores.is_committed(run):
            return
        with scratch_scope(self._output.spark):
            rebuilt_facts = select_scoring_inputs(
                order_facts(filter_changed_since(shop, since) if since else shop)
            )
            facts_table = UpsertTable(
                self._output, "order_facts", ["order_id"], rebuilt_facts.schema
            )
            facts = facts_table.commit(run, rebuilt_facts)
            if since:
                facts = materialize(facts_table.read(before=run + 1), "order-facts")
            decisions = materialize(
                score_facts(facts, self._rules).select(*self._scores.schema.names),
                "decisions",
            )
            changed_decisions = require_valid(decisions).join(
                self._scores.read(before=run), decisions.columns, "anti"
            )
            self._scores.commit(run, changed_decisions)

    def runs_done(self) -> int:
        return self._scores.commits()

    def changes(self, first_run: int, last_run: int) -> DataFrame:
        """Return the orders inserted, or whose score or action changed, over an inclusive range of committed runs."""
        old = self._scores.read(before=first_run)
        old = old.selectExpr(
            "order_id", "risk_score AS old_score", "recommended_action AS old_action"
        )
        new = (
            self._scores.upserts_of(last_run)
            if first_run == last_run
            else self._scores.read(before=last_run + 1)
        )
        return (
            new.join(old, "order_id", "left")
            .selectExpr(
                "order_id",
                "if(old_score IS NULL, 'insert', 'update') AS change_type",
                "old_score",
                "risk_score AS new_score",
                "old_action",
                "recommended_action AS new_action",
            )
            .where(
                "old_score IS NULL OR old_score != new_score OR old_action != new_action"
            )
        )

    def publish_changes(self, run: int) -> DataFrame:
        """Write and return the ``changes`` of one run."""
        return self._output.publish(f"score_changes/{run}", self.changes(run, run))

    def read(self) -> DataFrame:
        return self._scores.read()
