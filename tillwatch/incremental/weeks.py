"""Published weekly metrics that are restated when late-arriving rows are ingested."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillwatch.functions.numbers import money_total
from tillwatch.incremental.coverage import iter_pending_loads
from tillwatch.risk.cleaning import clean_orders
from tillwatch.risk.enrichment import with_outcomes
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.shop import Shop
from tillwatch.sources.upsert_table import UpsertTable

_FIGURES = ("orders", "net_revenue", "refund_amount", "rto")
_SCHEMA = "week_start date, orders bigint, net_revenue decimal(28,2), refund_amount decimal(28,2), rto bigint"


def compute_weekly_metrics(shop: Shop) -> DataFrame:
    """Aggregate order count, revenue, refunds and returns by week, excluding orders without a user or timestamp."""
    return (
        with_outcomes(clean_orders(shop.orders), shop.refunds, shop.shipments)
        .where("user_id IS NOT NULL AND week_start IS NOT NULL")
        .groupBy("week_start")
        .agg(
            count("*").alias("orders"),
            money_total("net_amount").alias("net_revenue"),
            money_total("refund_amount").alias("refund_amount"),
            F.sum("rto_flag").alias("rto"),
        )
    )


def compare_weeks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each week in either version, with its old and new metrics and its change ``status``."""
    old = old.select("week_start", struct(*_FIGURES).alias("old"))
    new = new.select("week_start", struct(*_FIGURES).alias("new"))
    status_expr = """
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
             WHEN old != new THEN 'restated' ELSE 'unchanged' END"""
    metric_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in _FIGURES
        for side in ("old", "new")
    ]
    return old.join(new, "week_start", "full").selectExpr(
        "week_start", f"{status_expr} AS status", *metric_exprs
    )


class WeeklyMetricsStore:
    """A versioned table of weekly metrics. Each version writes only the weeks that it adds, removes or restates."""

    def __init__(self, output: Output) -> None:
        self._spark = output.spark
        self._records = output.within("weekly_figures_covered")
        self._weeks = UpsertTable(output, "weekly_figures", ["week_start"], _SCHEMA)

    def catch_up(self, shop: Shop, cutoff: date) -> None:
        """Publish the initial version as of ``cutoff``, then another whenever rows were ingested since the last one."""
        inputs = {
            name: shop.table(name) for name in ("shop_orders", "refunds", "shipments")
        }
        for load in iter_pending_loads(
            self._records, inputs, self.editions(), [cutoff]
        ):
            self.publish(load.version, shop.landed(before=load.before))

    def publish(self, version: int, shop: Shop) -> DataFrame:
        """Commit ``version`` (zero-based) unless it exists, and return its comparison with the previous version."""
        old = self._weeks.read(before=version)
        if not self._weeks.is_committed(version):
            with scratch_scope(self._spark):
                new = materialize(compute_weekly_metrics(shop), "weekly-figures")
                self._weeks.commit(
                    version,
                    new.join(old, new.columns, "anti"),
                    old.join(new, "week_start", "anti"),
                )
        return self.compare(version - 1, version)

    def editions(self) -> int:
        return self._weeks.commits()

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        return compare_weeks(
            self._weeks.read(before=old_version + 1),
            self._weeks.read(before=new_version + 1),
        )

    def read(self) -> DataFrame:
        return self._weeks.read()
