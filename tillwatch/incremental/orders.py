"""A table of the latest version of each order, maintained by incremental upserts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.times import timestamp_literal
from tillwatch.incremental.coverage import iter_pending_loads
from tillwatch.operators.versions import keep_latest_version
from tillwatch.risk.cleaning import normalize_orders
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop
from tillwatch.sources.upsert_table import UpsertTable

MONTHLY_CUT_OFFS = (date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1))

_SCHEMA = """
    order_id bigint, user_id bigint, order_ts timestamp_ntz, net_amount decimal(18,2), payment_method string,
    coupon_id string, shipping_pincode string, ingested_at timestamp_ntz, first_load int, last_load int"""


class OrderStore:
    """Stores one row per order, with the load numbers of its first appearance and of its current version.

    A row's load number is 1 plus the number of ``cutoffs`` on or before its ingestion time.
    """

    def __init__(
        self, output: Output, cutoffs: Sequence[date] = MONTHLY_CUT_OFFS
    ) -> None:
        self._records = output.within("current_orders_covered")
        self._boundaries = cutoffs
        self._orders = UpsertTable(output, "current_orders", ["order_id"], _SCHEMA)
        self._load = sum(
            (
                (col("ingested_at") >= timestamp_literal(day)).cast("int")
                for day in cutoffs
            ),
            lit(1),
        )

    def loads_done(self) -> int:
        return self._orders.commits()

    def catch_up(self, shop: Shop) -> None:
        """Merge each pending load, then any rows ingested since the last merge."""
        for load in iter_pending_loads(
            self._records, {"orders": shop.orders}, self.loads_done(), self._boundaries
        ):
            self.merge(load.version + 1, shop.landed(load.since, load.before).orders)

    def merge(self, merge_number: int, raw_orders: DataFrame) -> None:
        """Upsert raw order rows, writing only new and changed orders. ``merge_number`` starts at 1.

        This is idempotent: an already committed merge is skipped, and previously merged rows have no effect.
        """
        version = merge_number - 1
        if self._orders.is_committed(version):
            return
        existing = self._orders.read(
            before=version, matching=raw_orders.select("order_id")
        )
        incoming = normalize_orders(raw_orders).withColumns(
            {"first_load": self._load, "last_load": self._load}
        )
        versions = existing.unionByName(incoming.select(*existing.columns))
        first_loads = versions.groupBy("order_id").agg(
            F.min("first_load").alias("first_load")
        )
        latest = (
            keep_latest_version(versions, "order_id", "order_ts")
            .drop("first_load")
            .join(first_loads, "order_id")
        )
        self._orders.commit(
            version, latest.select(*existing.columns).subtract(existing)
        )

    def read(self) -> DataFrame:
        return self._orders.read()
