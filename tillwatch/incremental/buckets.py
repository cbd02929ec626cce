"""Orders, payments, refunds and shipments bucketed on the same join key for shuffle-free joins."""

from collections.abc import Callable, Collection, Mapping
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE
from tillwatch.operators.versions import keep_latest_version
from tillwatch.risk import enrichment
from tillwatch.risk.cleaning import clean_orders
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.files import list_folder, qualify_path
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.output import Output
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.shop import Shop
from tillwatch.sources.upsert_table import UpsertTable

# Each table's schema, and the function that deduplicates or pre-aggregates a load's raw rows into that schema.
_TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "shop_orders": (
        SCHEMAS["shop_orders"],
        lambda df: keep_latest_version(df, "order_id", "order_ts"),
    ),
    "payments": (
        "order_id bigint, payment_attempts bigint, failed_attempts bigint, success_attempts bigint",
        enrichment.attempt_counts,
    ),
    "refunds": (
        f"order_id bigint, refund_amount {MONEY_TOTAL_TYPE}",
        lambda df: df.groupBy("order_id").agg(
            F.sum("refund_amount").alias("refund_amount")
        ),
    ),
    "shipments": (
        "order_id bigint, shipment_status string",
        lambda df: df.select("order_id", "shipment_status").distinct(),
    ),
}


def _merged(table: str, df: DataFrame) -> DataFrame:
    """Merge a table's stored rows from several loads, as if all their raw rows had arrived in a single load."""
    if table == "payments":
        return df.groupBy("order_id").agg(
            *(F.sum(name).alias(name) for name in df.columns[1:])
        )
    return _TABLES[table][1](df)


class BucketedOrders:
    """Four incrementally loaded tables in ``output``, identically bucketed and sorted by ``order_id``.

    Each row is shuffled once, at load time. Reads then select the latest versions, aggregate child rows and join
    within each bucket. Loads are pre-aggregated per order before the shuffle, so a hot key with a third of all rows
    doesn't skew its bucket. Each load adds a file to every bucket, until ``compact`` merges them.

    Choose ``buckets`` so that one task can process a bucket; it can't be changed later. All state is kept in files, so
    any session can open the store, with or without a metastore. Concurrent writers are not supported.
    """

    def __init__(self, output: Output, buckets: int | None = None) -> None:
        """Open or create a store. For a new store, ``buckets`` defaults to ``spark.sql.shuffle.partitions``."""
        self._output, self._spark = output, output.spark
        self._loads = UpsertTable(
            output, "loads", ["load"], "load string, attempt string, buckets int"
        )
        existing = self._loads.read().first()
        if existing and buckets not in (None, existing.buckets):
            raise ValueError(
                f"{output.folder} has {existing.buckets} buckets, not {buckets}"
            )
        default_buckets = (
            existing.buckets
            if existing
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.buckets = buckets or default_buckets
        self._names = {table: self._register(table) for table in _TABLES}

    def _register(self, table: str) -> str:
        """Register a table and its bucket spec in the session catalog, and return its catalog name."""
        location = qualify_path(self._spark, self._output.path(table))
        name = f"{table}_{self.buckets}_{sha256(location.encode()).hexdigest()[:16]}"
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({_TABLES[table][0]}) USING parquet PARTITIONED BY (attempt string)
                CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.buckets} BUCKETS LOCATION '{escaped}'"""
        )
        return name

    def load(self, name: str, shop: Shop) -> None:
        """Write a shop's rows as one load, such as a daily batch, replacing any earlier load with the same name.

        Files are written to a new partition of each table and committed only after all four writes succeed, so an
        interrupted load has no effect and can be retried. A load that was compacted with others can't be replaced.
        """
        attempts = self._attempts()
        if list(attempts.values()).count(attempts.get(name)) > 1:
            raise ValueError(
                f"load {name!r} was compacted with others, and can't be replaced"
            )
        bucketed_dfs = {
            table: reducer(shop.table(table).where("order_id IS NOT NULL")).repartition(
                self.buckets, "order_id"
            )
            for table, (_, reducer) in _TABLES.items()
        }
        self._store([name], bucketed_dfs)

    def compact(self, except_loads: Collection[str] = ()) -> None:
        """Compact loads into one file per bucket and table. List any that may still be replaced in ``except_loads``.

        Each task merges one bucket, so there is no shuffle. Superseded versions are dropped and partial aggregates are
        summed, leaving query results unchanged. An interrupted compaction has no effect. Old files are retained for
        in-flight readers; see ``unused_folders``.
        """
        attempts = self._attempts()
        if (
            len(
                to_compact := {
                    attempt
                    for name, attempt in attempts.items()
                    if name not in except_loads
                }
            )
            > 1
        ):
            # Loads that were previously compacted together share a partition and can't be separated.
            load_names = [
                name for name, attempt in attempts.items() if attempt in to_compact
            ]
            self._store(
                load_names,
                {
                    table: _merged(table, df)
                    for table, df in self._tables(to_compact).items()
                },
            )

    def unused_folders(self) -> list[str]:
        """List the folders of interrupted, replaced and compacted loads. They can be deleted while no job runs."""
        active_partitions = {
            f"attempt={attempt}" for attempt in self._attempts().values()
        }
        return sorted(
            f"{folder}/{name}"
            for folder in map(self._output.path, _TABLES)
            for name in list_folder(self._spark, folder)
            if name.startswith("attempt=") and name not in active_partitions
        )

    def _attempts(self) -> dict[str, str]:
        """Map each committed load to its ``attempt`` partition."""
        return {row.load: row.attempt for row in self._loads.read().collect()}

    def _store(
        self, load_names: Collection[str], tables: Mapping[str, DataFrame]
    ) -> None:
        """Write DataFrames, already partitioned by bucket, as a new attempt, then commit it for the given loads."""
        attempt = uuid4().hex

        def write_table(table: str) -> None:
            catalog_name = self._names[table]
            df = tables[table].withColumn("attempt", lit(attempt))
            df.select(self._spark.table(catalog_name).columns).write.insertInto(
                catalog_name
            )

        run_concurrently(
            self._spark, *(partial(write_table, table) for table in _TABLES)
        )
        entries = [(name, attempt, self.buckets) for name in load_names]
        self._loads.commit(
            self._loads.commits(),
            create_literal_df(self._spark, entries, self._loads.schema.toDDL()),
        )

    def _tables(self, attempts: Collection[str]) -> dict[str, DataFrame]:
        tables = {}
        for table, name in self._names.items():
            self._spark.catalog.recoverPartitions(name)
            tables[table] = (
                self._spark.table(name)
                .where(col("attempt").isin(sorted(attempts)))
                .drop("attempt")
            )
        return tables

    def orders(self) -> DataFrame:
        """Return cleaned orders joined with their payments and outcomes, without a shuffle.

        Filtering on a few ``order_id`` values triggers bucket pruning in all four tables.
        """
        tables = self._tables(set(self._attempts().values()))
        return (
            clean_orders(tables["shop_orders"])
            .transform(
                enrichment.with_attempt_counts, _merged("payments", tables["payments"])
            )
            .transform(enrichment.with_outcomes, tables["refunds"], tables["shipments"])
            .withColumn("refund_amount", col("refund_amount").cast(MONEY_TOTAL_TYPE))
        )

    def order_facts(self, shop: Shop) -> DataFrame:
        """Return the same columns as ``risk.fact.order_facts``.

        Line items and accounts need other join keys, so they are read from ``shop``.
        """
        with_baskets = enrichment.with_baskets(
            self.orders(), shop.items, shop.product_docs
        )
        return enrichment.with_accounts(with_baskets, shop.users)
