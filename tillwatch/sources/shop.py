"""A single access point for a shop's raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import timestamp_literal
from tillwatch.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Shop:
    """Provides raw tables by name. Tables are loaded lazily, when a job requests them.

    ``Shop(spark.table)`` reads from a catalog, and ``Shop(frames.__getitem__)`` from a dict of DataFrames.
    """

    table: Callable[[str], DataFrame]

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Shop:
        """Read each table from the Parquet file or folder ``<folder>/<table>.parquet``."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    def replacing(self, **overrides: DataFrame) -> Shop:
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def landed(self, since: date | None = None, before: date | None = None) -> Shop:
        """Filter tables to the rows ingested in ``[since, before)``. Tables without ``ingested_at`` are unfiltered."""

        def read_filtered(name: str) -> DataFrame:
            df = self.table(name)
            if since and "ingested_at" in df.columns:
                df = df.where(col("ingested_at") >= timestamp_literal(since))
            if before and "ingested_at" in df.columns:
                df = df.where(col("ingested_at") < timestamp_literal(before))
            return df

        return Shop(read_filtered)

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def sessions(self) -> DataFrame:
        return self.table("shop_sessions")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @property
    def refunds(self) -> DataFrame:
        return self.table("refunds")

    @property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @property
    def product_docs(self) -> DataFrame:
        return self.table("product_docs")

    @property
    def order_files(self) -> DataFrame:
        return self.table("order_files")

    @property
    def reviews(self) -> DataFrame:
        return self.table("case_reviews")

    @property
    def pilot_assignments(self) -> DataFrame:
        return self.table("pilot_assignments")
