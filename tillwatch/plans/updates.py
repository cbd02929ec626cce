"""Incremental load jobs. Reruns with the same ``out_dir`` load the data that has arrived since the last run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.incremental.buckets import BucketedOrders
from tillwatch.incremental.orders import MONTHLY_CUT_OFFS, OrderStore
from tillwatch.incremental.scores import ScoreStore
from tillwatch.incremental.weeks import WeeklyMetricsStore
from tillwatch.operators.versions import ARRIVAL_COLUMNS
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundaries: Sequence[date] = MONTHLY_CUT_OFFS,
) -> DataFrame:
    """Upsert orders in batches split by arrival date at ``boundaries``, and return the resulting table."""
    store = OrderStore(Output(spark, out_dir), boundaries)
    store.catch_up(Shop.from_parquet(spark, data_dir))
    return store.read()


def bucketed_order_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 2, 1),
) -> DataFrame:
    """Load data ingested before and since the cutoff into tables bucketed by order, then join each order's facts."""
    shop = Shop.from_parquet(spark, data_dir)
    store = BucketedOrders(Output(spark, out_dir))
    store.load("history", shop.landed(before=cut_off))
    store.load("recent", shop.landed(since=cut_off))
    return store.order_facts(shop).drop(*ARRIVAL_COLUMNS)


def incremental_rescore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 2, 24),
) -> DataFrame:
    """Persist scores as of the cutoff, refresh them with later data, and return the new and changed orders."""
    store = ScoreStore(Output(spark, out_dir))
    store.catch_up(Shop.from_parquet(spark, data_dir), cut_off)
    return store.changes(1, store.runs_done() - 1)


def kpi_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 2, 1),
) -> DataFrame:
    """Publish weekly KPIs as of the cutoff, restate them from the full dataset, and return the differences."""
    store = WeeklyMetricsStore(Output(spark, out_dir))
    store.catch_up(Shop.from_parquet(spark, data_dir), cut_off)
    return store.compare(0, store.editions() - 1)
