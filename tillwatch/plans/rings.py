"""Fraud analysis jobs on the account-device graph."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.detectors import blocks, crews, rings
from tillwatch.risk.cleaning import (
    clean_orders,
    get_latest_sessions,
    get_latest_users,
    build_order_labels,
)
from tillwatch.risk.fact import scored_orders
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.shop import Shop


def _links(shop: Shop) -> DataFrame:
    return rings.build_device_links(
        get_latest_users(shop.users), get_latest_sessions(shop.sessions)
    )


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings, the connected components of the shared-device graph."""
    return rings.detect_account_rings(_links(Shop.from_parquet(spark, data_dir)))


def ring_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account rings as investigation cases, with order, coupon, risk and loss metrics."""
    shop = Shop.from_parquet(spark, data_dir)
    members, scored = run_concurrently(
        spark,
        lambda: rings.find_ring_members(_links(shop)),
        lambda: scored_orders(shop, carry=["discount_amount", "loss_amount"]),
    )
    return rings.rank_ring_cases(members, scored)


def ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large, loosely connected rings into dense communities that one analyst can investigate as a case."""
    shop = Shop.from_parquet(spark, data_dir)
    return crews.split_rings_into_communities(
        get_latest_users(shop.users),
        get_latest_sessions(shop.sessions),
        clean_orders(shop.orders),
    )


def coupon_dense_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coupon farms: dense blocks of accounts sharing a few devices within each ring of coupon users."""
    shop = Shop.from_parquet(spark, data_dir)
    return blocks.detect_coupon_blocks(_links(shop), clean_orders(shop.orders))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance from confirmed fraud, in shared-device hops."""
    shop = Shop.from_parquet(spark, data_dir)
    return rings.compute_fraud_proximity(
        _links(shop), clean_orders(shop.orders), build_order_labels(shop.reviews)
    )


def network_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk across shared devices, raising the scores of low-risk accounts with risky neighbors."""
    shop = Shop.from_parquet(spark, data_dir)
    links, scored = run_concurrently(
        spark, lambda: _links(shop), lambda: scored_orders(shop, carry=())
    )
    return rings.network_risk(links, scored)
