"""Coupon farm detection: find dense subgraphs of coupon users who share a small set of devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillwatch.detectors.rings import filter_shared_links
from tillwatch.functions.numbers import money_total
from tillwatch.operators.joins import lookup
from tillwatch.operators.peeling import find_densest_blocks
from tillwatch.sources.scratch import materialize, drop_scratch_tables


def detect_coupon_blocks(
    links: DataFrame, orders: DataFrame, density_threshold: float = 1.0
) -> DataFrame:
    """Return the members of dense blocks in all rings of coupon users.

    Expects the output of ``build_device_links`` and cleaned orders. Counting coupon users per device can't distinguish
    a farm from a family tablet, and rings also include incidental links such as a borrowed phone. A block is reported
    if its density (links divided by accounts plus devices) exceeds ``density_threshold``. The default excludes single
    shared devices and chains of them. Each row includes the member's device count within the block, coupon order count
    and total discount on those orders. ``block_id`` is the minimum user ID in the block.
    """
    orders_by_user = orders.where(
        "coupon_used_flag = 1 AND user_id IS NOT NULL"
    ).groupBy("user_id")
    coupon_aggs = count("*").alias("coupon_orders"), money_total(
        "discount_amount"
    ).alias("discount_amount")
    redeemers = materialize(orders_by_user.agg(*coupon_aggs), "redeemers")
    redeemer_links = lookup(
        filter_shared_links(links),
        redeemers.selectExpr("user_id AS node"),
        "node",
        "left_semi",
    )
    redeemer_links = materialize(redeemer_links, "redeemer-links")
    dense_links = (
        find_densest_blocks(redeemer_links)
        .where(col("density") > density_threshold)
        .withColumnRenamed("block", "block_id")
    )
    drop_scratch_tables(redeemer_links)
    block_stats = dense_links.groupBy("block_id").agg(
        count_distinct("node").alias("block_users"),
        count_distinct("hub").alias("block_devices"),
        F.max("density").alias("density"),
    )
    members = dense_links.groupBy(col("node").alias("user_id"), "block_id").agg(
        count("*").alias("devices")
    )
    members = lookup(members.join(redeemers, "user_id"), block_stats, "block_id")
    return members.select(
        "user_id", *block_stats.columns, "devices", "coupon_orders", "discount_amount"
    )
