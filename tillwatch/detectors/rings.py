"""Detect account rings: connected components of users linked by shared devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr, lit, when

from tillwatch.functions.numbers import money_total, total
from tillwatch.operators import graph
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_rank
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.cleaning import is_known
from tillwatch.sources.scratch import materialize

# Devices with more users than this are treated as kiosks or placeholder IDs, which don't imply related accounts.
PUBLIC_DEVICE_THRESHOLD = 50

# Default risk for users without orders, equal to the minimum possible order score.
_MIN_SCORE = 1.0


def build_device_links(
    users: DataFrame,
    sessions: DataFrame,
    max_device_users: int = PUBLIC_DEVICE_THRESHOLD,
) -> DataFrame:
    """Build user (``node``) to device (``hub``) links from current accounts and sessions, excluding public devices.

    ``hub_users`` is the device's user count and ``user_no`` is the user's row number within the device.
    """
    columns = ("user_id AS node", "device_id AS hub")
    pairs = (
        users.selectExpr(*columns)
        .union(sessions.selectExpr(*columns))
        .where("node IS NOT NULL AND hub != ''")
    )
    # Keeping one user over the limit is enough to identify a public device, regardless of its total user count.
    capped_links = top_n_per_group(
        pairs.distinct(), ["hub"], ["node"], max_device_users + 1, "user_no"
    )
    capped_links = capped_links.withColumn(
        "hub_users", count("*").over(Window.partitionBy("hub"))
    )
    return materialize(
        capped_links.where(f"hub_users <= {max_device_users}"), "device-links"
    )


def filter_shared_links(links: DataFrame) -> DataFrame:
    """Return the links to devices with more than one user."""
    return links.where("hub_users > 1").select("node", "hub")


def find_ring_members(links: DataFrame) -> DataFrame:
    """Return each ``user_id`` in a ring with its ``ring_id``, the minimum user ID in that ring."""
    return graph.connected_components(filter_shared_links(links)).toDF(
        "user_id", "ring_id"
    )


def detect_account_rings(links: DataFrame) -> DataFrame:
    """Return the output of ``find_ring_members`` with each ring's user and device counts."""
    members = find_ring_members(links)
    ring_sizes = (
        lookup(links.withColumnRenamed("node", "user_id"), members, "user_id", "inner")
        .groupBy("ring_id")
        .agg(
            count_distinct("user_id").alias("ring_users"),
            expr("count_if(user_no = 1)").alias("ring_devices"),
        )
    )
    return lookup(members, ring_sizes, "ring_id")


def rank_ring_cases(members: DataFrame, scored_orders: DataFrame) -> DataFrame:
    """Aggregate orders per ring and rank the rings by high-risk order count, then by loss.

    ``members`` is the output of ``find_ring_members``.
    """
    ring_orders = lookup(scored_orders, members, "user_id", "inner")
    cases = (
        ring_orders.unionByName(
            members.withColumn("is_member", lit(True)), allowMissingColumns=True
        )
        .groupBy("ring_id")
        .agg(
            count("is_member").alias("ring_users"),
            count("risk_score").alias("orders"),
            total("coupon_used_flag").alias("coupon_orders"),
            expr("count_if(risk_band = 'High')").alias("high_orders"),
            money_total("discount_amount").alias("discount_amount"),
            money_total("loss_amount").alias("loss_amount"),
            count_distinct(
                when(is_known("shipping_pincode"), col("shipping_pincode"))
            ).alias("pincodes"),
            avg("risk_score").alias("avg_risk"),
        )
    )
    return with_rank(cases, [desc("high_orders"), desc("loss_amount"), "ring_id"])


def compute_fraud_proximity(
    links: DataFrame, orders: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return users connected to a user with a confirmed fraudulent order, with the hop count to the nearest one."""
    fraud_users = (
        orders.join(labels.where("label = 1"), "order_id")
        .selectExpr("user_id AS node")
        .dropna()
    )
    return graph.find_nearest_sources(filter_shared_links(links), fraud_users).toDF(
        "user_id", "hops", "nearest_fraud_user"
    )


def network_risk(
    links: DataFrame, scored_orders: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Propagate risk scores across the user-device graph.

    ``own_risk`` is each linked user's mean order score. ``network_risk`` is the equally weighted average of that score
    and the mean risk on the user's devices.
    """
    mean_scores = scored_orders.groupBy(col("user_id").alias("node")).agg(
        avg("risk_score").alias("own")
    )
    users = (
        links.groupBy("node")
        .agg(count("*").alias("hubs"))
        .join(mean_scores, "node", "left")
    )
    users = materialize(users.fillna({"own": _MIN_SCORE}), "own-risk")
    return graph.smooth_node_values(filter_shared_links(links), users, tolerance).toDF(
        "user_id", "own_risk", "network_risk"
    )
