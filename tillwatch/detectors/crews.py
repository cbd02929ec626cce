"""Split large account rings into communities (``crew`` columns) small enough for one analyst to review as a case.

Rings grow large through weak links, such as a resold phone or a single login on a friend's laptop. Each user is first
assigned to the device they share most strongly with other users. Smaller communities are then merged into larger ones
they are strongly linked to. A community is always connected by shared devices and never exceeds the maximum case size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, expr

from tillwatch.detectors.rings import (
    PUBLIC_DEVICE_THRESHOLD,
    build_device_links,
    find_ring_members,
    filter_shared_links,
)
from tillwatch.functions.numbers import total
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.operators.versions import first_per_group, top_n_per_group
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)

# Weight of each activity type as evidence that a device belongs to the user.
_EVIDENCE_WEIGHTS = {"account": 4, "order": 2, "session": 1}


def _compute_edge_weights(
    users: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the ``weight`` of each user-device edge, log-scaling the evidence so that heavy users don't dominate."""
    order_devices = lookup(
        orders.select("user_id", "session_id"),
        sessions.drop("user_id"),
        "session_id",
        "inner",
    )
    evidence = union_all(
        df.selectExpr(
            "user_id AS node",
            "device_id AS hub",
            f"{_EVIDENCE_WEIGHTS[activity_type]} AS evidence",
        )
        for activity_type, df in {
            "account": users,
            "order": order_devices,
            "session": sessions,
        }.items()
    )
    return evidence.groupBy("node", "hub").agg(
        expr("ceil(log2(1 + sum(evidence))) AS weight")
    )


def _assign_initial_communities(edges: DataFrame) -> DataFrame:
    """Add each user's initial community (``crew``) to their edges.

    The community is the device that maximizes the user's edge weight times the total weight of its other users.
    """
    affinity = col("weight") * (
        F.sum("weight").over(Window.partitionBy("hub")) - col("weight")
    )
    primary_devices = first_per_group(
        edges.withColumn("pull", affinity), ["node"], [desc("pull"), "hub"]
    )
    return lookup(edges, primary_devices.selectExpr("node", "hub AS crew"), "node")


def _find_community_merges(
    edges: DataFrame, min_weight_share: float, max_size: int
) -> DataFrame:
    """Return the source (``crew``) and target (``host``) community of each merge in this iteration."""
    community_stats = edges.groupBy("crew").agg(
        count_distinct("node").alias("size"), F.sum("weight").alias("volume")
    )
    largest_on_device = expr("max(struct(size, xxhash64(crew) AS draw, crew))").over(
        Window.partitionBy("hub")
    )
    candidates = (
        lookup(edges, community_stats, "crew")
        .withColumn("largest", largest_on_device)
        .where(f"crew != largest.crew AND size + largest.size <= {max_size}")
        .groupBy(
            "crew",
            "size",
            "volume",
            expr("largest.crew AS host"),
            expr("largest.size AS host_size"),
        )
        .agg(F.sum("weight").alias("bond"))
        .where(f"bond >= {min_weight_share} * volume")
    )
    candidates = first_per_group(candidates, ["crew"], [desc("bond"), "host"])
    # Skip targets that are themselves merge candidates. The rest accept merges by descending weight, up to max_size.
    eligible_merges = lookup(
        candidates, candidates.selectExpr("crew AS host"), "host", "left_anti"
    )
    ranked_merges = top_n_per_group(
        eligible_merges, ["host"], [desc("bond"), "crew"], max_size, "place"
    )
    ranked_merges = ranked_merges.withColumn(
        "joining", F.sum("size").over(Window.partitionBy("host").orderBy("place"))
    )
    return ranked_merges.where(f"host_size + joining <= {max_size}").select(
        "crew", "host"
    )


def detect_communities(
    edges: DataFrame,
    min_weight_share: float = 0.25,
    max_size: int = PUBLIC_DEVICE_THRESHOLD,
) -> DataFrame:
    """Assign each ``node`` in the weighted edges to a community (``crew``), labelled with its core device ID.

    A community merges into a larger one if at least ``min_weight_share`` of its edge weight is on devices they share.
    """
    edges = materialize(_assign_initial_communities(edges), "crews")
    while True:
        merges, merge_count = materialize_with_metric(
            _find_community_merges(edges, min_weight_share, max_size),
            "hosts",
            count("*"),
        )
        if not merge_count:
            return edges.select("node", "crew").distinct()
        relabelled_edges = (
            lookup(edges, merges, "crew")
            .withColumn("crew", coalesce("host", "crew"))
            .drop("host")
        )
        previous_edges = edges
        edges = materialize(relabelled_edges, "crews")
        drop_scratch_tables(previous_edges, merges)


def split_rings_into_communities(
    users: DataFrame, sessions: DataFrame, orders: DataFrame, split_threshold: int = 12
) -> DataFrame:
    """Return each ring member with their community and its user and order counts.

    Expects current users and sessions, and cleaned orders. Rings with at most ``split_threshold`` users are not split.
    ``crew_id`` is the minimum user ID in the community.
    """
    sessions = materialize(
        sessions.select("session_id", "user_id", "device_id"), "sessions"
    )
    links = build_device_links(users, sessions)
    members = find_ring_members(links)
    members = lookup(
        members,
        members.groupBy("ring_id").agg(count("*").alias("ring_users")),
        "ring_id",
    )

    large_ring_users = members.where(f"ring_users > {split_threshold}").selectExpr(
        "user_id AS node"
    )
    edges = lookup(filter_shared_links(links), large_ring_users, "node", "left_semi")
    edges = edges.join(_compute_edge_weights(users, sessions, orders), ["node", "hub"])
    communities = detect_communities(materialize(edges, "ties")).toDF(
        "user_id", "core_device"
    )

    order_counts = orders.groupBy("user_id").agg(
        count("*").alias("orders"), F.sum("coupon_used_flag").alias("coupons")
    )
    members = (
        members.join(communities, "user_id", "left")
        .fillna({"core_device": ""})
        .join(order_counts, "user_id", "left")
    )
    members = materialize(members, "crew-members")
    community_stats = members.groupBy("ring_id", "core_device").agg(
        F.min("user_id").alias("crew_id"),
        count("*").alias("crew_users"),
        total("orders").alias("crew_orders"),
        total("coupons").alias("crew_coupon_orders"),
    )
    members = lookup(members, community_stats, ["ring_id", "core_device"])
    return members.select(
        "user_id", "ring_id", "ring_users", *community_stats.columns[2:]
    )
