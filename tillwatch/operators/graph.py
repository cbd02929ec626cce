"""Bipartite graph algorithms over links: distinct ``(node, hub)`` pairs, such as an account and a device.

Nodes are neighbours if they share a hub, but neighbour pairs are never enumerated. Every step is an aggregation or a
``lookup``, so even a node or component with a third of all links is distributed across tasks. Each iteration is
materialized in the shared checkpoint directory, which truncates lineage and limits recomputation after executor loss
to one iteration.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, explode_outer, expr, inline

from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)


def _with_smallest_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy(col("high").alias(of)).agg(
        expr("min(low) AS smallest")
    )
    return lookup(edges_df, min_neighbours_df, of)


def _run_star_contraction_round(edges_df: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    large_star_df = _with_smallest_neighbour(edges_df, of="low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )
    small_star_df = _with_smallest_neighbour(large_star_df, of="high")
    return small_star_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has either a single edge to a smaller node or only edges to larger nodes."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("max(points_down) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )


def connected_components_from_pairs(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by the smallest node in it.

    Self-loops are ignored. Uses star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): the iteration count is logarithmic in chain length, and the edge count never exceeds the input size.
    """
    edges_df = pairs_df.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges_df = materialize(edges_df.where("high != low").distinct(), "edges")
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_run_star_contraction_round(edges_df), "edges")
        drop_scratch_tables(previous_df)
    roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
    return edges_df.selectExpr("high AS node", "low AS component").unionByName(roots_df)


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with its ``component``, identified by the smallest node in it."""
    leaders_df = links_df.groupBy("hub").agg(expr("min(node) AS leader"))
    return connected_components_from_pairs(
        lookup(links_df, leaders_df, "hub").select("node", "leader")
    )


def _select_vertices_to_contract(
    arcs_df: DataFrame, min_distance: int, seed: int
) -> DataFrame:
    """Select the vertices to contract in this iteration, each with up to four candidate routes in ``ways``.

    A vertex at the minimum remaining distance from a source is settled. A vertex of degree at most three can be
    contracted without adding arcs, but is deferred if a neighbouring candidate has a lower or equal priority value
    (``lot``, ordered by degree and then by hash).
    """
    priorities_df = (
        arcs_df.groupBy("vertex")
        .agg(
            expr("count(neighbour) AS degree"),
            expr(f"max(neighbour IS NULL AND steps = {min_distance}) AS settled"),
        )
        .where("settled OR degree <= 3")
        .selectExpr(
            "vertex",
            f"if(settled, -1, shiftleft(degree, 60) + (xxhash64({seed}, vertex) >>> 4)) AS lot",
        )
    )
    return (
        lookup(
            lookup(arcs_df, priorities_df, "vertex", "inner"),
            priorities_df.toDF("neighbour", "other_lot"),
            "neighbour",
        )
        .where("lot >= 0 OR neighbour IS NULL")
        .groupBy("vertex")
        .agg(
            expr("collect_list(struct(neighbour, steps, source)) AS ways"),
            expr("max(other_lot <= lot) AS waits"),
        )
        .where("waits IS NOT TRUE")
        .drop("waits")
    )


def _keep_shortest_arcs(arcs_df: DataFrame, *keys: str) -> DataFrame:
    return (
        arcs_df.groupBy(*keys)
        .agg(expr("min(struct(steps, source)) AS best"))
        .select(*keys, "best.*")
    )


def _contract_vertices(arcs_df: DataFrame, contracted_df: DataFrame) -> DataFrame:
    """Remove the given vertices, replacing each incoming arc with shortcuts along the removed vertex's ``ways``."""
    remaining_df = lookup(
        arcs_df, contracted_df.select("vertex"), "vertex", "left_anti"
    )
    extended_df = (
        lookup(remaining_df, contracted_df.toDF("neighbour", "ways"), "neighbour")
        .withColumn("way", explode_outer("ways"))
        .selectExpr(
            "vertex",
            "if(way IS NULL, neighbour, way.neighbour) AS neighbour",
            "steps + coalesce(way.steps, 0) AS steps",
            "coalesce(source, way.source) AS source",
        )
    )
    return _keep_shortest_arcs(
        extended_df.where("vertex IS DISTINCT FROM neighbour"), "vertex", "neighbour"
    )


def find_nearest_sources(links_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``hops`` to it. Ties go to the smallest source.

    Plain breadth-first search needs one iteration per hop, which is too slow for long chains. Here each iteration
    settles the frontier and also replaces about a third of the low-degree nodes and hubs with shortcuts, so chains,
    ladders and trees shrink geometrically. The contractions are then replayed in reverse to compute their distances.
    """
    # Nodes and hubs are both vertices, and each link has length 1. An arc with a null neighbour ends at its source.
    node_expr = "concat('n', node)"
    hub_expr = "concat('h', hub)"
    bidirectional_df = links_df.selectExpr(
        f"stack(2, {node_expr}, {hub_expr}, {hub_expr}, {node_expr}) AS (vertex, neighbour)",
        "1 AS steps",
    )
    arcs_df = union_all(
        [
            bidirectional_df,
            sources_df.selectExpr(
                f"{node_expr} AS vertex", "0 AS steps", "node AS source"
            ).distinct(),
        ]
    )
    frontier_metric = expr("min(if(neighbour IS NULL, steps, NULL))")
    (arcs_df, min_distance), contractions = (
        materialize_with_metric(arcs_df, "arcs", frontier_metric),
        [],
    )
    while min_distance is not None:
        contractions.append(
            materialize(
                _select_vertices_to_contract(
                    arcs_df, min_distance, seed=len(contractions)
                ),
                "leaving",
            )
        )
        previous_df, (arcs_df, min_distance) = arcs_df, materialize_with_metric(
            _contract_vertices(arcs_df, contractions[-1]), "arcs", frontier_metric
        )
        drop_scratch_tables(previous_df)

    distances_df = arcs_df.select("vertex", "steps", "source").limit(0)
    for contracted_df in reversed(contractions):
        neighbour_distances_df = distances_df.toDF("neighbour", "rest", "origin")
        paths_df = lookup(
            contracted_df.select("vertex", inline("ways")),
            neighbour_distances_df,
            "neighbour",
        )
        paths_df = paths_df.selectExpr(
            "vertex",
            "steps + coalesce(rest, 0) AS steps",
            "coalesce(source, origin) AS source",
        )
        previous_df = distances_df
        distances_df = materialize(
            distances_df.union(_keep_shortest_arcs(paths_df.dropna(), "vertex")),
            "distances",
        )
        drop_scratch_tables(previous_df, contracted_df)
    drop_scratch_tables(arcs_df)
    return distances_df.where("startswith(vertex, 'n')").select(
        expr("substr(vertex, 2)").cast(links_df.schema["node"].dataType).alias("node"),
        expr("int(steps div 2) AS hops"),
        "source",
    )


# Chebyshev acceleration: step sizes are the reciprocals of the Chebyshev nodes on [1/2, 1], the eigenvalue range of
# the smoothing equations. They damp all error components about equally, so 7 steps match 17 unaccelerated ones.
_SMOOTHING_STEP_SIZES = [
    1 / (0.75 + 0.25 * math.cos((2 * step + 1) * math.pi / 14)) for step in range(7)
]


def _apply_smoothing_step(
    shared_links_df: DataFrame, nodes_df: DataFrame, step_size: float
) -> DataFrame:
    # The mean of a single-node hub equals that node's value, so only shared hubs contribute to the residual.
    return (
        lookup(shared_links_df, nodes_df, "node", "inner")
        .withColumn("hub_value", avg("value").over(Window.partitionBy("hub")))
        .groupBy("node")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in ("own", "hubs", "value")),
            expr("sum(hub_value - value) AS pull"),
        )
        .withColumn("residual", expr("(own - value + pull / hubs) / 2"))
        .selectExpr(
            "node",
            "own",
            "hubs",
            f"value + {step_size}D * residual AS value",
            "residual",
        )
    )


def smooth_node_values(
    shared_links_df: DataFrame, nodes_df: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for a ``value`` per node that equally weights its ``own`` value and the mean of its hubs' means.

    ``nodes_df`` has ``node``, ``own`` and the hub count ``hubs``. ``shared_links_df`` holds the links of multi-node
    hubs; the caller must cap the size of those hubs. Iterates until ``2 * abs(residual) / max(own, 1)`` is at most
    ``tolerance`` for every node, which bounds the relative error by ``tolerance`` when ``own`` values are at least 1.
    """
    smoothed_df = nodes_df.withColumn("value", col("own"))
    error = math.inf
    while error is not None and error > tolerance:
        previous_df = smoothed_df
        for step_size in (*_SMOOTHING_STEP_SIZES, 1):
            smoothed_df = _apply_smoothing_step(shared_links_df, smoothed_df, step_size)
        max_relative_residual = expr("max(2 * abs(residual) / greatest(own, 1))")
        smoothed_df, error = materialize_with_metric(
            smoothed_df, "smoothed", max_relative_residual
        )
        drop_scratch_tables(previous_df)
    result_df = nodes_df.join(smoothed_df.select("node", "value"), "node", "left")
    return result_df.selectExpr("node", "own", "coalesce(value, own) AS value")
