"""Find dense subgraphs (blocks) in each component of a bipartite graph of ``(node, hub)`` links by greedy peeling.

Density is the number of links per vertex. Stars and chains of any size have a density below 1. Exceeding that requires
multiple nodes sharing multiple hubs.

Each pass removes all low-degree vertices from all components in parallel (Bahmani, Kumar and Vassilvitskii, "Densest
Subgraph in Streaming and MapReduce", 2012). As in ``graph``, every step is an aggregation or a ``lookup``.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, lit

from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
)


def iter_peeling_passes(links_df: DataFrame, epsilon: float) -> Iterator[DataFrame]:
    """Yield the materialized links remaining before each pass, with their ``component`` and its ``density``.

    Every second pass removes vertices whose degree is at most ``1 + epsilon`` times the mean. The surviving fraction is
    below ``1 / (1 + epsilon)``, so the number of passes is logarithmic. The other passes remove only vertices that
    lower the density, which prunes a block's loosely attached vertices before the block itself is removed.

    The degree threshold is capped by a limit that at most doubles between passes, so vertices bridging a moderately
    dense block and a much denser one are removed before the sparser block is.
    """
    for pass_index in count():
        node_degrees_df, hub_degrees_df = (
            links_df.groupBy(side, "component").agg(expr(f"count(*) {side}_links"))
            for side in ("node", "hub")
        )
        densities_df = (
            union_all([node_degrees_df, hub_degrees_df])
            .groupBy("component")
            .agg(expr("sum(node_links) / count(*) AS density"))
        )
        with_degrees_df = lookup(
            lookup(links_df, node_degrees_df.drop("component"), "node"),
            hub_degrees_df.drop("component"),
            "hub",
        )
        threshold = f"least(density * {2 * (1 + epsilon) if pass_index % 2 else 1}D, pow(2, {(pass_index + 1) // 2}))"
        keep_expr = f"least(node_links, hub_links) > {threshold} AS stays"
        flagged_df = lookup(with_degrees_df, densities_df, "component").selectExpr(
            *links_df.columns, "density", keep_expr
        )
        flagged_df, has_remaining_links = materialize_with_metric(
            flagged_df, "peeled", bool_or("stays")
        )
        yield flagged_df.drop("stays")
        if not has_remaining_links:
            return
        links_df = flagged_df.where("stays").select(links_df.columns)


def _pieces(passes_df: DataFrame) -> DataFrame:
    """Materialize each pass's links with their connected subgraph as ``piece``: the pass and its smallest node."""
    keyed_df = passes_df.selectExpr(
        "*", "struct(pass, node) AS staged_node", "struct(pass, hub) AS staged_hub"
    )
    subgraphs_df = connected_components(
        keyed_df.selectExpr("staged_node AS node", "staged_hub AS hub")
    )
    labelled_df = lookup(
        keyed_df, subgraphs_df.toDF("staged_node", "piece"), "staged_node", "inner"
    )
    return materialize(
        labelled_df.select("component", "node", "hub", "piece"), "pieces"
    )


def _select_density_peaks(subgraphs_df: DataFrame) -> DataFrame:
    """Return each maximal ``piece`` containing no denser one, with its ``density``. A node is in one piece per pass."""
    density = expr("count(*) / (count(DISTINCT node) + count(DISTINCT hub)) AS density")
    members_df = lookup(
        subgraphs_df.select("node", "piece").distinct(),
        subgraphs_df.groupBy("piece").agg(density),
        "piece",
    )
    max_nested_density = F.max("density").over(
        Window.partitionBy("node").orderBy(desc("piece"))
    )
    members_df = materialize(
        members_df.withColumn("is_beaten", max_nested_density > col("density")),
        "members",
    )
    candidates_df = lookup(
        members_df,
        members_df.where("is_beaten").select("piece").distinct(),
        "piece",
        "left_anti",
    )
    return (
        candidates_df.groupBy("node")
        .agg(expr("min(struct(piece, density)) AS peak"))
        .select("peak.*")
        .distinct()
    )


def find_densest_blocks(links_df: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Return the links of the dense blocks in each multi-node ``component``, with their ``block`` and its ``density``.

    Peeling splits a component into nested connected subgraphs. A block is a maximal such subgraph that contains no
    denser one, identified by its smallest node. Blocks are therefore connected and vertex-disjoint, and a dense block
    does not mask others in its component. Each component's densest block is a ``2 * (1 + epsilon)``-approximation of
    its densest subgraph.
    """
    if epsilon <= 0:
        raise ValueError("slack must be positive")

    def compute_blocks() -> DataFrame:
        labelled_df = materialize(
            lookup(links_df, connected_components(links_df), "node", "inner"),
            "components",
        )
        passes = iter_peeling_passes(
            labelled_df.select("component", "node", "hub"), epsilon
        )
        subgraphs_df = _pieces(
            union_all(
                pass_df.withColumn("pass", lit(pass_index))
                for pass_index, pass_df in enumerate(passes)
            )
        )
        blocks_df = lookup(
            subgraphs_df, _select_density_peaks(subgraphs_df), "piece", "inner"
        )
        return blocks_df.selectExpr(
            "component", "piece.node AS block", "node", "hub", "density"
        )

    return materialize_result(links_df.sparkSession, compute_blocks, "dense-blocks")
