"""Test dense block detection against brute force on small graphs and on a block planted in a large fraud ring."""

import math
from collections import defaultdict
from itertools import combinations
from random import Random

from pyspark.sql.functions import lit

from tests.support import make_df, collect_sorted_rows, write_shop
from tillwatch.operators.peeling import find_densest_blocks, iter_peeling_passes
from tillwatch.plans.rings import coupon_dense_blocks

LINKS_SCHEMA = "node bigint, hub string"


def density(edges: list[tuple]) -> float:
    return len(edges) / max(len({vertex for edge in edges for vertex in edge}), 1)


def brute_force_max_density(edges: list[tuple]) -> float:
    vertices = {vertex for edge in edges for vertex in edge}
    subsets = (
        set(subset)
        for size in range(2, len(vertices) + 1)
        for subset in combinations(vertices, size)
    )
    return max(
        density([edge for edge in edges if subset.issuperset(edge)])
        for subset in subsets
    )


def collect_dense_blocks(spark, edges: list[tuple]) -> dict[tuple, list[tuple]]:
    blocks = defaultdict(list)
    for component, block, *edge, block_density in collect_sorted_rows(
        find_densest_blocks(make_df(spark, LINKS_SCHEMA, edges))
    ):
        blocks[component, block, block_density].append(tuple(edge))
    return blocks


def test_blocks_are_disjoint_and_densest_meets_approximation_bound(sharded):
    rng, graphs = Random(0), {}
    for base_id in range(0, 400, 10):
        edge_prob = rng.uniform(0.1, 0.7)
        pairs = (
            (node, hub)
            for node in range(6)
            for hub in range(4)
            if hub == 0 or rng.random() < edge_prob
        )
        graphs[base_id] = [(base_id + node, f"{base_id}-{hub}") for node, hub in pairs]
    blocks = collect_dense_blocks(sharded, sum(graphs.values(), []))
    max_density = defaultdict(float)
    for (component, block, block_density), edges in blocks.items():
        assert (
            set(edges) <= set(graphs[component])
            and block_density == density(edges)
            and block == min(edges)[0]
        )
        max_density[component] = max(max_density[component], block_density)
    assert sorted(max_density) == list(graphs)
    assert all(
        2.2 * max_density[component] >= brute_force_max_density(edges)
        for component, edges in graphs.items()
    )
    vertices = [
        vertex
        for edges in blocks.values()
        for vertex in {endpoint for edge in edges for endpoint in edge}
    ]
    assert len(vertices) == len(set(vertices))


def test_each_biclique_is_a_separate_block_even_when_connected_to_a_denser_one(spark):
    biclique_sizes = {0: (300, 12), 1000: (8, 3), 2000: (8, 3), 3000: (20, 5)}
    bicliques = {
        base_id: sorted(
            (base_id + node, f"{base_id}-{hub}")
            for node in range(num_nodes)
            for hub in range(num_hubs)
        )
        for base_id, (num_nodes, num_hubs) in biclique_sizes.items()
    }
    bridges = [
        (9000 + base_id, hub)
        for base_id in list(biclique_sizes)[1:]
        for hub in ("0-0", f"{base_id}-0")
    ]
    blocks = collect_dense_blocks(spark, sum(bicliques.values(), bridges))
    assert blocks == {
        (0, base_id, density(edges)): edges for base_id, edges in bicliques.items()
    }


def test_pass_count_is_logarithmic_for_long_path_and_large_star(spark):
    edges = [(node, str(node + step)) for node in range(5000) for step in (0, 1)]
    edges += [(node, "0") for node in range(5000, 10_000)]
    edges += [(node, f"own{hub}") for node in range(9) for hub in range(7)]
    passes = list(
        iter_peeling_passes(
            make_df(spark, LINKS_SCHEMA, edges).withColumn("component", lit(0)), 0.1
        )
    )
    assert len(passes) <= math.log2(len(edges))
    assert max(pass_df.first().density for pass_df in passes) == 9 * 7 / (9 + 7)


def test_detects_account_farm_in_ring_and_ignores_households_and_non_coupon_users(
    spark, tmp_path
):
    rng = Random(1)
    farm_users = range(190, 298, 9)
    non_coupon_users = range(300, 320)
    sessions = [(user, f"farm{device}") for user in farm_users for device in range(3)]
    sessions += [
        (user, f"home{owner}")
        for user in range(100, 300)
        for owner in (user, rng.randrange(99, user))
    ]
    sessions += [
        (user, f"office{device}") for user in non_coupon_users for device in range(9)
    ]
    sessions += [(user, "tablet") for user in range(400, 440)]
    shop_dir = write_shop(
        tmp_path,
        shop_sessions=[
            {"session_id": n, "user_id": user, "device_id": device}
            for n, (user, device) in enumerate(sessions)
        ],
        shop_orders=[
            {
                "order_id": n,
                "user_id": n // 2,
                "coupon_id": None if n // 2 in non_coupon_users else "NEW",
                "discount_amount": 5,
            }
            for n in range(900)
        ],
    )
    assert collect_sorted_rows(coupon_dense_blocks(spark, shop_dir)) == [
        (user, 190, 12, 3, 36 / 15, 3, 2, 10) for user in farm_users
    ]
