"""Tests comparing graph algorithms with brute-force references on chains, a star, a clique and a random graph."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.support import make_df, select, collect_sorted_rows
from tillwatch.detectors.crews import detect_communities
from tillwatch.detectors.rings import build_device_links
from tillwatch.operators import graph
from tillwatch.plans import rings

LINKS_SCHEMA = "node bigint, hub string"


@pytest.fixture(scope="module")
def links():
    rng = Random(5)
    nodes = iter(rng.sample(range(2**60, 2**60 + 1000), 1000))
    chain, random_nodes, star = (
        [next(nodes) for _ in range(size)] for size in (150, 60, 40)
    )
    edges = {
        (node, f"chain-{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    }
    edges |= {
        (rng.choice(random_nodes), f"tangle-{rng.randrange(60)}") for _ in range(110)
    }
    edges |= {(node, f"ray-{leaf}") for leaf in star for node in (leaf, max(star))}
    edges |= {(next(nodes), "clique") for _ in range(8)}
    return sorted(edges)


def build_adjacency(links):
    nodes_by_hub = defaultdict(set)
    adjacency = defaultdict(set)
    for node, hub in links:
        nodes_by_hub[hub].add(node)
    for node, hub in links:
        adjacency[node] |= nodes_by_hub[hub] - {node}
    return adjacency


def reference_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_smoothed_scores(links, base_scores):
    """Compute the exact smoothed scores by solving the dense linear system."""
    nodes, hubs = (
        {value: index for index, value in enumerate(sorted(set(column)))}
        for column in zip(*links)
    )
    incidence = np.zeros((len(nodes), len(hubs)))
    for node, hub in links:
        incidence[nodes[node], hubs[hub]] = 1
    transition = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                2 * np.eye(len(nodes)) - transition,
                [base_scores[node] for node in nodes],
            ),
        )
    )


def test_connected_components_match_bfs(sharded, links):
    adjacency = build_adjacency(links)
    expected = sorted(
        (node, min(reference_distances(node, adjacency)))
        for node in list(adjacency)
        if adjacency[node]
    )
    assert (
        collect_sorted_rows(
            graph.connected_components(make_df(sharded, LINKS_SCHEMA, links))
        )
        == expected
    )


def test_nearest_sources_match_bfs_in_bounded_iterations(spark, links, caplog):
    nodes = sorted({node for node, _ in links})
    graph_copy = [(node + 1000, f"twin-{hub}") for node, hub in links]
    long_chain = [
        (node, f"long-{node + offset}")
        for node in range(10_000, 15_000)
        for offset in (0, 1)
    ]
    ladder = [
        (node, f"rung-{node // 2 + offset}")
        for node in range(20_000, 21_000)
        for offset in (0, 1)
    ]
    dense = [
        (node, f"dense-{node * factor % 37}")
        for node in range(30_000, 30_100)
        for factor in (1, 2, 3, 5, 7)
    ]
    links = sorted({*links, *graph_copy, *long_chain, *ladder, *dense})
    sources = [
        *nodes[::97],
        *(node + 1000 for node in nodes[::23]),
        7,
        10_000,
        20_000,
        20_997,
        30_001,
        30_050,
    ]
    adjacency, nearest = build_adjacency(links), {}
    for source in sources:
        for node, hops in reference_distances(source, adjacency).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    with caplog.at_level("INFO", "tillwatch"):
        result = graph.find_nearest_sources(
            make_df(spark, LINKS_SCHEMA, links),
            make_df(spark, "node bigint", zip(sources * 2)),
        )
    assert collect_sorted_rows(result) == sorted(
        (node, *hops_and_source) for node, hops_and_source in nearest.items()
    )
    main_thread_messages = [
        record.message for record in caplog.records if record.threadName == "MainThread"
    ]
    assert main_thread_messages.count("computing leaving") < 40


@pytest.mark.parametrize("tolerance", [1e-3, 1e-7])
def test_smoothing_converges_within_tolerance(spark, links, tolerance):
    rng = Random(2)
    degrees = Counter(node for node, _ in links)
    hub_sizes = Counter(hub for _, hub in links)
    base_scores = {node: rng.choices([1.0, 100.0], [9, 1])[0] for node in degrees}
    nodes = make_df(
        spark,
        "node bigint, own double, hubs bigint",
        [(node, base_scores[node], degrees[node]) for node in base_scores],
    )
    shared_links = make_df(
        spark, LINKS_SCHEMA, [link for link in links if hub_sizes[link[1]] > 1]
    )
    actual = dict(
        collect_sorted_rows(
            graph.smooth_node_values(shared_links, nodes, tolerance).drop("own")
        )
    )
    assert actual == pytest.approx(
        reference_smoothed_scores(links, base_scores), rel=tolerance
    )


def test_device_links_exclude_devices_with_more_than_fifty_users(spark):
    rows = [
        (user, device)
        for device, user_count in {"family": 50, "kiosk": 51, "": 2}.items()
        for user in range(user_count)
    ]
    user_devices = make_df(
        spark, "user_id bigint, device_id string", [*rows, (None, "family"), (1, None)]
    )
    assert collect_sorted_rows(
        build_device_links(user_devices, user_devices).groupBy("hub").count()
    ) == [("family", 50)]


def test_network_risk_matches_reference_on_dirty_data(spark, unruly_dir):
    links = collect_sorted_rows(select(unruly_dir, "FROM device_links"))
    mean_scores = dict(
        collect_sorted_rows(
            select(
                unruly_dir,
                "SELECT user_id, avg(risk_score) FROM scored_orders GROUP BY ALL",
            )
        )
    )
    base_scores = {user: mean_scores.get(user, 1.0) for user, _ in links}
    result = rings.network_risk_scores(spark, unruly_dir)
    assert dict(collect_sorted_rows(result.drop("network_risk"))) == pytest.approx(
        base_scores
    )
    assert dict(collect_sorted_rows(result.drop("own_risk"))) == pytest.approx(
        reference_smoothed_scores(links, base_scores), rel=1e-3
    )


def test_community_detection_separates_groups_joined_by_weak_links(spark):
    groups = [list(range(start, start + 9)) for start in (100, 200, 300)]
    edges = [
        (user, f"{group[0]}-{(user + offset) % 3}", 3)
        for group in groups
        for user in group
        for offset in (0, 1)
    ]
    edges += [(108, "resold", 1), (200, "resold", 1), (208, "300-0", 1)]
    communities = defaultdict(list)
    for user, community_id in collect_sorted_rows(
        detect_communities(make_df(spark, f"{LINKS_SCHEMA}, weight int", edges))
    ):
        communities[community_id].append(user)
    assert sorted(communities.values()) == groups


def test_communities_partition_rings_into_connected_subgraphs(spark, medium_dir):
    result = rings.ring_communities(spark, medium_dir)
    ring_members = select(
        medium_dir, "SELECT user_id, ring_id, ring_users FROM account_rings"
    )
    assert collect_sorted_rows(
        result.select("user_id", "ring_id", "ring_users")
    ) == collect_sorted_rows(ring_members)

    links = collect_sorted_rows(select(medium_dir, "FROM device_links"))
    communities = defaultdict(set)
    for user, *community_key in collect_sorted_rows(
        result.select("user_id", "crew_id", "crew_users", "ring_users")
    ):
        communities[tuple(community_key)].add(user)
    assert max(ring_size for *_, ring_size in communities) > 50
    for (community_id, community_size, ring_size), members in communities.items():
        subgraph = build_adjacency([link for link in links if link[0] in members])
        assert reference_distances(community_id, subgraph).keys() == members
        assert community_id == min(members) and community_size == len(members) <= 50
        assert ring_size > 12 or community_size == ring_size
