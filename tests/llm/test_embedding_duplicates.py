"""Tests for near-duplicate embedding detection, with a brute-force pairwise comparison as the reference."""

import math

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.support import index_by_id, reference_embedding_duplicates
from tillwatch.llm.embedding_duplicates import cluster_embedding_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit_vector_at_angle(angle: float) -> list[float]:
    return [math.cos(angle), math.sin(angle)]


def make_clustered_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 24))
    points = centroids[[0] * 150 + [*range(60)] * 3] + 0.13 * rng.standard_normal(
        (330, 24)
    )
    vectors = [
        (vector, i % 7 // 6)
        for i, vector in enumerate([*points.tolist(), *points[:20].tolist() * 3])
    ]
    vectors += [(unit_vector_at_angle(0.15 * step), 0) for step in range(25)]
    vectors += [
        (unit_vector_at_angle(angle), 2)
        for angle in (0, math.acos(0.980001), -math.acos(0.979999))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    vectors += 2 * [*((vector, 0) for vector in invalid_vectors), ([1.0, 0.0], None)]
    return [
        (int(vec_id) - 99, *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def test_matches_brute_force_when_clusters_exceed_window_and_block_size(sharded):
    rows = make_clustered_rows()
    clusters_df = cluster_embedding_duplicates(
        sharded.createDataFrame(rows, SCHEMA).coalesce(2), window=4, block_size=40
    )
    assert index_by_id(clusters_df) == reference_embedding_duplicates(rows, 0.98)


def test_sliding_window_finds_pairs_with_different_hash_prefixes_exactly_once(spark):
    rows = [(step, unit_vector_at_angle(step * math.tau / 64), 0) for step in range(64)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    clusters_df = cluster_embedding_duplicates(
        vectors_df, threshold=0.3, window=63, miss_chance=0.2
    )
    assert index_by_id(clusters_df) == reference_embedding_duplicates(rows, 0.3)


def test_handles_extreme_magnitudes_duplicate_and_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (1, [1e300, 1e300], 0),
        (1, [1e300, 1e300], 0),
        (1, [-1.0, 0.0], 0),
        (2, [1e-300, 1e-300], 0),
    ]
    vectors_df = spark.createDataFrame([*rows, (None, [1.0, 1.0], 0)], SCHEMA).coalesce(
        1
    )
    clusters_df = cluster_embedding_duplicates(
        vectors_df.withColumns(dict.fromkeys(["rank", "n_links", "point"], lit(0)))
    )
    assert index_by_id(clusters_df) == {
        1: (1, 1, 1, True),
        2: (2, 1, 1, False),
        None: (None, 0, None, True),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embedding_duplicates(
            spark.createDataFrame([], SCHEMA).coalesce(1)
        ).collect()
        == []
    )
