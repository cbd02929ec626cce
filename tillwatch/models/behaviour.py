"""K-means clustering of buyers by behaviour.

Most buyers share a few feature vectors, such as all zeros, so randomly initialized k-means often converges to a poor
local optimum or leaves clusters empty. Centroids are therefore initialized from a coarse histogram and then refined
over all buyers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, expr, rint, struct

from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, drop_scratch_tables

# Each feature is the share of a buyer's orders that meet its condition.
SHARE_CONDITIONS = {
    "coupon_share": "coupon_used_flag = 1",
    "failure_share": "failed_attempts > 0",
    "rto_share": "rto_flag = 1",
    "refund_share": "refund_flag = 1",
}

_GRID_STEPS = 10
_INIT_RUNS = 20
_INIT_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-10


def compute_behaviour_shares(orders: DataFrame) -> DataFrame:
    """Compute each buyer's ``SHARE_CONDITIONS`` features from orders joined with their payments and outcomes."""
    shares = [
        expr(f"avg(int({condition})) AS {name}")
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return orders.where("user_id IS NOT NULL").groupBy("user_id").agg(*shares)


def _weighted_centroid() -> Column:
    return array(
        *(
            expr(f"round(sum({name} * users) / sum(users), 12)")
            for name in SHARE_CONDITIONS
        )
    ).alias("centre")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_CONDITIONS, centroid)
        )
        candidates.append(
            expr(f"struct({distance_sql} AS distance, {cluster_id} AS cluster_id)")
        )
    return array_min(array(*candidates))


def _init_centroids(points: DataFrame, n_clusters: int, seed: int) -> list[list[float]]:
    """Return the centroids from the best of several k-means++ runs on a histogram of the points (at most 11^4 cells)."""
    grid = points.groupBy(*(rint(col(name) * _GRID_STEPS) for name in SHARE_CONDITIONS))
    cells = sorted(
        grid.agg(_weighted_centroid(), F.sum("users").alias("users")).collect()
    )
    if len(cells) <= n_clusters:
        return [cell.centre for cell in cells] or [[0.0] * len(SHARE_CONDITIONS)]
    cell_means = np.array([cell.centre for cell in cells])
    weights = np.array([cell.users for cell in cells], float)
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = cell_means[:0]
        sampling_weights = weights
        for _ in range(n_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_INIT_MAX_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (assignments == np.unique(assignments)[:, None])
            centroids, previous = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_INIT_RUNS))
    return sorted(
        min(
            runs,
            key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
        ).tolist()
    )


def fit_centroids(
    shares: DataFrame, n_clusters: int, seed: int, max_passes: int = 1000
) -> list[list[float]]:
    """Run Lloyd's algorithm over the distinct points until convergence, reinitializing empty clusters.

    Raises ``RuntimeError`` if the centroids have not converged after ``max_passes``.
    """
    points = materialize(
        shares.groupBy(*SHARE_CONDITIONS).agg(count("*").alias("users")),
        "behaviour-points",
    )
    centroids = _init_centroids(points, n_clusters, seed)
    farthest = F.max(
        struct("nearest.distance", array(*SHARE_CONDITIONS).alias("point"))
    ).alias("farthest")
    for _ in range(max_passes):
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        clusters = sorted(
            assigned.groupBy("nearest.cluster_id")
            .agg(_weighted_centroid(), farthest)
            .collect()
        )
        updated = [cluster.centre for cluster in clusters] or centroids
        outliers = [
            cluster.farthest
            for cluster in clusters
            if cluster.farthest.distance > _CONVERGENCE_TOLERANCE**2
        ]
        if len(updated) < n_clusters and outliers:
            updated.append(max(outliers).point)
        if len(updated) == len(centroids) and np.allclose(
            updated, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            drop_scratch_tables(points)
            return centroids
        centroids = updated
    raise RuntimeError(
        f"the behaviour clusters have not settled after {max_passes} passes"
    )


def cluster_buyers(
    orders: DataFrame, output: Output, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's shares and ``cluster_id``, and publish cluster sizes and means as ``behaviour_centres``."""
    shares = materialize(compute_behaviour_shares(orders), "behaviour")
    clustered = shares.withColumn(
        "cluster_id",
        _nearest_centroid(fit_centroids(shares, n_clusters, seed))["cluster_id"],
    )
    means = [avg(name).alias(name) for name in SHARE_CONDITIONS]
    output.publish(
        "behaviour_centres",
        clustered.groupBy("cluster_id").agg(count("*").alias("users"), *means),
    )
    return clustered
