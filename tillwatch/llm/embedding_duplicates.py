"""Cluster near-duplicate embeddings with multi-pass, sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to the signs of random projections and sorts the vectors by hash. Each vector is compared
with a window of its successors. If a bucket of vectors with the same hash prefix exceeds the window, as in a dense
cluster, the whole bucket is compared so that the window drops no match within it. The sorted vectors are split into
blocks, and a task multiplies one pair of blocks (a tile) at a time.

Passes are merged without materializing every pair in a cluster: a pair is counted in the first pass where its prefixes
match. Only the few pairs that fall within a window but never share a prefix are emitted explicitly and deduplicated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, shiftright, size, struct

from tillwatch.llm.arrays import Ragged, merge_components
from tillwatch.llm.batches import make_batched_udf
from tillwatch.llm.frames import (
    deduplicate_by_id,
    get_shuffle_partitions,
    shuffles_released,
)
from tillwatch.operators.graph import connected_components_from_pairs
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_rank
from tillwatch.sources.scratch import materialize

_HASH_BITS = 48
_GROUP_KEYS = ["pass", "label", "dimensions"]
_TILE_RESULT_SCHEMA = "vec_id long, partner long, n_links long, is_listed boolean"
_IS_COMPARABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""


@dataclass(frozen=True)
class _LshPlan:
    threshold: float
    window: int
    block_size: int
    leading_bits: int
    passes: int
    seed: int


def _normalize_rows(vectors: Ragged) -> np.ndarray:
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_hashes(vectors: Ragged, plan: _LshPlan) -> Ragged:
    """Return one hash per vector and pass, built from the sign bits of the vector's random projections."""
    hashes = np.zeros((len(vectors), plan.passes), np.int64)
    for dimensions in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dimensions)
        unit_vectors = _normalize_rows(vectors.take(rows))
        rng = np.random.default_rng(plan.seed)
        for pass_idx in range(plan.passes):
            signs = unit_vectors @ rng.standard_normal((dimensions, _HASH_BITS)) > 0
            hashes[rows, pass_idx] = signs @ (1 << np.arange(_HASH_BITS))
    return Ragged(hashes.ravel(), np.arange(len(vectors) + 1) * plan.passes)


def _seats(vectors_df: DataFrame, plan: _LshPlan) -> DataFrame:
    """Assign vectors to tiles in each pass, with their ``rank`` and the last rank to compare against (``reach``)."""
    hashed_df = vectors_df.select(
        "vec_id", "label", "dimensions", posexplode("hashes").alias("pass", "hash")
    )
    ranked_df = with_rank(hashed_df, [*_GROUP_KEYS, "hash", "vec_id"])
    ranked_df = ranked_df.withColumn(
        "leading", shiftright("hash", _HASH_BITS - plan.leading_bits)
    )
    buckets_df = ranked_df.groupBy(*_GROUP_KEYS, "leading").agg(
        expr("min(rank) AS first"), expr("max(rank) AS last")
    )
    ranges_df = lookup(
        ranked_df,
        buckets_df.where(f"last - first > {plan.window}"),
        [*_GROUP_KEYS, "leading"],
    ).selectExpr(
        *_GROUP_KEYS,
        "vec_id",
        "rank",
        f"greatest(least(rank - {plan.window}, first), 0) AS since",
        f"greatest(rank + {plan.window}, last) AS reach",
        f"rank DIV {plan.block_size} AS block",
    )
    paired_blocks = expr(
        f"explode(sequence(since DIV {plan.block_size}, reach DIV {plan.block_size}))"
    )
    return ranges_df.withColumn("partner", paired_blocks).selectExpr(
        *_GROUP_KEYS,
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "vec_id",
        "rank",
        "reach",
    )


def _compare_tile(tile: pa.Table, plan: _LshPlan) -> pa.Table:
    """Return each vector's count of new links and its component root (``partner``), followed by the explicit pairs."""
    tile = tile.sort_by("vec_id").combine_chunks()
    vec_ids, ranks, max_ranks, copies = (
        tile[name].to_numpy() for name in ("vec_id", "rank", "reach", "copies")
    )
    current_pass, low_block, high_block = (
        tile[name][0].as_py() for name in ("pass", "low_block", "high_block")
    )
    unit_vectors = _normalize_rows(Ragged.from_lists(tile["embedding"].chunk(0)))
    prefixes = (
        Ragged.from_lists(tile["hashes"].chunk(0)).values.reshape(len(tile), -1)
        >> _HASH_BITS - plan.leading_bits
    )
    low_rows, high_rows = (
        np.flatnonzero(ranks // plan.block_size == block)
        for block in (low_block, high_block)
    )
    is_candidate = (ranks[low_rows, None] < ranks[high_rows]) & (
        ranks[high_rows] <= max_ranks[low_rows, None]
    )
    left, right = np.nonzero(
        is_candidate
        & (unit_vectors[low_rows] @ unit_vectors[high_rows].T >= plan.threshold)
    )
    pairs = counted_pairs = np.stack([low_rows[left], high_rows[right]])
    for pass_idx, pass_prefixes in enumerate(prefixes.T):
        same_prefix = pass_prefixes[pairs[0]] == pass_prefixes[pairs[1]]
        counted_pairs = (
            pairs[:, same_prefix] if pass_idx == current_pass else counted_pairs
        )
        pairs = pairs[:, ~same_prefix]

    n_links = np.bincount(
        counted_pairs.ravel(), copies[counted_pairs[::-1].ravel()], len(tile)
    ).astype(np.int64)
    linked_rows = np.flatnonzero(n_links)
    roots = merge_components(np.arange(len(tile)), *counted_pairs)
    src_rows = pairs.ravel()
    dst_rows = pairs[::-1].ravel()
    columns = [
        vec_ids[np.append(linked_rows, src_rows)],
        vec_ids[np.append(roots[linked_rows], dst_rows)],
        np.append(n_links[linked_rows], copies[dst_rows]),
        np.arange(len(linked_rows) + len(src_rows)) >= len(linked_rows),
    ]
    return pa.table(columns, names=_TILE_RESULT_SCHEMA.split()[::2])


def cluster_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    window: int = 32,
    miss_chance: float = 1e-5,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the cluster's smallest id) and a ``kept`` flag per vector.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. Identical vectors are compared only once. The hash prefix is long enough
    for buckets of unrelated vectors to fit in a ``window``, and the number of passes limits the probability of missing
    a pair exactly at the threshold to ``miss_chance``. More similar pairs are missed far less often, and pairs below
    the threshold are never linked.

    A row is kept without links if its id, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    greatest vector and label. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    spark = vectors_df.sparkSession
    df = vectors_df.select(
        col("vec_id").cast("long"), struct("embedding", "label").alias("point")
    )
    df = deduplicate_by_id(df, "vec_id", "point").select("vec_id", "point.*")
    valid_df = df.where(_IS_COMPARABLE)
    grouped_vectors = valid_df.groupBy("label", "embedding")
    distinct_df = grouped_vectors.agg(
        expr("min(vec_id) AS vec_id"), expr("count(*) AS copies")
    )

    max_label_count = (
        df.where("label IS NOT NULL")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    leading_bits = min((max_label_count // window).bit_length(), _HASH_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** leading_bits
    num_passes = (
        math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))
        if leading_bits
        else 1
    )
    plan = _LshPlan(threshold, window, block_size, leading_bits, num_passes, seed)

    def hash_vectors(embeddings: pa.ListArray) -> pa.Array:
        return _compute_lsh_hashes(Ragged.from_lists(embeddings), plan).to_lists()

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, plan)

    hashes = make_batched_udf(spark, hash_vectors, "array<long>")("embedding")
    with shuffles_released(spark):
        hashed_df = materialize(
            distinct_df.withColumns(
                {"dimensions": size("embedding"), "hashes": hashes}
            ),
            "points",
        )
        assignments_df = lookup(
            _seats(hashed_df, plan),
            hashed_df.drop("label", "dimensions"),
            "vec_id",
            "inner",
        )
        tile_keys = [*_GROUP_KEYS, "low_block", "high_block"]
        tiles = assignments_df.repartition(
            get_shuffle_partitions(spark), *tile_keys
        ).groupBy(*tile_keys)
        matches_df = materialize(
            tiles.applyInArrow(compare_tile, _TILE_RESULT_SCHEMA), "close-vectors"
        )
        components_df = connected_components_from_pairs(
            matches_df.select("vec_id", "partner")
        ).toDF("vec_id", "component")

    deduped_matches_df = matches_df.where("NOT is_listed").union(
        matches_df.where("is_listed").distinct()
    )
    link_counts_df = deduped_matches_df.groupBy("vec_id").agg(
        expr("sum(n_links) AS n_links")
    )
    clusters_df = hashed_df.join(link_counts_df, "vec_id", "left").join(
        components_df, "vec_id", "left"
    )
    clusters_df = clusters_df.selectExpr(
        "label",
        "embedding",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    membership_df = lookup(valid_df, clusters_df, ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = df.where(f"NOT ({_IS_COMPARABLE})").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return membership_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
