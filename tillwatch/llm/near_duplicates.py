"""Near-duplicate document clustering using LSH over HyperMinHash sketches, with exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest share an LSH bucket when a band of their
registers matches. Enumerating a bucket's pairs is quadratic for large clusters, so buckets are processed in two passes:

1. Compare each member only with the bucket's minimum-id document. This already connects groups of very similar texts.
2. In buckets that still contain multiple components, compare all cross-component pairs so that no edge is missed.
   Pages generated from the same template fill these buckets without being duplicates. A pair is pruned when both
   documents have too many unique shingles to reach the threshold.

Both passes split buckets into bounded-size tiles and generate pairs only within a task. Sketches filter out most
members of a tile; texts are joined in for the rest, and only a spanning set of edges is emitted after verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.arrays import (
    Ragged,
    changes,
    chunks,
    concat_ranges,
    rows_as_binary,
    run_offsets,
    merge_components,
    make_struct_array,
)
from tillwatch.llm.batches import make_batched_udf, map_batches
from tillwatch.llm.frames import (
    apply_join_hint,
    deduplicate_by_id,
    get_shuffle_partitions,
    shuffles_released,
    materialize_for_join,
    sanitized_text,
    with_struct_fields,
)
from tillwatch.llm.hyperminhash import (
    NUM_BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    compute_shingle_sets,
    compute_sketches,
)
from tillwatch.operators.graph import connected_components_from_pairs
from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
    drop_scratch_tables,
)

# Maximum probability that a pair exactly at the threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5
# Larger documents occupy multiple slots in a block, so that a tile's texts fit in memory.
_SHINGLES_PER_SLOT = 2048
# Up to this many components per bucket, comparing sketches is cheaper than shuffling shingles to prune pairs.
_SMALL_BUCKET_COMPONENTS = 64
_TILE_KEYS = ["bucket", "band", "low_block", "high_block"]


@dataclass(frozen=True)
class _JaccardThreshold:
    shingle_words: int
    threshold: Fraction

    @property
    def band_size(self) -> int:
        """Maximum registers per band within ``_FALSE_NEGATIVE_RATE``, e.g. 6 (42 bands) for a threshold of 0.8."""
        valid_sizes = (
            size
            for size in range(1, 17)
            if (1 - self.threshold**size) ** (NUM_BUCKETS // size)
            <= _FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    @property
    def lowest_estimate(self) -> float:
        """Minimum Jaccard estimate for a candidate pair: six standard errors and one register below the threshold."""
        return (
            self.threshold
            - 6 * math.sqrt(self.threshold * (1 - self.threshold) / NUM_BUCKETS)
            - 1 / NUM_BUCKETS
        )

    def is_met(self, intersection: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= total * self.threshold.numerator
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return Ragged.from_strings(column).values.view("<u2").reshape(-1, NUM_BUCKETS)


def _generate_candidate_pairs(
    bands: pa.Array,
    tiles: pa.ListArray,
    registers: np.ndarray,
    criterion: _JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs from different sides and components of a tile with similar sketches and no earlier band match."""
    members = tiles.flatten()
    sides, components, sizes = (
        members.field(name).to_numpy() for name in ("side", "component", "n_shingles")
    )
    layout = Ragged.of_lengths(sides, tiles.value_lengths().to_numpy())
    tile_ids = layout.owners
    band_keys = compute_band_keys(registers, criterion.band_size)
    side_offsets = run_offsets(changes(tile_ids, sides))
    partner_starts = np.repeat(side_offsets[1:], np.diff(side_offsets))
    partner_counts = layout.offsets[tile_ids + 1] - partner_starts
    for rows in chunks(partner_counts, 8192):
        left = np.repeat(np.arange(rows.start, rows.stop), partner_counts[rows])
        right = concat_ranges(partner_starts[rows], partner_counts[rows])
        is_eligible = criterion.is_met(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        is_eligible &= components[left] != components[right]
        left = left[is_eligible]
        right = right[is_eligible]
        estimates = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        left = left[estimates >= criterion.lowest_estimate]
        right = right[estimates >= criterion.lowest_estimate]
        is_first_match = (band_keys[left] == band_keys[right]).argmax(
            axis=1
        ) >= bands.to_numpy()[tile_ids[left]]
        yield left[is_first_match], right[is_first_match]


def _verify_and_cluster_pairs(
    shingle_sets: Ragged,
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    criterion: _JaccardThreshold,
) -> np.ndarray:
    """Verify pairs and return the lowest index in each set's component. Already connected pairs are skipped."""
    roots = np.arange(len(shingle_sets))
    sizes = shingle_sets.lengths
    encoded_sets = Ragged(
        pa.array(shingle_sets.values).dictionary_encode().indices.to_numpy(),
        shingle_sets.offsets,
    )
    for left_indices, right_indices in pairs:
        for chunk in chunks(sizes[left_indices], 1 << 16):
            is_disconnected = roots[left_indices[chunk]] != roots[right_indices[chunk]]
            left = left_indices[chunk][is_disconnected]
            right = right_indices[chunk][is_disconnected]
            paired_sets = encoded_sets.take(np.column_stack([left, right]).ravel())
            union_sizes = Ragged.of_distinct(
                paired_sets.values, paired_sets.owners >> 1, len(left)
            ).lengths
            is_match = criterion.is_met(
                sizes[left] + sizes[right] - union_sizes, union_sizes
            )
            roots = merge_components(roots, left[is_match], right[is_match])
    return roots


def _seats(members: DataFrame, block_size: int) -> DataFrame:
    """Split multi-component buckets into blocks and assign each member to the tiles (block pairs) for its block.

    The largest component gets dedicated blocks, which are never paired with each other.
    """
    slots_expr = (
        f"least(greatest(n_shingles DIV {_SHINGLES_PER_SLOT}, 1), {block_size})"
    )
    bucket_layouts = (
        members.groupBy("bucket", "component")
        .agg(expr(f"sum({slots_expr}) AS places"))
        .groupBy("bucket")
        .agg(
            *map(
                expr,
                (
                    "max(struct(places, component)) AS top",
                    "sum(places) AS places",
                    "count(*) AS parts",
                ),
            )
        )
        .where("parts > 1")
        .selectExpr(
            "bucket",
            "parts",
            "top.component AS largest",
            f"ceil((places - top.places) / {block_size}) AS mixed_blocks",
            f"ceil(top.places / {block_size}) AS own_blocks",
        )
    )
    block_expr = """if(component = largest,
                  mixed_blocks + pmod(xxhash64(doc_id), own_blocks), pmod(xxhash64(doc_id), mixed_blocks))"""
    partners_expr = """if(component = largest,
                     sequence(0, mixed_blocks - 1),
                     sequence(if(parts = 2, mixed_blocks, 0), mixed_blocks + own_blocks - 1))"""
    return (
        lookup(members, bucket_layouts, "bucket", "inner")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "bucket",
            "band",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "if(block = partner, component, block) AS side",
            "doc_id",
            "component",
            "n_shingles",
        )
    )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Group assignments into one row per tile, with its band and its members sorted by side."""
    member = struct("side", *(name for name in assignments.columns if name != "side"))
    tiles = assignments.repartition(
        get_shuffle_partitions(assignments.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.agg(sort_array(collect_list(member)).alias("members")).select(
        "band", "members"
    )


def _links(
    members: DataFrame,
    shingle_sets: DataFrame,
    docs: DataFrame,
    criterion: _JaccardThreshold,
    block_size: int,
) -> DataFrame:
    """Return edges from ``high`` to ``low`` connecting all near duplicates in different components of a bucket."""

    def filter_candidates(
        bands: pa.Array, tiles: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        tile_members = pa.RecordBatch.from_struct_array(tiles.flatten())
        is_candidate = np.zeros(len(tile_members), bool)
        for left, right in _generate_candidate_pairs(
            bands, tiles, _decode_registers(tile_members["registers"]), criterion
        ):
            is_candidate[left] = is_candidate[right] = True
        yield tile_members.select(assignment_columns).filter(is_candidate)

    def verify_candidates(
        bands: pa.Array, tiles: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = tiles.flatten().field("doc_id").to_numpy()
        shingles = compute_shingle_sets(
            tiles.flatten().field("text"), criterion.shingle_words
        )
        root_ids = doc_ids[
            _verify_and_cluster_pairs(
                shingles,
                _generate_candidate_pairs(
                    bands, tiles, compute_sketches(shingles), criterion
                ),
                criterion,
            )
        ]
        low = np.minimum(doc_ids, root_ids)
        high = np.maximum(doc_ids, root_ids)
        yield pa.record_batch({"high": high[high > low], "low": low[high > low]})

    assignments = _seats(members, block_size)
    assignment_columns = assignments.columns
    with_sketches = lookup(
        assignments, shingle_sets.select("doc_id", "registers"), "doc_id", "inner"
    )
    schema = ", ".join(map(" ".join, assignments.dtypes))
    candidates = materialize_for_join(
        map_batches(_build_tiles(with_sketches), filter_candidates, schema),
        "likely-duplicates",
    )
    return map_batches(
        _build_tiles(lookup(candidates, docs, "doc_id", "inner")),
        verify_candidates,
        "high long, low long",
    )


def _relabel_with_components(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace the document ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS _label")
    return (
        lookup(rows, labels, column)
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _collapse_isolated_components(
    members: DataFrame, docs: DataFrame, criterion: _JaccardThreshold
) -> DataFrame:
    """Assign a single label to components that provably cannot match each other, so that no tile compares them.

    The smaller set in a matching pair needs at least the overlap required to match a set of its own size. A document
    that shares fewer shingles than that with all other components combined can only be the larger set in a pair, so
    two such documents cannot match.
    """

    def explode_shingles(
        doc_ids: pa.Array, components: pa.Array, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        shingle_sets = compute_shingle_sets(texts, criterion.shingle_words)
        columns = [
            doc_ids.take(shingle_sets.owners),
            components.take(shingle_sets.owners),
            shingle_sets.values.view(np.int64),
        ]
        yield pa.record_batch(columns, names=["doc_id", "component", "shingle"])

    component_counts = members.groupBy("bucket").agg(
        count_distinct("component").alias("parts")
    )
    candidates = lookup(
        members,
        component_counts.where(col("parts") > _SMALL_BUCKET_COMPONENTS).select(
            "bucket"
        ),
        "bucket",
        "left_semi",
    )
    candidates, candidate_count = materialize_with_metric(
        candidates, "mixed-buckets", count("*")
    )
    if not candidate_count:
        return members
    candidate_ids = materialize_for_join(
        candidates.select("doc_id", "component").distinct(), "suspects"
    )
    texts = lookup(candidate_ids, docs, "doc_id", "inner")
    shingles = map_batches(
        texts, explode_shingles, "doc_id long, component long, shingle long"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS is_shared"))
        .where("is_shared")
    )
    shared_count = count("is_shared")
    shingle_count = count("*")
    isolated = (
        lookup(shingles, shared_shingles, "shingle")
        .groupBy("component", "doc_id")
        .agg(
            criterion.is_met(shared_count, 2 * shingle_count - shared_count).alias(
                "could_link"
            )
        )
        .groupBy("component")
        .agg(expr("NOT bool_or(could_link) AS is_loner"))
    )
    isolated, label = materialize_with_metric(
        isolated.where("is_loner"), "loners", F.min("component")
    )
    collapsed_component = when(col("is_loner"), label).otherwise(col("component"))
    relabelled = (
        lookup(candidates, isolated, "component")
        .withColumn("component", collapsed_component)
        .drop("is_loner")
    )
    unchanged = lookup(
        members, candidates.select("bucket").distinct(), "bucket", "left_anti"
    )
    return materialize(relabelled.unionByName(unchanged), "band-components")


def _cluster_shingle_sets(
    shingle_sets: DataFrame,
    docs: DataFrame,
    criterion: _JaccardThreshold,
    block_size: int,
) -> DataFrame:
    """Map each shingle set's ``digest`` to its ``component_id``."""
    members = shingle_sets.select(
        "doc_id", "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        expr("min(doc_id) AS leader"), expr("count(*) AS size")
    )
    followers = lookup(members, buckets.where("size > 1"), "bucket", "inner").where(
        "doc_id > leader"
    )
    followers = materialize(followers, "band-followers")

    # Put a leader's followers in one component so they are compared with the leader but not with each other.
    leaders = lookup(
        shingle_sets,
        followers.selectExpr("leader AS doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    star_members = followers.selectExpr(
        "leader AS bucket", "0 AS band", "doc_id", "n_shingles", "0L AS component"
    ).distinct()
    star_members = materialize(
        star_members.union(
            leaders.selectExpr("doc_id", "0", "doc_id", "n_shingles", "1L")
        ),
        "band-stars",
    )
    first_pass = connected_components_from_pairs(
        _links(star_members, shingle_sets, docs, criterion, block_size)
    )

    remaining = followers.where("size > 2").selectExpr(
        "bucket", "band", "doc_id", "n_shingles", "doc_id AS component"
    )
    remaining = materialize(
        _relabel_with_components(remaining, "component", first_pass), "band-components"
    )
    edges = _links(
        _collapse_isolated_components(remaining, docs, criterion),
        shingle_sets,
        docs,
        criterion,
        block_size,
    )
    second_pass = connected_components_from_pairs(
        _relabel_with_components(
            _relabel_with_components(edges, "high", first_pass), "low", first_pass
        )
    )
    drop_scratch_tables(followers, star_members, remaining)
    clusters = shingle_sets.selectExpr("digest", "doc_id AS component_id")
    return _relabel_with_components(
        _relabel_with_components(clusters, "component_id", first_pass),
        "component_id",
        second_pass,
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of
    their ``shingle_words``-word shingle sets is at least ``threshold``. Every match is verified on the full sets of
    64-bit shingle hashes; the false negative rate for a pair exactly at a threshold of 0.8 is three in a million. Each
    task compares two blocks of about ``block_size`` documents at a time.

    Texts are never truncated. A text with fewer than ``shingle_words`` words is a single shingle; null or blank texts
    have no shingles and never match. Rows with the same id are deduplicated to the one with the greatest text. Rows
    with a null id never match and are kept. Empty input returns no rows. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    criterion = _JaccardThreshold(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    band_size = criterion.band_size

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
                for row in range(len(shingle_sets))
            ],
            pa.binary(),
        )
        return make_struct_array(
            n_shingles=shingle_sets.lengths,
            digest=digests,
            registers=rows_as_binary(compute_sketches(shingle_sets)),
        )

    def hash_bands(registers: pa.Array) -> pa.Array:
        band_keys = compute_band_keys(_decode_registers(registers), band_size)
        return Ragged(
            band_keys.ravel(), np.arange(len(band_keys) + 1) * band_keys.shape[1]
        ).to_lists()

    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitized_text()), "doc_id", "text"
    )
    sketch_udf = make_batched_udf(
        spark, sketch_texts, "n_shingles long, digest binary, registers binary"
    )
    is_matchable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    with shuffles_released(spark):
        sketches = materialize(
            with_struct_fields(docs, sketch_udf("text")).drop("text"), "sketches"
        )
        min_aggs = (
            F.min(name).alias(name) for name in ("doc_id", "n_shingles", "registers")
        )
        shingle_sets = sketches.where(is_matchable).groupBy("digest").agg(*min_aggs)
        bands = make_batched_udf(spark, hash_bands, "array<long>")("registers")
        shingle_sets = materialize(
            shingle_sets.withColumn("bands", bands), "shingle-sets"
        )
        clusters = _cluster_shingle_sets(shingle_sets, docs, criterion, block_size)
    clustered = lookup(sketches.where(is_matchable), clusters, "digest").unionByName(
        sketches.where(~is_matchable), True
    )
    clustered = clustered.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    return clustered.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` marks as kept, with all their columns."""

    def find_duplicate_ids() -> DataFrame:
        return (
            cluster_near_duplicates(docs, shingle_words, threshold)
            .where("NOT kept")
            .select("doc_id")
        )

    duplicate_ids = apply_join_hint(
        materialize_result(docs.sparkSession, find_duplicate_ids, "near-duplicates")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
