"""Tests for HyperMinHash sketches, and for near-duplicate clustering against an all-pairs reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_near_duplicates,
    random_words,
)
from tillwatch.llm import near_duplicates
from tillwatch.llm.arrays import Ragged, splitmix64, concat_ranges
from tillwatch.llm.hyperminhash import (
    compute_band_keys,
    estimate_jaccard,
    expected_collisions,
    compute_sketches,
)
from tillwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def make_sketches(num_sets: int, size: int, offset: int) -> np.ndarray:
    """Return sketches of disjoint, widely spaced ranges of consecutive integers."""
    sizes = np.full(num_sets, size)
    return compute_sketches(
        Ragged.of_lengths(
            splitmix64(concat_ranges(np.arange(num_sets) * 10**7 + offset, sizes)),
            sizes,
        )
    )


def test_register_stores_leading_zeros_and_mantissa_of_minimum_hash():
    smaller_hash = (0b0001_1010101011_111 << 47) + 5
    larger_hash = (0b01 << 62) + 5
    (registers,) = compute_sketches(
        Ragged.of_lengths(np.array([larger_hash, smaller_hash], np.uint64), [2])
    )
    assert (
        registers[5] == (3 + 1) << 10 | 0b1010101011
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [9, 90, 1800])
def test_sets_at_threshold_share_a_band_and_have_accurate_jaccard_estimates(size):
    left = make_sketches(1000, size, 0)
    right = make_sketches(1000, size, size // 9)
    sizes = np.full(1000, size)
    estimates = estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.min() > 0.68
    assert (compute_band_keys(left, 6) == compute_band_keys(right, 6)).any(axis=1).all()
    assert not (
        compute_band_keys(left, 6)[1:] == compute_band_keys(right, 6)[:-1]
    ).any()


def test_expected_collisions_match_observed_collisions_for_disjoint_sets():
    left = make_sketches(300, 2000, 0)
    right = make_sketches(300, 1000, 5000)
    collisions = ((left[:, None] == right) & (right != 0)).sum(axis=2).mean()
    assert collisions == pytest.approx(
        expected_collisions(np.array([2000]), np.array([1000]))[0], rel=0.06
    )


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("shingle_words", "percent", "block_size"), [(4, 80, 7), (5, 60, 512)]
)
def test_clusters_match_all_pairs_reference(
    sharded, shingle_words, percent, block_size
):
    rng = random.Random(shingle_words)
    base, passage, chain, long_text = (
        random_words(rng, size) for size in (90, 60, 300, 100_000)
    )
    word_lists = [
        *(
            replace_random_words(rng, base, rng.choice([0, 1, 1, 2, 2, 3, 5]))
            for _ in range(150)
        ),
        *(
            random_words(rng, rng.randrange(15))
            + passage
            + random_words(rng, rng.randrange(15))
            for _ in range(80)
        ),
        *(chain[start : start + 100] for start in range(0, 200, 8)),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(base).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a b",
        "a b c",
        "É",
        "é",
    ]
    texts += [" ".join(long_text), " ".join(random_words(rng, 5000) + long_text[5000:])]
    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    clusters_df = cluster_near_duplicates(
        documents(sharded, texts, ids), shingle_words, percent / 100, block_size
    )
    assert index_by_id(clusters_df) == reference_near_duplicates(
        dict(zip(ids, texts)), shingle_words, percent
    )


def test_prunes_candidate_pairs_of_templated_pages_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(2)
    replication_factors = []
    assign_tiles = near_duplicates._seats
    template = random_words(rng, 200)
    pages = [template + random_words(rng, rng.randint(30, 60)) for _ in range(900)]
    # Short pages match the shorter of the other pages, and near-duplicates match their originals.
    pages += [
        template + random_words(rng, num_extra_words) for num_extra_words in (17, 18)
    ] + [page[:-1] for page in pages[:20]]
    texts = list(map(" ".join, pages))

    def spy_assign_tiles(members, block_size):
        replication_factors.append(
            assign_tiles(members, block_size).count() / members.count()
        )
        return assign_tiles(members, block_size)

    monkeypatch.setattr(near_duplicates, "_seats", spy_assign_tiles)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), 4, 0.8, block_size=16
    )
    assert index_by_id(clusters_df) == reference_near_duplicates(
        dict(enumerate(texts)), 4
    )
    # Comparing all pairs in a bucket of roughly 300 pages would replicate each page to about 19 tiles.
    assert replication_factors[1] < 3


def test_drops_at_threshold_with_duplicate_and_null_ids_and_conflicting_columns(spark):
    # The second text shares 4 of 5 shingles with the first, and the fourth 3 of 4 with the third.
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
        "old",
        *["young"] * 3,
    ]
    docs_df = documents(spark, texts, [1, 2, 3, 4, 5, 5, 5, None]).withColumns(
        dict.fromkeys(["kept", "digest"], lit(7))
    )
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=lambda row: row[0] or 0
    ) == [
        (doc_id, texts[i], 7, 7)
        for doc_id, i in ((None, 7), (1, 0), (3, 2), (4, 3), (5, 5))
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
