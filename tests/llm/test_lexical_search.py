"""Tests for BM25 search with tiled matrix multiplication, checked against a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    random_words,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm.lexical_search import (
    Bm25Params,
    TileShape,
    find_top_matches,
    exact_matmul,
)


def count_terms(text: str | None) -> Counter:
    return Counter(
        tokenize_lowercase(text, rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    )


def reference_bm25_matches(
    docs: list[tuple], items: list[tuple], top_k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    corpus = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    total_terms = sum(terms.total() for _, terms in corpus)
    doc_freqs = Counter(term for _, terms in corpus for term in terms)

    def bm25_score(query_terms: Counter, terms: Counter) -> int:
        length_norm = 100 - b + b * terms.total() * len(corpus) // total_terms
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    rows = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        ranked = sorted(
            (-bm25_score(query_terms, terms), doc_id)
            for doc_id, terms in corpus
            if doc_id is not None
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return rows


def make_benchmark_df(spark, items: list[tuple], id_type: str = "bigint"):
    return make_df(spark, f"item_id {id_type}, text string", items)


@pytest.mark.parametrize(
    ("count", "bm25", "shape", "block_bytes"),
    [
        (10, (8, 75), TileShape(), 1 << 20),
        (3, (12, 100), TileShape(items=4, terms=7, documents=16), 6000),
        (25, (0, 0), TileShape(items=1, documents=9), 1 << 20),
    ],
)
def test_ranking_is_independent_of_tile_shape_and_block_size(
    spark, count, bm25, shape, block_bytes
):
    rng = random.Random(count)
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(random_words(rng, rng.randrange(60), "aBé")) for _ in range(150)),
    ]
    # A third of the documents have tied scores, and their ids are spread across tiles and partitions.
    texts += [texts[-1]] * 80
    ids = rng.sample(range(-100, 900), len(texts))
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                texts[-1],
                *(" ".join(random_words(rng, 6, "Abé") * 2) for _ in range(20)),
            ]
        )
    )
    matches_df = find_top_matches(
        documents(spark, texts, ids),
        make_benchmark_df(spark, items),
        count,
        Bm25Params(*bm25),
        shape,
        block_bytes,
    )
    assert collect_sorted_rows(matches_df) == reference_bm25_matches(
        list(zip(ids, texts)), items, count, *bm25
    )


@pytest.mark.parametrize(
    ("vocabulary_bytes", "readings"), [(1 << 20, 1), (1300, 2), (1, 3)]
)
def test_blocks_share_a_corpus_scan_within_the_vocabulary_limit(
    spark, caplog, vocabulary_bytes, readings
):
    rng = random.Random(0)
    words = [f"w{i:03}" for i in range(180)]
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(50)]
    items = [(item_id, " ".join(words[item_id::60])) for item_id in range(60)]
    input_dfs = documents(spark, texts), make_benchmark_df(spark, items)
    with caplog.at_level("INFO", "tillwatch"):
        matches_df = find_top_matches(
            *input_dfs, block_bytes=4000, vocabulary_bytes=vocabulary_bytes
        )
    assert [
        caplog.messages.count(f"computing {table}")
        for table in ("postings", "search-results")
    ] == [readings, 3]
    assert collect_sorted_rows(matches_df) == reference_bm25_matches(
        list(enumerate(texts)), items
    )


def test_score_matches_hand_computed_example(spark):
    matches_df = find_top_matches(
        documents(spark, ["Cat cat dog", "dog", "?!"]),
        make_benchmark_df(spark, [(7, "cat")]),
    )
    # Two non-empty documents with four terms in total: the IDF is 1000 ln(6 / 3), and the first has a length norm of 25 + 112.
    assert matches_df.collect() == [
        (7, 1, 0, 693 * (2_000_000_000 // (2000 + 8 * 137)))
    ]


def test_scores_are_exact_beyond_double_precision(spark):
    texts = ["rare " * 999 + "odd", "odd rare", *["filler"] * 2000]
    items = [(0, "rare " * 1_500_001 + "odd " * 3)]
    texts[2] = "filler " * 3_000_000
    rows = collect_sorted_rows(
        find_top_matches(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert (
        rows == reference_bm25_matches(list(enumerate(texts)), items)
        and rows[0][3] > 2**53
    )


def test_matmul_is_exact_at_maximum_impact_scores():
    rng = np.random.default_rng(0)
    weights = rng.integers(2**30, size=(3, 4096))
    impacts = rng.integers(999_000, 1_000_001, size=(4096, 5))
    assert (exact_matmul(weights, impacts.astype(float)) == weights @ impacts).all()


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = [(None, "a b"), (1, "a c"), (1, "a c"), (2, None), (3, "b"), (4, "d")]
    items = [
        ("x", "a"),
        ("x", "b"),
        ("x", "b"),
        (None, "c"),
        ("y", None),
        ("z", "unheard"),
    ]
    conflicting_columns = dict.fromkeys(
        ["rank", "score", "terms", "length"], lit("mine")
    )
    input_dfs = make_df(spark, "doc_id bigint, text string", docs), make_benchmark_df(
        spark, items, "string"
    )
    rows = collect_sorted_rows(
        find_top_matches(*(df.withColumns(conflicting_columns) for df in input_dfs))
    )
    assert [row[:3] for row in rows] == [(None, 1, 1), (None, 2, 1), ("x", 1, 3)]
    assert rows == reference_bm25_matches(docs, [(None, "c"), ("x", "b")])


def test_term_in_every_document_returns_no_matches(spark):
    assert (
        find_top_matches(
            documents(spark, ["the"] * 600), make_benchmark_df(spark, [(1, "the")])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None], [(1, None)])]
)
def test_empty_tables(spark, texts, items):
    matches_df = find_top_matches(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert (
        matches_df.columns == ["item_id", "rank", "doc_id", "score"]
        and matches_df.collect() == []
    )
