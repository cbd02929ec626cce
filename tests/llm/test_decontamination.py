"""Tests for the FM-index and benchmark overlap detection, with brute-force search as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_benchmark_overlap,
    random_words,
)
from tillwatch.llm.arrays import concat_ranges
from tillwatch.llm.decontamination import drop_contaminated, with_benchmark_overlap
from tillwatch.llm.fm_index import FMIndex, WaveletTree, build_suffix_array

SYMBOL_SEQUENCES = st.builds(
    lambda pattern, repeats: pattern * repeats,
    st.lists(st.integers(1, 5), min_size=1),
    st.integers(1, 40),
)


def make_benchmark_df(spark, items: list[tuple]):
    return documents(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    ).toDF("item_id", "text")


@settings(deadline=None)
@given(SYMBOL_SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    terminated = [*symbols, 0]
    assert list(build_suffix_array(np.array(terminated))) == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )


@settings(deadline=None)
@given(SYMBOL_SEQUENCES)
def test_wavelet_tree_rank_counts_preceding_occurrences(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    actual_symbols, ranks = tree.symbol_and_rank(positions[:-1])
    assert list(actual_symbols) == symbols and list(ranks) == [
        symbols[:i].count(symbol) for i, symbol in enumerate(symbols)
    ]
    assert list(tree.rank(np.array(symbols[:1]), positions)) == [
        symbols[:i].count(symbols[0]) for i in positions
    ]


@settings(deadline=None)
@given(SYMBOL_SEQUENCES, st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FMIndex(np.array(symbols))
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_overlap_matches_brute_force_search(spark, block_bytes):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "é", "É", "b1"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [(i % 11, make_text(rng.randrange(4, 20))) for i in range(14)]
    items += [
        (None, "nameless item"),
        (20, None),
        (21, "?!"),
        (22, "x" * 5),
        (100, "O'Clock"),
        (9, "o clock"),
    ]
    texts = [
        *(make_text(rng.randrange(200)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "nameless",
        "item",
        "A nameless ITEM",
    ]
    texts.append(" ".join([*random_words(rng, 100_000), items[0][1]]))
    overlap_df = with_benchmark_overlap(
        documents(spark, texts), make_benchmark_df(spark, items), 6, 2000, block_bytes
    )
    rows = index_by_id(overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"))
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == [
        reference_benchmark_overlap(text, items, 6) for text in texts
    ]


def test_multi_block_benchmark_uses_single_lazy_corpus_scan(spark, small_dir, capsys):
    docs, benchmark_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    overlap_df = with_benchmark_overlap(docs, benchmark_df, block_bytes=2000)
    overlap_df.explain()
    assert (
        capsys.readouterr().out.count("ArrowEvalPython") == 1
        and overlap_df.inputFiles() == docs.inputFiles()
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = documents(
        spark, ["é: one TWO, three four! Then two three four.", "two three", None]
    )
    conflicting_df = docs.withColumns(dict.fromkeys(["spans", "item_ids"], lit(1)))
    rows = index_by_id(
        with_benchmark_overlap(
            conflicting_df,
            make_benchmark_df(spark, [(1, "one two three four")]),
            window_words=3,
        )
    )
    assert [tuple(span) for span in rows[0].spans] == [(4, 23), (30, 44)]
    assert [rows[doc_id].clean_text for doc_id in range(3)] == [
        "é: ! Then .",
        "two three",
        None,
    ]


def test_drop_contaminated_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(
        spark, ["a leak", "clean", "clean", None], [None, 1, 1, 2]
    ).withColumn("n_hit", lit(5))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "leak")]))
    assert sorted(map(tuple, clean_df.collect())) == [
        (1, "clean", 5),
        (1, "clean", 5),
        (2, None, 5),
    ]


def test_handles_empty_inputs(spark):
    assert (
        with_benchmark_overlap(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        with_benchmark_overlap(
            documents(spark, [""]), make_benchmark_df(spark, [(1, "a")])
        )
        .first()
        .n_words
        == 0
    )
    assert (
        with_benchmark_overlap(documents(spark, ["a b"]), make_benchmark_df(spark, []))
        .first()
        .n_hit
        == 0
    )
