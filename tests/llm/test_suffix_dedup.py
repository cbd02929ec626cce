"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_substring_dedup,
    random_words,
)
from tillwatch.llm import suffix_dedup
from tillwatch.llm.multikey import multikey_quicksort
from tillwatch.llm.suffix_dedup import remove_repeated_passages


def assert_matches_reference(
    spark, texts: list[str | None], min_bytes: int, bucket_suffixes: int
) -> None:
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    rows = index_by_id(
        remove_repeated_passages(
            documents(spark, texts, ids), min_bytes, bucket_suffixes
        )
    )
    actual = {
        doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == reference_substring_dedup(dict(zip(ids, texts)), min_bytes)


@pytest.mark.parametrize("shape", [(0, 5), (1, 1), (2, 8), (500, 3), (3000, 21)])
def test_multikey_quicksort_sorts_rows_and_flags_first_occurrences(shape):
    matrix = np.random.default_rng(0).choice(
        np.array([0, 1, 255], np.uint8), shape, p=[0.9, 0.05, 0.05]
    )
    order, is_first = multikey_quicksort(matrix)
    expected = sorted(map(bytes, matrix))
    assert (
        sorted(order) == list(range(len(matrix)))
        and list(map(bytes, matrix[order])) == expected
    )
    assert list(is_first) == [
        row != prev_row for row, prev_row in zip(expected, [None, *expected])
    ]


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(spark):
    passage = "".join(map(chr, range(65, 115)))
    texts = [
        f"{passage} {passage}",
        f"<{passage}>",
        f"({passage[:49]})",
        passage[:25],
        passage[25:],
    ]
    rows = index_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [bytes(rows[doc_id].kept).decode() for doc_id in range(5)] == [
        texts[0],
        "<>",
        *texts[2:],
    ]


@pytest.mark.parametrize("max_buckets", [suffix_dedup.MAX_BUCKETS, 3, 1])
def test_deduplicates_frequent_passage_across_bucket_boundaries(
    sharded, monkeypatch, max_buckets
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS", max_buckets)
    rng = random.Random(1)
    passage = " ".join(random_words(rng, 14, "abcdé語"))
    texts = [
        f" {passage[rng.randrange(9) :]} ".join(random_words(rng, 2, "ab"))
        for _ in range(400)
    ]
    assert_matches_reference(sharded, texts, 50, bucket_suffixes=150)


def test_bucket_size_is_bounded_when_splitters_exceed_broadcast_limit(
    spark, monkeypatch
):
    bucket_sizes = Counter()
    original_map_groups = suffix_dedup.map_groups

    def spy_map_groups(blocks_df, *args):
        for block in blocks_df.toArrow().to_batches(1):
            bucket_sizes[block["bucket"][0].as_py()] += len(
                suffix_dedup._decompress_blocks(block)[1]
            )
        return original_map_groups(blocks_df, *args)

    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS", 4)
    monkeypatch.setattr(suffix_dedup, "map_groups", spy_map_groups)
    rng = random.Random(5)
    passages = [" ".join(random_words(rng, 15)) for _ in range(2000)]
    assert_matches_reference(
        spark,
        [" ".join([passages[0], *rng.sample(passages, 2)]) for _ in range(2000)],
        50,
        500,
    )
    assert len(bucket_sizes) > 40 and max(bucket_sizes.values()) < 2 * 500


@pytest.mark.parametrize(
    ("gathered_bytes", "blocks_per_bucket"), [(1, 6), (1 << 30, 1)]
)
def test_coalesced_batches_share_blocks_and_preserve_all_suffixes(
    monkeypatch, gathered_bytes, blocks_per_bucket
):
    monkeypatch.setattr(suffix_dedup, "_GATHERED_BYTES", gathered_bytes)
    monkeypatch.setattr(suffix_dedup, "_CUT_SUFFIXES", 700)
    rng = random.Random(3)
    layout = suffix_dedup._ContextLayout(50)
    texts = ["short", *(" ".join(random_words(rng, 2000)) for _ in range(6))]
    batches = [
        suffix_dedup._Anchors(pa.array([doc_id]), pa.array([text]), layout)
        for doc_id, text in enumerate(texts)
    ]
    splitters = np.array([[letter] * (layout.lead + 8) for letter in b"cgm"], np.uint8)
    blocks = pa.Table.from_batches(
        suffix_dedup._build_coalesced_blocks(batches, splitters)
    )
    assert sorted(blocks["bucket"].to_pylist()) == sorted(
        [0, 1, 2, 3] * blocks_per_bucket
    )
    expected = (
        pair
        for anchors in batches
        for pair in zip(anchors.contexts(slice(None)), anchors.places(slice(None)))
    )
    actual = zip(*suffix_dedup._decompress_blocks(blocks))
    assert sorted((bytes(row), *location) for row, location in actual) == sorted(
        (bytes(row), *location) for row, location in expected
    )


def test_matches_reference_with_many_arrow_batches_per_task(spark):
    session = spark.newSession()
    rng = random.Random(4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1000)
    passages = [" ".join(random_words(rng, 15)) for _ in range(40)]
    assert_matches_reference(
        session,
        [" ".join(rng.sample(passages, rng.randrange(5))) for _ in range(90)],
        50,
        200,
    )


def test_handles_edge_case_and_long_texts(spark):
    long_text = " ".join(random_words(random.Random(2), 60_000))
    assert_matches_reference(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text.replace("ab", "ba")],
        50,
        bucket_suffixes=8000,
    )


@pytest.mark.parametrize("min_bytes", [1, 11, 28])
def test_custom_min_bytes_with_many_partial_matches(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("a\x00", [4, 1], k=rng.randrange(150))) for _ in range(80)
    ]
    assert_matches_reference(
        spark, texts, min_bytes, bucket_suffixes=700 // min_bytes + 60
    )


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    text = "z" * 60
    docs_df = documents(
        spark, [text, text, text, "a version", text, text], [1, 1, 2, 2, None, None]
    )
    rows = remove_repeated_passages(
        docs_df.withColumns(dict.fromkeys(["spans", "kept", "start"], lit(1)))
    ).collect()
    assert sorted((row.doc_id or 0, row.n_bytes, len(row.kept)) for row in rows) == [
        (0, 60, 60),
        (0, 60, 60),
        (1, 60, 60),
        (2, 60, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    assert_matches_reference(spark, texts, 50, bucket_suffixes=100)
