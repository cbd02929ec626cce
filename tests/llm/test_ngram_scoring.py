"""Tests for backoff automaton scores, checked against the smoothing formula applied to raw n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    tokenize_lowercase,
    random_words,
)
from tillwatch.llm import queries
from tillwatch.llm.arrays import Ragged
from tillwatch.llm.backoff_automaton import (
    BOUNDARY_TOKEN,
    BackoffAutomaton,
    NgramCounts,
    Smoothing,
)
from tillwatch.llm.ngram_scoring import score_texts


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the longest n-gram ending at each token. An empty token marks the start and end of the text."""
    tokens = [b"", *tokenize_lowercase(text, rb"[^ \t-\r]+"), b""]
    return [tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))]


def reference_ngram_scores(
    texts: list, training_texts: list, order: int
) -> list[tuple]:
    ngram_counts = Counter(
        ngram[start:]
        for text in training_texts
        for ngram in extract_ngrams(text, order)
        for start in range(len(ngram))
    )
    context_counts = Counter()
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (
                context_counts[()] + 0.5 * (vocab_size + 1)
            )
        backoff_mass = 5 * context_counts[ngram[:-1]] ** 0.75 or 1
        return (ngram_counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    return [
        (
            len(ngrams := extract_ngrams(text, order)),
            sum(ngram[-1:] in ngram_counts for ngram in ngrams),
            context_counts[()],
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(probability(ngram)) for ngram in ngrams),
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"),
    [(1, 1 << 20), (2, 1 << 20), (3, 1 << 20), (3, 900), (5, 3000)],
)
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    rng = random.Random(order)
    texts = [
        " ".join(
            rng.choices(["the", "the", "Cat", "sat", *random_words(rng, 2)], k=size)
        )
        for size in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[50]] * 40,
        " ".join(random_words(rng, 20_000, "ab")),
    ]
    rows = index_by_id(
        score_texts(
            documents(spark, texts),
            col("doc_id") % 3 > 0,
            order,
            block_bytes=block_bytes,
        )
    )
    expected = reference_ngram_scores(
        texts, [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    assert np.allclose(
        [rows[doc_id][1:6] for doc_id in range(len(texts))],
        expected,
        rtol=1e-11,
        atol=0,
    )


def test_scores_match_hand_computed_example(spark):
    row = index_by_id(
        score_texts(documents(spark, ["a b", "A c"]), col("doc_id") == 0, order=2)
    )[1]
    # Three distinct training tokens: each has probability 1.5 / 5, and an unknown token 0.5 / 5. Each context occurs once.
    assert row[:4] == (1, 3, 2, 3) and 10**row.base_score == pytest.approx(
        0.3 * 0.1 * 0.3
    )
    assert 10**row.score == pytest.approx((1 + 5 * 0.3) / 6 * (5 * 0.1) / 6 * 0.3)
    assert row.perplexity == pytest.approx(10 ** (-row.score / 3))


def test_probabilities_sum_to_one_in_every_state():
    rng, vocab_size = random.Random(1), 6
    texts = [
        [
            BOUNDARY_TOKEN,
            *rng.choices(range(1, vocab_size), k=rng.randrange(9)),
            BOUNDARY_TOKEN,
        ]
        for _ in range(30)
    ]
    tokens = np.array([token for text in texts for token in text[1:]])
    counts_by_order = []
    for order in (1, 2, 3):
        ngrams = [
            tuple(text[: i + 1][-order:]) for text in texts for i in range(1, len(text))
        ]
        counts = Counter(ngram for ngram in ngrams if len(ngram) == order)
        ngram_ids = {ngram: ngram_id for ngram_id, ngram in enumerate(counts)}
        counts_by_order.append(
            NgramCounts(
                np.array([ngram_ids.get(ngram, -1) for ngram in ngrams]),
                np.array(list(counts.values())),
            )
        )
    automaton = BackoffAutomaton.covering(
        tokens, counts_by_order, len(tokens), vocab_size, Smoothing()
    )
    vocab_with_unknown = np.arange(vocab_size + 1)
    for state in {0, *automaton.targets}:
        _, log_probs = automaton.step(
            np.full(vocab_size + 1, state), vocab_with_unknown
        )
        assert (10**log_probs).sum() == pytest.approx(1)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = ["a b", "a b", "b a", "c", None]
    conflicting_columns = ["score", "teaches", "block", "group", "n_tokens"]
    docs_df = documents(spark, texts, [1, 1, 2, None, 3]).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    rows = sorted(
        score_texts(docs_df, col("doc_id") < 9).collect(),
        key=lambda row: row.doc_id or 2.5,
    )
    assert [row.doc_id for row in rows] == [1, 1, 2, None, 3] and rows[0] == rows[1]
    assert np.allclose(
        [row[1:6] for row in rows],
        reference_ngram_scores(texts, ["a b", "a b", "b a", None], 3),
    )


def test_empty_training_set_and_empty_table(spark):
    assert score_texts(documents(spark, ["a b"]), learn_from=False).collect() == [
        (0, 3, 0, 0, 0, 0, 1)
    ]
    assert score_texts(documents(spark, [])).collect() == []


def test_held_out_perplexity_beats_unigram_baseline(spark, medium_dir):
    held_out_df = queries.text_likelihoods(spark, medium_dir).where("held_out")
    n_tokens, base_score, score = (
        held_out_df.groupBy().sum("n_tokens", "base_score", "score").first()
    )
    assert 10 ** (-score / n_tokens) < 10 ** (-base_score / n_tokens) / 2


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 16_383, 16_384])
        )
    )
)
def test_varints_round_trip(rows):
    original = Ragged.of_lengths(
        np.array(sum(rows, []), np.int64), list(map(len, rows))
    )
    decoded = Ragged.from_varints(original.to_varints())
    assert [decoded[i].tolist() for i in range(len(decoded))] == rows
