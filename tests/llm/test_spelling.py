"""Tests for spelling variants and their automata, checked against an all-pairs reference. Misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents
from tests.support import make_df
from tillwatch.llm.acceptor import Acceptor, iter_one_edit_pairs
from tillwatch.llm.arrays import Ragged
from tillwatch.llm.spelling import find_spelling_variants, with_edit_neighbours

WORD_SETS = st.lists(
    st.sets(st.text("abc", max_size=5), min_size=1, max_size=40), min_size=1, max_size=3
)


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_variants(
    texts: list, min_letters: int = 6, min_count: int = 5
) -> dict[str, tuple]:
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
    )
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_letters and n >= min_count
    }
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbours.items()
        if candidates and -candidates[0][0] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return {
        word: (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    }


def build_acceptor(word_sets: list[set[str]]) -> tuple[Acceptor, list[tuple[int, str]]]:
    """Build a minimal acceptor over the words, each terminated by ".", and return it with the (set id, word) for each word index."""
    entries = [
        (set_id, word + ".") for set_id, words in enumerate(word_sets) for word in words
    ]
    set_ids, words = zip(*entries)
    acceptor, row_indices = Acceptor.minimal(
        Ragged.from_strings(pa.array(words)), np.array(set_ids)
    )
    return acceptor, [entries[i] for i in row_indices]


@given(WORD_SETS)
def test_acceptor_is_minimal_and_indexes_words_in_sorted_order(word_sets):
    acceptor, entries = build_acceptor(word_sets)
    prefixes = {
        (set_id, word[:end]) for set_id, word in entries for end in range(len(word) + 1)
    }
    suffix_sets = {
        frozenset(
            word[len(prefix) :]
            for word_set_id, word in entries
            if word_set_id == set_id and word.startswith(prefix)
        )
        for set_id, prefix in prefixes
    }
    assert len(acceptor.sizes) == len(suffix_sets) and entries == sorted(entries)


@given(WORD_SETS)
def test_composition_yields_each_one_edit_pair_within_a_set_exactly_once(word_sets):
    acceptor, entries = build_acceptor(word_sets)
    pairs = [
        sorted(pair)
        for left, right in iter_one_edit_pairs(acceptor)
        for pair in zip(left, right)
    ]
    assert sorted(pairs) == [
        [left, right]
        for left, right in combinations(range(len(entries)), 2)
        if entries[left][0] == entries[right][0]
        and is_one_edit_apart(entries[left][1], entries[right][1])
    ]


@pytest.mark.parametrize(("min_letters", "part_letters"), [(6, 500_000), (1, 20)])
def test_variants_match_all_pairs_reference_for_any_partition_size(
    spark, min_letters, part_letters
):
    rng = random.Random(min_letters)
    words = {"".join(rng.choices("aAbÉ", k=rng.randint(1, 9))) for _ in range(600)}
    words |= {
        "sharedbeginning" + "".join(suffix) for suffix in product("aé×", repeat=4)
    }
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(
            f"{word}-1 " * rng.choice([4, 5, 5, 25, 26, 125, 700])
            for word in sorted(words)
        ),
    ]
    variants_df = find_spelling_variants(
        documents(spark, texts), min_letters, part_letters=part_letters
    )
    assert index_by_id(variants_df) == reference_spelling_variants(texts, min_letters)


def test_chains_ties_and_thresholds_match_hand_computed_example(spark):
    counts = {
        "seperat": 5,
        "Seperate": 25,
        "separate": 125,
        "separated": 624,
        "middle": 5,
        "fiddle": 25,
        "muddle": 25,
    }
    counts |= {"riddle": 4, "addle": 999, "imddle": 999}
    docs_df = documents(
        spark,
        [word for word, n in counts.items() for _ in range(n)],
        [None] * sum(counts.values()),
    )
    conflicting_columns = dict.fromkeys(["word", "n", "root", "part"], lit("mine"))
    assert sorted(
        find_spelling_variants(docs_df.withColumns(conflicting_columns)).collect()
    ) == [
        ("fiddle", None, "fiddle", 25, 1, None),
        ("imddle", None, "imddle", 999, 0, None),
        ("middle", "fiddle", "fiddle", 5, 2, 25),
        ("muddle", None, "muddle", 25, 1, None),
        ("separate", None, "separate", 125, 2, None),
        ("separated", None, "separated", 624, 1, None),
        ("seperat", "seperate", "separate", 5, 1, 25),
        ("seperate", "separate", "separate", 25, 2, 125),
    ]


def test_compares_long_and_non_latin_words_without_truncation(spark):
    long_word = "ab" * 1500
    words = [
        (long_word, 1),
        (long_word + "c", 2),
        ("b" + long_word[1:], 3),
        (long_word[:-2] + "ba", 4),
    ]
    words += [("東京", 5), ("東\U0010ffff京", 6)]
    rows = index_by_id(
        with_edit_neighbours(make_df(spark, "word string, n bigint", words))
    )
    assert [rows[word][2:] for word, _ in words] == [
        (2, *words[2]),
        (1, *words[0]),
        (1, *words[0]),
        (0, None, None),
        (1, *words[5]),
        (1, *words[4]),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "12 34"]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert find_spelling_variants(documents(spark, texts)).collect() == []
