"""Tests for the toxicity and language classifiers on small corpora with known ground truth. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, random_words
from tillwatch.llm.language import train_language_model, with_language
from tillwatch.llm.toxicity import (
    ToxicityModel,
    _extract_term_indices,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)

# XOR pattern: each adjective is toxic when paired with one of two fictional groups, and benign with the other.
WORD_PAIRS = list(product(["slimy", "rusty", ""], ["zorbians", "quellites", ""]))
TOXIC_PAIRS = {("slimy", "zorbians"), ("rusty", "quellites")}


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def remarks(spark):
    rng = random.Random(0)
    pairs = rng.choices(WORD_PAIRS, k=1500)
    texts = [
        " ".join([*random_words(rng, 6), word, *random_words(rng, 6), group])
        for word, group in pairs
    ]
    label_rows = [
        (doc_id, int(pair in TOXIC_PAIRS)) for doc_id, pair in enumerate(pairs)
    ]
    docs = documents(spark, [*texts, texts[0], None], [*range(1500), 0, None])
    return docs, labels(
        spark, [*label_rows, *label_rows[:9], (None, 1), (3, None), (9999, 1)]
    )


@pytest.fixture(scope="module")
def toxicity_model(remarks):
    return train_toxicity_model(*remarks)


def get_flagged_pairs(model) -> set[tuple[str, str]]:
    scores = model.scores(
        pa.array([f"Those {group} are {word.upper()}!" for word, group in WORD_PAIRS])
    )
    return {pair for pair, score in zip(WORD_PAIRS, scores) if score >= 0.5}


def test_learns_interactions_that_linear_model_cannot(remarks, toxicity_model):
    assert get_flagged_pairs(toxicity_model) == TOXIC_PAIRS
    assert get_flagged_pairs(train_toxicity_model(*remarks, rank=0)) != TOXIC_PAIRS


def test_learns_interactions_when_vocabulary_far_exceeds_slot_count(
    remarks, monkeypatch
):
    monkeypatch.setattr("tillwatch.llm.toxicity._SLOTS", 1024)
    assert get_flagged_pairs(train_toxicity_model(*remarks)) == TOXIC_PAIRS


def test_learns_interactions_between_terms_without_main_effects(spark):
    rng = random.Random(3)
    pairs = [pair for pair in WORD_PAIRS if all(pair)]
    texts = [
        " ".join([*random_words(rng, 6), word, *random_words(rng, 6), group])
        for word, group in pairs * 200
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(pair in TOXIC_PAIRS)) for doc_id, pair in enumerate(pairs * 200)],
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    scores = model.scores(
        pa.array([f"Those {group} are {word}" for word, group in pairs])
    )
    assert len(model.terms) == 4
    assert scores == pytest.approx(
        [float(pair in TOXIC_PAIRS) for pair in pairs], abs=0.1
    )


@pytest.mark.parametrize("examples_per_group", [120, 36, 24])
def test_learns_rare_term_interactions_among_many_frequent_terms(
    spark, examples_per_group
):
    rng = random.Random(6)
    pairs = [pair for pair in WORD_PAIRS if all(pair)]
    frequent_words = [f"{i:03}" for i in range(1000)]
    mentions = pairs * (examples_per_group // 2) + [("slimy", ""), ("rusty", "")] * 600
    texts = [" ".join([*rng.sample(frequent_words, 200), *pair]) for pair in mentions]
    # The toxic rate is 50%, both overall and among the texts that mention either group.
    label_rows = [
        (doc_id, int(pair in {*TOXIC_PAIRS, ("slimy", "")}))
        for doc_id, pair in enumerate(mentions)
    ]
    model = train_toxicity_model(documents(spark, texts), labels(spark, label_rows))
    assert get_flagged_pairs(model) & set(pairs) == TOXIC_PAIRS


def test_interaction_is_not_diluted_by_other_known_terms(spark):
    rng = random.Random(8)
    pairs = [pair for pair in WORD_PAIRS if all(pair)]
    class_words = [[f"{prefix}{i:02}" for i in range(30)] for prefix in "ab"]
    targets = [int(pair in TOXIC_PAIRS) for pair in pairs] * 1000
    texts = [
        " ".join(
            [
                *pair,
                *rng.sample(class_words[target], 3),
                *rng.sample(class_words[1 - target], 1),
            ]
        )
        for pair, target in zip(pairs * 1000, targets)
    ]
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, list(enumerate(targets)))
    )
    padded_texts = pa.array(
        [
            " ".join([word, *class_words[0], *class_words[1], group])
            for word, group in pairs
        ]
    )
    assert _extract_term_indices(padded_texts, model.terms).lengths.min() >= 62
    assert model.scores(padded_texts) == pytest.approx(targets[:4], abs=0.2)


def test_shared_boilerplate_gets_no_latent_factors_and_scores_low(spark):
    rng = random.Random(10)
    passages = [" ".join(random_words(rng, 40)) for _ in range(12)]
    targets = [i % 10 == 0 for i in range(3000)]
    texts = [
        " ".join([*rng.sample(passages, 3), str(i), "slimy" * target])
        for i, target in enumerate(targets)
    ]
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, list(enumerate(map(int, targets))))
    )
    assert (
        not model.factors.any() and model.scores(pa.array([" ".join(passages)])) < 0.1
    )


def test_scores_match_brute_force_pairwise_sum(toxicity_model):
    rng = np.random.default_rng(0)
    terms = toxicity_model.terms
    weights, *factors = rng.normal(0, 0.2, (4, len(terms)))
    model = ToxicityModel(terms, np.array([-1.0]), weights, np.array(factors))
    texts = pa.array(map(" ".join, WORD_PAIRS))
    for row, score in enumerate(model.scores(texts)):
        term_indices = _extract_term_indices(texts, terms)[row]
        interaction_sum = sum(
            model.factors[:, i] @ model.factors[:, j]
            for i, j in combinations(term_indices, 2)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(1 - weights[term_indices].sum() - interaction_sum))
        )


def test_training_sample_respects_max_bytes_and_skips_oversized_text(spark):
    texts = [f"{word} {i:03}" for i in range(100) for word in ("sweet", "slimy")]
    targets = [0, 1] * 100
    docs = documents(spark, [*texts, "x" * 999])
    labels_df = labels(spark, list(enumerate([*targets, 1])))
    capped_model = train_toxicity_model(docs, labels_df, max_bytes=9 * 40 + 8)
    assert (
        len(capped_model.terms)
        and capped_model.weights.max()
        < train_toxicity_model(docs, labels_df).weights.max()
    )
    assert not len(train_toxicity_model(docs, labels_df, max_bytes=9 * 7).terms)


def test_conflicting_and_tied_labels_resolve_to_toxic(spark):
    docs = documents(spark, ["one", "two", "two"])
    model = train_toxicity_model(docs, labels(spark, [(0, 0), (0, 1), (1, 0), (2, 1)]))
    assert np.exp(model.bias) == pytest.approx((2 + 0.5) / (0 + 1))


@pytest.mark.parametrize(("vocabulary", "copies"), [(3000, 0), (200, 1000)])
def test_learns_toxic_words_despite_large_vocabulary_or_duplicate_texts(
    spark, vocabulary, copies
):
    rng = random.Random(5)
    toxic_words = [
        "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(vocabulary)
    ]
    benign_words = random_words(rng, 300)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            rng.sample(benign_words, 12) + rng.sample(toxic_words, 5 * is_toxic)
        )

    targets = [i % 5 == 0 for i in range(10 * vocabulary)]
    texts = [*map(make_text, targets), *[" ".join(random_words(rng, 1500))] * copies]
    labels_df = labels(spark, list(enumerate(map(int, targets + [False] * copies))))
    model = train_toxicity_model(documents(spark, texts), labels_df)
    true_positives, false_positives = (
        sum(model.scores(pa.array([make_text(target) for _ in range(500)])) >= 0.5)
        for target in (1, 0)
    )
    assert true_positives >= 490 and false_positives <= 5


def test_deduplicates_training_texts_using_majority_label(spark):
    texts = [f"{word} {i}" for i in range(20) for word in ("kind", "slimy")]
    targets = [0, 1] * 20
    baseline = train_toxicity_model(
        documents(spark, texts),
        labels(spark, list(enumerate(targets))),
        max_examples=40,
    )
    docs = documents(
        spark, [*texts, *[texts[0]] * 200, "a lesser text"], [*range(240), 1]
    )
    model = train_toxicity_model(
        docs, labels(spark, list(enumerate([*targets, 1, *[0] * 199]))), max_examples=40
    )
    assert (
        len(baseline.terms)
        and model.terms.equals(baseline.terms)
        and (model.weights == baseline.weights).all()
    )


def test_distinguishes_repeated_term_from_single_occurrence(spark):
    rng = random.Random(4)
    texts = [
        " ".join([*random_words(rng, 30), *["slimy"] * term_count])
        for term_count in [0, 1, 1, 5] * 101
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 3)) for doc_id in range(400)])
    scores = train_toxicity_model(documents(spark, texts), labels_df).scores(
        pa.array(texts[400:])
    )
    assert (scores >= 0.5).tolist() == [False, False, False, True]


def test_toxicity_model_does_not_depend_on_partitioning(remarks, toxicity_model):
    retrained = train_toxicity_model(*(df.repartition(3) for df in remarks))
    assert (retrained.weights == toxicity_model.weights).all() and (
        retrained.factors == toxicity_model.factors
    ).all()


def test_toxicity_scoring_handles_edge_cases_without_truncation(spark, toxicity_model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            ["slimy", *random_words(random.Random(1), 100_000, "abcd"), "“zorbians”"]
        ),
    ]
    docs = documents(
        spark, texts * 2, [*range(len(texts))] + [None] * len(texts)
    ).withColumn("toxicity", lit("mine"))
    scores = with_toxicity(docs, toxicity_model).select("doc_id", "toxicity").collect()
    assert len(scores) == 2 * len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        len(EDGE_CASE_TEXTS),
        None,
    }
    assert [row.toxicity for row in drop_toxic(docs, toxicity_model).collect()] == [
        "mine"
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert with_toxicity(documents(spark, []), toxicity_model).collect() == []


@pytest.mark.parametrize("verdicts", [[], [(0, 0)]])
def test_drops_no_rows_without_toxic_training_examples(spark, verdicts):
    docs = documents(spark, ["some words", None])
    assert (
        drop_toxic(docs, train_toxicity_model(docs, labels(spark, verdicts))).count()
        == 2
    )


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [
        ("aa", " ".join(random_words(rng, 3000, "abc"))),
        ("öö", " ".join([*random_words(rng, 2000, "öxyz"), "abcabcabc"])),
    ]
    rows += [
        ("qq", "pqrs " * 5),
        ("qq", "pqrs " * 5),
        ("ss", "srqp"),
        (None, "жжж"),
        ("mute", None),
        ("mute", "123"),
    ]
    return train_language_model(
        make_labelled_df(spark, rows).withColumn("word", lit(1))
    )


def predict_languages(spark, texts: list, model) -> list[tuple[str, float]]:
    rows = index_by_id(with_language(documents(spark, texts), model))
    return [rows[doc_id][2:] for doc_id in range(len(texts))]


def test_ngram_backoff(spark, language_model):
    texts, expected, reasons = zip(
        ("abcabcabc", "öö", "a known word outweighs its letters"),
        ("abcabcabcabc", "aa", "an unknown word goes by its n-grams"),
        ("ÖXÖXÖXÖXÖ", "öö", "case is ignored"),
        ("mrqpm", "ss", "three letters are known"),
        ("mqrm", "qq", "two letters are known"),
        ("möm", "öö", "one letter is known"),
        ("жжж", "aa", "nothing is known, so the largest language wins"),
        ("\u0301 12\u0301 - 3 👩", "und", "there is no letter"),
    )
    actual = [
        language for language, _ in predict_languages(spark, texts, language_model)
    ]
    assert dict(zip(reasons, actual)) == dict(zip(reasons, expected))


def test_language_predictions_match_reference(spark):
    def extract_features(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        return (
            [padded[i : i + length] for i in range(len(padded) - length + 1)]
            if length
            else [word]
        )

    rng = random.Random(9)
    lengths = (0, 5, 4, 3, 2, 1)
    corpus = {
        "aa": random_words(rng, 900, "abcd"),
        "bb": random_words(rng, 600, "cdeé"),
        "cc": random_words(rng, 50, "aef"),
    }
    feature_counts = {
        n: [
            Counter(f for word in lang_words for f in extract_features(word, n))
            for lang_words in corpus.values()
        ]
        for n in lengths
    }
    unseen_prob = len(corpus) * len(lengths) / 5_000_000 / 10

    def score_word(word: str) -> list[float]:
        for length in lengths:
            if known := [
                f
                for f in extract_features(word, length)
                if any(f in counts for counts in feature_counts[length])
            ]:
                return [
                    np.log(
                        [counts[f] / counts.total() or unseen_prob for f in known]
                    ).mean()
                    for counts in feature_counts[length]
                ]
        return [0] * len(corpus)

    texts = [random_words(rng, rng.randint(1, 4), "abcdeéfxyz") for _ in range(300)]
    model = train_language_model(
        make_labelled_df(
            spark, [(lang, " ".join(lang_words)) for lang, lang_words in corpus.items()]
        ),
        5,
        60,
    )
    for words, (language, score) in zip(
        texts, predict_languages(spark, list(map(" ".join, texts)), model)
    ):
        likelihoods = np.exp(
            np.sum(list(map(score_word, words)), axis=0) / len(words) ** 0.5
        )
        assert (language, score) == (
            list(corpus)[likelihoods.argmax()],
            pytest.approx(likelihoods.max() / likelihoods.sum(), abs=1e-5),
        )


def test_distinguishes_words_differing_only_in_combining_marks(spark):
    text_by_lang = {
        "aa": "हिन्दी भाषा",
        "bb": "हुन्दू भीषे",
        "cc": "re\u0301sume\u0301",
        "dd": "re\u0300sume\u0300",
    }
    predictions = predict_languages(
        spark,
        list(text_by_lang.values()),
        train_language_model(make_labelled_df(spark, list(text_by_lang.items()))),
    )
    assert [language for language, score in predictions if score > 0.99] == list(
        text_by_lang
    )


def test_language_detection_handles_edge_cases_without_truncation(
    spark, language_model
):
    texts = [*EDGE_CASE_TEXTS, "abc " * 50_000 + "xyz " * 150_000, "xyz", "xyz"]
    docs = documents(spark, texts, [*range(len(texts) - 1), None]).withColumn(
        "lang_pred", lit(0)
    )
    rows = index_by_id(with_language(docs, language_model).drop("text"))
    assert all(0 <= row.lang_score <= 1 for row in rows.values())
    assert [rows[doc_id][1:] for doc_id in range(4)] == [("und", 0)] * 4
    assert {
        rows[doc_id].lang_pred
        for doc_id in (len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS) + 1, None)
    } == {"öö"}
    assert with_language(documents(spark, []), language_model).collect() == []


def test_language_model_respects_max_entries(spark):
    corpus = make_labelled_df(
        spark,
        [
            (lang, " ".join(random_words(random.Random(lang), 5000)))
            for lang in ("aa", "bb")
        ],
    )
    assert 0 < len(train_language_model(corpus, max_entries=1000).common.gains) <= 1000


def test_broadcasts_frequent_words_covering_most_of_corpus(spark):
    corpus = make_labelled_df(
        spark, [("aa", "one two " * 100 + "rare words " * 3), ("bb", "one")]
    )
    assert len(train_language_model(corpus, max_entries=10).common.hashes) == 2
    assert len(train_language_model(corpus, max_entries=2).common.hashes) == 1


def test_retains_rare_words_when_model_exceeds_max_entries(spark):
    rng = random.Random(7)
    first_words = random_words(rng, 3000, "abcx")
    second_words = [*random_words(rng, 2000, "öxyz"), "abcabcabc", "ab"]
    corpus = make_labelled_df(
        spark, [("aa", " ".join(first_words)), ("öö", " ".join(second_words))]
    )
    texts = [
        "abcabcabc",
        "ab",
        "жжж",
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, 2, "abcöxyzm")) for _ in range(200)),
    ]
    docs = documents(spark, texts * 2).withColumn("lang_pred", lit(0))
    joined_rows = index_by_id(
        with_language(docs, train_language_model(corpus, max_entries=100))
    )
    assert joined_rows[0].lang_pred == "öö"
    in_memory_rows = index_by_id(with_language(docs, train_language_model(corpus)))
    assert joined_rows.keys() == in_memory_rows.keys()
    for doc_id, row in in_memory_rows.items():
        assert tuple(joined_rows[doc_id]) == (
            *row[:3],
            pytest.approx(row.lang_score, abs=1e-4),
        )


def test_language_is_undetermined_without_training_examples(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert with_language(documents(spark, ["word"]), model).first().lang_pred == "und"
