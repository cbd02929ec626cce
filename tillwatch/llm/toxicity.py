"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a low-rank latent vector, and each pair of terms in a text contributes the dot product
of their vectors. This lets the model learn that two words are toxic together even though each is harmless alone or in
other contexts.

Every term in the training examples is a candidate, however rare, but a weight or vector stays at zero unless its
likelihood gain exceeds a penalty. Otherwise, noise from thousands of terms and millions of pairs would accumulate in a
long text. Neither training nor scoring enumerates pairs, so both run in time linear in the text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import Ragged, splitmix64
from tillwatch.llm.batches import make_batched_udf, map_batches
from tillwatch.llm.frames import (
    apply_join_hint,
    deduplicate_by_id,
    shuffles_released,
    materialize_for_join,
    sanitized_text,
)
from tillwatch.llm.interactions import Residuals, find_interacting_terms
from tillwatch.llm.words import DIGIT, hash_strings, split_unicode_words
from tillwatch.sources.scratch import materialize, drop_scratch_tables

# Word prefixes (stems) are also terms, so the model generalizes to other forms of the same word.
_STEM_LENGTHS = range(3, 9)
# The low bits of a term's hash encode its usage type in the text and whether it is a stem.
_USAGE_BITS, _STEM_BIT = 0b011, 0b100
_REPEATED_USES, _DENSE_WORDS = 3, 100
# The threshold for giving a term a weight: the chi-squared critical value at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
_STEPS = 600
_STEP_EXAMPLES = 256
_LEARNING_RATE = 0.5
_WEIGHT_PENALTY, _FACTOR_PENALTY = 2e-3, 1e-3
# The fraction of terms dropped in each step, so that a term that usually co-occurs with others also predicts on its own.
_DROPOUT = 0.3
# The size of the table used to select words for latent vectors, fixed regardless of vocabulary size.
_SLOTS = 1 << 16
_TERM_BATCH_SIZE = 1 << 18


def _hash_words_and_stems(words: pa.Array) -> Ragged:
    """Hash each word and its stems, leaving the usage bits cleared."""
    stems = (
        splitmix64(hash_strings(pc.utf8_slice_codeunits(words, 0, length)))
        for length in _STEM_LENGTHS
    )
    hashes = np.column_stack([hash_strings(words), *stems]).view(np.int64) & ~(
        _USAGE_BITS | _STEM_BIT
    )
    hashes[:, 1:] |= _STEM_BIT
    is_valid = pc.utf8_length(words).to_numpy()[:, None] >= [0, *_STEM_LENGTHS]
    return Ragged.of_lengths(hashes[is_valid], is_valid.sum(1))


def _extract_term_hashes(texts: pa.Array, vocabulary: pd.Index | None = None) -> Ragged:
    """Return the distinct term hashes of each lowercased text, skipping most that aren't in ``vocabulary``, if given.

    A word or stem yields one term for each usage type that applies: present, in multiple forms, repeated, and dense.
    This distinguishes sustained abuse from a long text that mentions the word in passing.
    """
    words, word_ids = split_unicode_words(texts, DIGIT).distinct()
    hashes = _hash_words_and_stems(words)
    candidates = pd.Index(
        hashes.values if vocabulary is None else vocabulary.to_numpy() & ~_USAGE_BITS
    ).unique()
    terms_by_word = _hashes_to_indices(hashes, candidates)
    matched_words = word_ids.where((terms_by_word.lengths > 0)[word_ids.values])
    text_word_keys, word_counts = np.unique(
        matched_words.owners << 32 | matched_words.values, return_counts=True
    )
    term_indices = terms_by_word.take(text_word_keys & 0xFFFFFFFF)
    codes, text_term_keys = pd.factorize(
        np.repeat(text_word_keys >> 32, term_indices.lengths) << 32
        | term_indices.values
    )
    form_counts = np.bincount(codes)
    term_counts = np.bincount(codes, np.repeat(word_counts, term_indices.lengths))
    terms = candidates.to_numpy()[text_term_keys & 0xFFFFFFFF]
    text_indices = text_term_keys >> 32
    is_dense = (term_counts > 1) & (
        term_counts * _DENSE_WORDS >= word_ids.lengths[text_indices]
    )
    usage_types, rows = np.nonzero(
        [term_counts > 0, form_counts > 1, term_counts >= _REPEATED_USES, is_dense]
    )
    return Ragged.of_owners(terms[rows] | usage_types, text_indices[rows], len(texts))


def _hashes_to_indices(hashes: Ragged, terms: pd.Index) -> Ragged:
    """Map hashes to their indices in ``terms``, dropping unknown hashes."""
    indices = terms.get_indexer(hashes.values)
    return Ragged(indices, hashes.offsets).where(indices >= 0)


def _extract_term_indices(texts: pa.Array, terms: pd.Index) -> Ragged:
    return _hashes_to_indices(_extract_term_hashes(texts, terms), terms)


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a ``bias``, plus an entry in ``weights`` and a column of ``factors`` per hashed term."""

    terms: pd.Index
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and the gradient of its log-odds with respect to its terms' factors."""
        factors = self.factors[:, features.values]
        text_indices = features.owners
        sums = np.array(
            [Ragged(factor, features.offsets).sums() for factor in factors]
        ).reshape(len(factors), len(features))
        logit_grads = sums[:, text_indices] - factors
        effects = (
            self.weights[features.values] + (factors * logit_grads).sum(axis=0) / 2
        )
        return (
            1 + np.tanh((self.bias + Ragged(effects, features.offsets).sums()) / 2)
        ) / 2, logit_grads

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.forward(_extract_term_indices(texts, self.terms))[0]


def _fit(
    terms: pd.Index,
    has_vector: np.ndarray,
    features: Ragged,
    labels: np.ndarray,
    rank: int,
    seed: int,
) -> ToxicityModel:
    """Minimize the regularized log loss with AdaGrad, initializing weights from each term's marginal log odds ratio."""
    rng = np.random.default_rng(seed)
    n_terms = len(terms)
    prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    toxic_counts, clean_counts = (
        np.bincount(features.values, mask[features.owners], n_terms)
        for mask in (labels, 1 - labels)
    )
    log_odds_ratios = (
        np.log((toxic_counts + np.exp(prior)) / (clean_counts + 1)) - prior
    )
    weights = log_odds_ratios / (1 + len(_STEM_LENGTHS))
    model = ToxicityModel(
        terms,
        np.array([prior]),
        weights,
        rng.normal(0, 0.1, (rank, n_terms)) * has_vector,
    )
    parameters = model.bias, model.weights, model.factors
    accumulators = [np.full(parameter.shape, 1e-4) for parameter in parameters]
    for _ in range(_STEPS if n_terms else 0):
        rows = rng.integers(len(labels), size=_STEP_EXAMPLES)
        batch = features.take(rows)
        batch = batch.where(rng.random(len(batch.values)) >= _DROPOUT)
        probabilities, logit_grads = model.forward(batch)
        errors = (probabilities - labels[rows]) / len(rows)
        term_errors = errors[batch.owners]
        factor_grads = np.array(
            [
                np.bincount(batch.values, term_errors * grad, n_terms)
                for grad in logit_grads
            ]
        )
        grads = (
            errors.sum(),
            np.bincount(batch.values, term_errors, n_terms)
            + _WEIGHT_PENALTY * model.weights / np.maximum(log_odds_ratios**2, 0.1),
            factor_grads.reshape(rank, n_terms) * has_vector
            + _FACTOR_PENALTY * model.factors,
        )
        for parameter, accumulator, grad in zip(parameters, accumulators, grads):
            accumulator += grad**2
            parameter -= _LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def _fit_with_interactions(
    spark: SparkSession,
    terms: pd.Index,
    n_significant: int,
    features: Ragged,
    labels: np.ndarray,
    rank: int,
    seed: int,
) -> ToxicityModel:
    """Fit a linear model on the first ``n_significant`` terms, then refit with latent vectors for interacting words.

    The interaction model is returned only if it reduces the training deviance by more than the penalty.
    """
    batch_indices = np.array_split(
        np.arange(len(labels)), len(features.values) // _TERM_BATCH_SIZE + 1
    )
    is_significant = np.arange(len(terms)) < n_significant
    is_word = terms.to_numpy() & (_USAGE_BITS | _STEM_BIT) == 0

    def select_features(is_used: np.ndarray, index_map: np.ndarray) -> list[Ragged]:
        batches = map(features.take, batch_indices)
        return [
            Ragged(index_map[batch.values], batch.offsets).where(is_used[batch.values])
            for batch in batches
        ]

    def fit_with_errors(has_vector: np.ndarray) -> tuple[ToxicityModel, np.ndarray]:
        batches = select_features(
            is_used := is_significant | has_vector,
            np.cumsum(is_used, dtype=np.int32) - 1,
        )
        model = _fit(
            terms[is_used],
            has_vector[is_used],
            Ragged.stack(*batches),
            labels,
            rank * has_vector.any(),
            seed,
        )
        return model, labels - np.concatenate(
            [model.forward(batch)[0] for batch in batches]
        )

    linear_model, linear_errors = fit_with_errors(np.zeros(len(terms), bool))
    if not rank or not is_word.any():
        return linear_model
    # The most significant and most frequent words come first, so their slots collide only with rare words.
    slots = ((np.cumsum(is_word) - 1) % _SLOTS).astype(np.uint16)
    residuals = Residuals(
        select_features(is_word, slots), linear_errors, min(is_word.sum(), _SLOTS)
    )
    has_weight = np.isin(np.arange(residuals.size), slots[is_word & is_significant])
    has_vector = is_word & np.isin(
        slots, find_interacting_terms(spark, residuals, has_weight, seed)
    )
    if not has_vector.any():
        return linear_model
    interaction_model, interaction_errors = fit_with_errors(has_vector)
    linear_deviance, interaction_deviance = (
        -2 * np.log((1 - np.abs(e)).clip(1e-9)).sum()
        for e in (linear_errors, interaction_errors)
    )
    return (
        interaction_model
        if linear_deviance - interaction_deviance > residuals.penalty
        else linear_model
    )


def _log_likelihood(toxic: Column, total: Column) -> Column:
    return sum(
        when(count > 0, count * log(count / total)).otherwise(0)
        for count in (toxic, total - toxic)
    )


def _select_candidate_terms(examples: DataFrame) -> tuple[pd.Index, int]:
    """Return the candidate terms and the number of them that are significant.

    Terms associated with the label according to a likelihood-ratio test come first, followed by all other words.
    """

    def count_terms(texts: pa.Array, labels: pa.Array) -> Iterator[pa.RecordBatch]:
        term_hashes = _extract_term_hashes(texts)
        codes, terms = pd.factorize(term_hashes.values)
        toxic_counts = np.bincount(codes, labels.to_numpy()[term_hashes.owners]).astype(
            np.int64
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "total": np.bincount(codes)}
        )

    counts = map_batches(
        examples.select("text", "toxic"),
        count_terms,
        "term long, toxic long, total long",
    )
    n_toxic, n_examples = map(
        lit, examples.agg(count_if(col("toxic") == 1), F.count("*")).first()
    )
    toxic, total = F.sum("toxic"), F.sum("total")
    split_log_likelihood = _log_likelihood(toxic, total) + _log_likelihood(
        n_toxic - toxic, n_examples - total
    )
    statistic = 2 * (split_log_likelihood - _log_likelihood(n_toxic, n_examples))
    term_stats = counts.groupBy("term").agg(
        statistic.alias("statistic"), total.alias("total")
    )
    is_significant = col("statistic") >= _CHI2_CRITICAL_VALUE
    is_word = col("term").bitwiseAND(_USAGE_BITS | _STEM_BIT) == 0
    term_stats = materialize(
        term_stats.where(is_significant | is_word), "toxicity-terms"
    )
    significant_terms = (
        term_stats.where(is_significant)
        .orderBy(desc("statistic"), "term")
        .toArrow()["term"]
    )
    neutral_words = (
        term_stats.where(~is_significant)
        .orderBy(desc("total"), "term")
        .toArrow()["term"]
    )
    drop_scratch_tables(term_stats)
    return pd.Index(
        np.append(significant_terms.to_numpy(), neutral_words.to_numpy())
    ), len(significant_terms)


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id``, the ``size`` and the majority ``toxic`` label of each distinct labelled text."""
    doc_labels = (
        labels.where("CAST(toxic AS int) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
    )
    texts = docs.select("doc_id", sanitized_text())
    digest_columns = unhex(sha2("text", 256)).alias("digest"), octet_length(
        "text"
    ).alias("size")
    # Shuffle the full text only for duplicate ids; all other rows are reduced to digests first.
    duplicate_ids = materialize(
        docs.select("doc_id").dropna().groupBy("doc_id").count().where("count > 1"),
        "repeated-ids",
    )
    hinted_ids = apply_join_hint(duplicate_ids)
    unique_docs = texts.select("doc_id", *digest_columns).join(
        hinted_ids, "doc_id", "left_anti"
    )
    deduped_docs = (
        texts.join(hinted_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    by_digest = (
        unique_docs.union(deduped_docs.select("doc_id", *digest_columns))
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
    )
    examples = by_digest.agg(
        F.min("doc_id").alias("doc_id"), expr("int(avg(toxic) >= 0.5) AS toxic")
    )
    examples = materialize(examples.drop("digest"), "toxicity-labels")
    drop_scratch_tables(duplicate_ids)
    return examples


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    rank: int = 8,
    seed: int = 0,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Train a model with ``rank`` latent factors on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    A seeded hash samples up to ``max_examples`` distinct, untruncated texts totalling at most ``max_bytes``. Spark
    counts their terms, and every term significantly associated with the label gets a weight, with no cap on their
    number. Every word with a pairwise interaction gets a latent vector, for example when it is an insult with one word
    and neutralizes another. Only each example's term indices are collected and broadcast: about half the size of the
    text for prose, and never more than eight times its size.

    Null ids and labels are ignored. A document with conflicting labels is toxic, and rows with the same id are
    deduplicated by keeping the maximum text. Identical texts count once, as toxic if at least half of their labelled
    documents are. With no examples, or no toxic ones, all scores are equal and below 0.5.
    """
    with shuffles_released(docs.sparkSession):
        candidates = _deduplicate_examples(docs, labels)
    # Pre-filter on the sample key during the scan, so that only about twice the limit reaches a single task.
    sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(candidates.count() + 1))
    sampled = candidates.where(
        (sample_key < 2 * max_examples) & (col("size") <= max_bytes)
    ).orderBy(sample_key, "doc_id")
    sampled = sampled.limit(max_examples).withColumn(
        "size", F.sum("size").over(Window.orderBy(sample_key, "doc_id"))
    )
    sampled_labels = materialize_for_join(
        sampled.where(col("size") <= max_bytes).drop("size"), "chosen"
    )
    with shuffles_released(docs.sparkSession):
        sampled_docs = materialize(
            docs.select("doc_id", sanitized_text()).join(sampled_labels, "doc_id"),
            "toxicity-examples",
        )
        examples = deduplicate_by_id(sampled_docs, "doc_id", "text")
        terms, n_significant = _select_candidate_terms(examples)

    def extract_features(texts: pa.Array) -> pa.Array:
        indices = _extract_term_indices(texts, terms)
        return (
            Ragged.of_distinct(indices.values, indices.owners, len(indices))
            .to_lists()
            .cast(pa.list_(pa.int32()))
        )

    features_column = make_batched_udf(
        docs.sparkSession, extract_features, "array<int>"
    )("text").alias("held")
    table = examples.select("doc_id", "toxic", features_column).toArrow()
    table = pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
    table = table.sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    drop_scratch_tables(candidates, sampled_docs)
    features = Ragged.from_lists(table["held"])
    return _fit_with_interactions(
        docs.sparkSession,
        terms,
        n_significant,
        features,
        table["toxic"].to_numpy(),
        rank,
        seed,
    )


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return make_batched_udf(docs.sparkSession, score_toxicity, "double")(
        sanitized_text()
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that ``text`` is toxic.

    Each row is scored independently on its untruncated text, so identical texts get the same score. Null and empty texts
    score as a text with no known terms. Empty input gives empty output. An existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", _toxicity_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``with_toxicity`` scores below ``threshold``, leaving their columns unchanged."""
    return docs.where(_toxicity_column(docs, model) < threshold)
