"""Word-based language identification with backoff to progressively shorter character n-grams for unknown words.

The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification",
2016. The model keeps every word and n-gram, so it is a table that grows with the corpus. The most frequent words are
also broadcast, which lets most of a text be scored map-side. The remaining words are joined to the table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    min_by,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillwatch.llm.arrays import (
    Ragged,
    changes,
    splitmix64,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from tillwatch.llm.batches import BATCH_BYTES, make_batched_udf, map_batches
from tillwatch.llm.frames import (
    shuffles_released,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from tillwatch.llm.words import LETTER, hash_spans, hash_strings, split_unicode_words
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
    drop_scratch_tables,
)

UNDETERMINED = "und"

_WHOLE_WORD_LENGTH = 0
# A feature unseen in a language is treated as this many times rarer than the rarest feature seen in any language.
_UNSEEN_PENALTY_FACTOR = 10
# A small corpus has no rare features, so the unseen frequency assumes at least this many occurrences across all tables.
_MIN_OCCURRENCES = 5_000_000
# The long tail beyond this coverage is most of the vocabulary, and each of its words is needed by few tasks.
_COMMON_WORD_COVERAGE = 0.98
# Every gain is a float32 above 2, so multiplying by this scale gives an exact integer.
_GAIN_SCALE = 1 << 22
_PREDICTION_SCHEMA = "lang_pred string, lang_score double"


def _words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize into lowercase runs of letters. Return the distinct words and each text as indices into them."""
    return split_unicode_words(texts, LETTER).distinct()


def _hash_features(words: pa.Array, length: int) -> Ragged:
    """Hash each whole word, or its n-grams of the given length. Words are space-padded at both ends for n > 1."""
    if length == _WHOLE_WORD_LENGTH:
        return Ragged(hash_strings(words).view(np.int64), np.arange(len(words) + 1))
    padded = Ragged.from_strings(
        words if length == 1 else pc.binary_join_element_wise("", words, "", " ")
    )
    char_offsets = run_offsets(padded.values & 0xC0 != 0x80)
    word_offsets = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    hashes = splitmix64(
        hash_spans(padded.values, char_offsets[starts], char_offsets[starts + length])
    )
    return Ragged.of_lengths(hashes.view(np.int64), counts)


def _predict_from_scores(
    languages: list[str], totals: np.ndarray, n_words: np.ndarray
) -> pa.StructArray:
    """Return the predicted language and confidence for each text, given its summed word scores per language."""
    # Words in a text are highly correlated, so evidence grows only with the square root of the word count.
    odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1)))
    has_words = n_words > 0
    best_indices = np.where(has_words, totals.argmax(axis=0), len(languages))
    labels = pa.array([*languages, UNDETERMINED])
    return make_struct_array(
        lang_pred=labels.take(best_indices), lang_score=has_words / odds.sum(axis=0)
    )


@dataclass(frozen=True)
class _CommonWords:
    """Sparse lookup from word ``hashes`` to the indices of the languages using them (``users``) and their ``gains``."""

    hashes: pd.Index
    users: Ragged
    gains: np.ndarray

    def scores(self, rows: np.ndarray, n_languages: int) -> np.ndarray:
        """Return a language-by-word matrix of gains for the given rows. Row -1 (not found) scores 0."""
        scores = np.zeros((n_languages, len(rows)))
        known = np.flatnonzero(rows >= 0)
        starts = self.users.offsets[rows[known]]
        counts = self.users.offsets[rows[known] + 1] - starts
        entries = concat_ranges(starts, counts)
        scores[self.users.values[entries], np.repeat(known, counts)] = self.gains[
            entries
        ]
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A materialized ``table`` mapping each known word or n-gram, as a hashed ``feature``, to ``gains`` by language.

    A gain is a feature's log frequency in a language minus that of an unseen feature. ``languages`` are ordered by
    training word count, descending.
    """

    languages: list[str]
    longest_ngram: int
    table: DataFrame
    common: _CommonWords


def _count_features(labelled_df: DataFrame, longest_ngram: int) -> DataFrame:
    """Count ``occurrences`` by ``lang``, ``length`` and ``feature``, extracting a word's n-grams once per language."""

    def count_words(languages: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        (words, tokens), languages = _words(texts), languages.dictionary_encode()
        language_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), tokens.lengths
        )
        pairs, counts = np.unique(
            language_ids << 32 | tokens.values, return_counts=True
        )
        columns = [
            languages.dictionary.take(pairs >> 32),
            words.take(pairs & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(columns, names=["lang", "word", "occurrences"])

    def count_features(
        languages: pa.Array, words: pa.Array, counts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for language in languages.unique():
            mask = pc.equal(languages, language)
            for length in range(longest_ngram + 1):
                features = _hash_features(words.filter(mask), length)
                codes, uniques = pd.factorize(features.values)
                sums = np.bincount(
                    codes, np.repeat(counts.filter(mask).to_numpy(), features.lengths)
                ).astype(np.int64)
                columns = [
                    pa.repeat(language, len(sums)),
                    np.full(len(sums), length),
                    uniques,
                    sums,
                ]
                yield pa.record_batch(
                    columns, names=["lang", "length", "feature", "occurrences"]
                )

    total = F.sum("occurrences").alias("occurrences")
    texts_df = labelled_df.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text()
    )
    words_df = map_batches(
        texts_df,
        count_words,
        "lang string, word string, occurrences long",
        2 * BATCH_BYTES,
    )
    schema = "lang string, length long, feature long, occurrences long"
    features_df = map_batches(
        words_df.groupBy("lang", "word").agg(total), count_features, schema
    )
    return features_df.groupBy("lang", "length", "feature").agg(total)


def _select_common_words(
    table: DataFrame, languages: list[str], max_entries: int
) -> _CommonWords:
    """Select the most frequent words, up to ``_COMMON_WORD_COVERAGE`` of all occurrences and ``max_entries`` gains."""
    aggregates = F.sum(F.size("gains")).alias("entries"), F.sum("uses").alias(
        "all_uses"
    )
    histogram = sorted(
        table.where("uses > 0").groupBy("uses").agg(*aggregates).collect(), reverse=True
    )
    cum_sizes = accumulate(row.entries for row in histogram)
    cum_counts = accumulate(row.all_uses for row in histogram)
    max_count = _COMMON_WORD_COVERAGE * sum(row.all_uses for row in histogram)
    over_limit = (
        row.uses
        for row, size, n in zip(histogram, cum_sizes, cum_counts)
        if size > max_entries or n > max_count
    )
    cutoff = next(over_limit, 0)
    entries = (
        table.where(col("uses") > cutoff)
        .select("feature", explode("gains"))
        .toArrow()
        .sort_by("feature")
    )
    hashes = entries["feature"].to_numpy()
    offsets = run_offsets(changes(hashes))
    language_ids = Ragged(
        pc.index_in(entries["key"], pa.array(languages, pa.string())).to_numpy(),
        offsets,
    )
    return _CommonWords(
        pd.Index(hashes[offsets[:-1]]), language_ids, entries["value"].to_numpy()
    )


def train_language_model(
    labelled_df: DataFrame, longest_ngram: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every ``text`` that has a ``lang``. Rare features are not pruned.

    ``max_entries`` limits the broadcast size, which affects performance but not predictions. Texts are never
    truncated. Null and empty texts contribute nothing, and duplicate rows count each time. Empty input gives a model
    with no languages. Other columns are ignored.
    """
    with shuffles_released(labelled_df.sparkSession):
        counts_df = materialize(
            _count_features(labelled_df, longest_ngram), "language-counts"
        )
        totals_df = counts_df.groupBy("lang", "length").agg(
            F.sum("occurrences").alias("total"), F.min("occurrences")
        )
        stats = sorted(totals_df.collect(), key=lambda row: (-row.total, row.lang))
        languages = [row.lang for row in stats if row.length == _WHOLE_WORD_LENGTH]
        min_freq_cap = max(len(languages), 1) * (longest_ngram + 1) / _MIN_OCCURRENCES
        min_freq = min(
            [min_freq_cap, *(min_count / total for _, _, total, min_count in stats)]
        )
        gain = log(
            F.sum(col("occurrences") / col("total")) * _UNSEEN_PENALTY_FACTOR / min_freq
        ).cast("float")
        table = (
            lookup(counts_df, totals_df, ["lang", "length"], "inner")
            .repartition("feature")
            .groupBy("feature", "lang")
            .agg(
                gain.alias("gain"),
                expr(f"sum(if(length = {_WHOLE_WORD_LENGTH}, occurrences, 0)) AS uses"),
            )
            .groupBy("feature")
            .agg(
                expr("map_from_entries(collect_list(struct(lang, gain))) AS gains"),
                expr("sum(uses) AS uses"),
            )
        )
        table = materialize(table, "language-model")
    drop_scratch_tables(counts_df)
    return LanguageModel(
        languages,
        longest_ngram,
        table,
        _select_common_words(table, languages, max_entries),
    )


def _score_by_feature_lengths(
    words_df: DataFrame, lengths: Sequence[int], model: LanguageModel
) -> DataFrame:
    """Add ``scores`` to each ``word``: the mean gains of its known features at the first length with a match."""

    def extract_features(keys: pa.Array, words: pa.Array) -> Iterator[pa.RecordBatch]:
        for step, length in enumerate(lengths):
            features = _hash_features(words, length)
            columns = [
                keys.take(features.owners),
                np.full(len(features.values), step),
                features.values,
            ]
            yield pa.record_batch(columns, names=["word_key", "step", "feature"])

    features_df = map_batches(
        words_df, extract_features, "word_key long, step long, feature long"
    )
    means = array(
        *(
            avg(coalesce(col("gains")[lang], lit(0))).cast("float")
            for lang in model.languages
        )
    )
    steps_df = (
        lookup(features_df, model.table, "feature", "inner")
        .groupBy("word_key", "step")
        .agg(means.alias("scores"))
    )
    return words_df.join(
        steps_df.groupBy("word_key").agg(min_by("scores", "step").alias("scores")),
        "word_key",
        "left",
    )


def _score_words(words_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``scores`` for each distinct ``word_key`` with known features. Only unmatched words back off."""
    unmatched_df = words_df.select("word_key", "word").distinct()
    scored_dfs = []
    for lengths in (
        [_WHOLE_WORD_LENGTH],
        [model.longest_ngram],
        range(model.longest_ngram - 1, 0, -1),
    ):
        null_count = count_if(col("scores").isNull())
        step_df, n_unmatched = materialize_with_metric(
            _score_by_feature_lengths(unmatched_df, lengths, model),
            "word-scores",
            null_count,
        )
        scored_dfs.append(step_df.where("scores IS NOT NULL").drop("word"))
        if not n_unmatched:
            break
        unmatched_df = step_df.where("scores IS NULL").drop("scores")
    return union_all(scored_dfs)


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def _predict_distinct_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the language prediction (``verdict``) for each distinct text, keyed by ``digest``."""
    spark = docs.sparkSession
    languages = model.languages
    common_words_bc = spark.sparkContext.broadcast(model.common)

    def score_common_words(
        digests: pa.Array, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        words, tokens = _words(texts)
        rows = common_words_bc.value.hashes.get_indexer(
            _hash_features(words, _WHOLE_WORD_LENGTH).values
        )
        gains_by_language = (
            gains[tokens.values]
            for gains in common_words_bc.value.scores(rows, len(languages))
        )
        totals = np.column_stack(
            [Ragged(gains, tokens.offsets).sums() for gains in gains_by_language]
        )
        scores = Ragged.of_lengths(
            totals.ravel(), np.full(len(texts), len(languages))
        ).to_lists()
        rare_tokens = tokens.where((rows < 0)[tokens.values])
        rare_words = pa.ListArray.from_arrays(
            pa.array(rare_tokens.offsets, pa.int32()), words.take(rare_tokens.values)
        )
        yield pa.record_batch(
            {
                "digest": digests,
                "n_words": tokens.lengths,
                "scores": scores,
                "others": rare_words,
            }
        )

    def predict_language(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        return _predict_from_scores(
            languages,
            scores.flatten().to_numpy().reshape(-1, len(languages)).T,
            n_words.to_numpy(),
        )

    schema = "digest binary, n_words long, scores array<double>, others array<string>"
    texts_df = map_batches(
        docs.select(_text_digest().alias("digest"), sanitized_text()),
        score_common_words,
        schema,
    )
    texts_df = materialize(texts_df.dropDuplicates(["digest"]), "language-texts")
    rare_df = texts_df.select("digest", explode("others").alias("word")).withColumn(
        "word_key", xxhash64("word")
    )
    scored_df = lookup(
        rare_df.drop("word"), _score_words(rare_df, model), "word_key", "inner"
    )
    # Sum as integers so the result is independent of summation order and ties are preserved.
    sums = (
        expr(f"sum(bigint(scores[{i}] * {_GAIN_SCALE}D)) / {_GAIN_SCALE}")
        for i in range(len(languages))
    )
    grouped = (
        texts_df.drop("others")
        .unionByName(scored_df.selectExpr("digest", "0L AS n_words", "scores"))
        .groupBy("digest")
    )
    totals_df = grouped.agg(
        array(*sums).alias("scores"), F.sum("n_words").alias("n_words")
    )
    prediction = make_batched_udf(spark, predict_language, _PREDICTION_SCHEMA)(
        "scores", "n_words"
    )
    return totals_df.select("digest", prediction.alias("verdict"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and ``lang_score``, its confidence from 0 to 1.

    Predictions are computed eagerly, and ``docs`` is read again to join them back on the text digest.

    Each row is classified on its own text alone, without truncation. A text that is null or has no letters is ``und``
    with score 0, as is every text if the model is empty. Ties, such as for an unknown script, resolve to the language
    with the most training words. Empty input gives empty output. Existing columns with these two names are replaced.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    join_key = temp_column_name()
    prediction_col = temp_column_name()
    with shuffles_released(docs.sparkSession):
        predictions_df = materialize_result(
            docs.sparkSession,
            lambda: _predict_distinct_texts(docs, model),
            "language-verdicts",
        )
    joined_df = lookup(
        docs.withColumn(join_key, _text_digest()),
        predictions_df.toDF(join_key, prediction_col),
        join_key,
    )
    return with_struct_fields(joined_df, col(prediction_col)).drop(
        join_key, prediction_col
    )
