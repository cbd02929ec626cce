"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from tillwatch.llm.arrays import Ragged, make_struct_array
from tillwatch.llm.batches import BATCH_BYTES, make_batched_udf, map_batches
from tillwatch.llm.bpe import Vocabulary
from tillwatch.llm.frames import shuffles_released, sanitized_text, with_struct_fields
from tillwatch.llm.transducer import Transducer, compile_transducer
from tillwatch.sources.scratch import materialize, drop_scratch_tables
from tillwatch.sources.shipping import stage_shared_file

_MAX_LEXICON_WORD_BYTES = 64


def count_word_frequencies(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the texts and return each ``word`` with its total ``occurrences`` in the corpus."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, word_indices = broadcast_vocab.value.pre_tokens(texts)
        yield pa.record_batch(
            {
                "word": words,
                "occurrences": np.bincount(word_indices.values)[: len(words)],
            }
        )

    counts_df = map_batches(
        docs_df.select(sanitized_text()),
        count_words,
        "word string, occurrences long",
        2 * BATCH_BYTES,
    )
    return counts_df.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def compile_lexicon(
    docs_df: DataFrame, vocabulary: Vocabulary, max_words: int = 65_536
) -> bytes:
    """Compile up to ``max_words`` of the most frequent words of at most 64 bytes into a serialized transducer.

    Words with equal counts are included or excluded together. The lexicon is only a cache and never changes a token
    id, so it can be stored and reused for other corpora with the same vocabulary.
    """
    short_words_df = count_word_frequencies(docs_df, vocabulary).where(
        octet_length("word") <= _MAX_LEXICON_WORD_BYTES
    )
    with shuffles_released(docs_df.sparkSession):
        counts_df = materialize(short_words_df, "word-counts")
    # A corpus of n words has fewer than sqrt(2n) distinct counts, so an unpartitioned window is safe.
    running_total = F.sum("count").over(Window.orderBy(desc("occurrences")))
    top_counts_df = (
        counts_df.groupBy("occurrences")
        .count()
        .withColumn("words", running_total)
        .where(col("words") <= max_words)
    )
    frequent_words_df = counts_df.where(
        col("occurrences") >= top_counts_df.agg(F.min("occurrences")).first()[0]
    )
    words = (
        frequent_words_df.select(col("word").cast("binary"))
        .toArrow()["word"]
        .combine_chunks()
    )
    drop_scratch_tables(counts_df)
    ids = vocabulary.merge(Ragged.from_strings(words)).to_lists()
    return compile_transducer(dict(zip(words.to_pylist(), ids.to_pylist())))


@dataclass(frozen=True)
class _Encoder:
    vocabulary: Vocabulary
    lexicon_file: str

    def _encode_words(self, words: pa.Array) -> Ragged:
        cached_ids = Transducer.open(SparkFiles.get(self.lexicon_file)).look_up(
            Ragged.from_strings(words)
        )
        misses = np.flatnonzero(cached_ids.lengths == 0)
        rows = np.arange(len(words))
        rows[misses] = len(words) + np.arange(len(misses))
        return Ragged.stack(
            cached_ids, self.vocabulary.merge(Ragged.from_strings(words.take(misses)))
        ).take(rows)

    def encode(self, texts: pa.Array) -> Ragged:
        return self.vocabulary.encode(texts, self._encode_words)


def _broadcast_encoder(
    docs_df: DataFrame, vocabulary: Vocabulary, lexicon: bytes | None
) -> Broadcast[_Encoder]:
    spark = docs_df.sparkSession
    path = stage_shared_file(
        spark, "lexicon.fst", lexicon or compile_lexicon(docs_df, vocabulary)
    )
    spark.sparkContext.addFile(path)
    return spark.sparkContext.broadcast(_Encoder(vocabulary, basename(path)))


def _decode(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    if not vocabulary.decodes_bytes:
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                ids.offsets, vocabulary.tokens.take(ids.values)
            ),
            " ",
        )
    token_bytes = vocabulary.token_bytes.take(ids.values)
    texts = (
        Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        .to_binary()
        .to_pylist()
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def with_token_ids(
    docs_df: DataFrame, vocabulary: Vocabulary, lexicon: bytes | None = None
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, matching the tokenizers library, without adding special tokens.

    Words are looked up in ``lexicon``, which executors memory-map and which is compiled from these documents by
    default. All other words fall back to exact BPE merges.

    Each row is encoded independently, regardless of its id, and is never truncated. Null and empty texts produce no
    ids, and a special token in the text maps to its id. Empty input returns no rows. An existing ``token_ids`` column
    is replaced.
    """
    broadcast_encoder = _broadcast_encoder(docs_df, vocabulary, lexicon)

    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_encoder.value.encode(texts).to_lists()

    return docs_df.withColumn(
        "token_ids",
        make_batched_udf(docs_df.sparkSession, encode, "array<int>")(sanitized_text()),
    )


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the tokenizers library and keeping special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and empty lists decode to an empty string,
    and null or out-of-vocabulary ids are skipped. An existing ``decoded`` column is replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    vocab_size = len(vocabulary.tokens)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = Ragged.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(),
            id_lists.value_lengths().fill_null(0).to_numpy(),
        )
        return _decode(
            ids.where((ids.values >= 0) & (ids.values < vocab_size)),
            broadcast_vocab.value,
        )

    return df.withColumn(
        "decoded", make_batched_udf(df.sparkSession, decode, "string")("token_ids")
    )


def with_round_trip(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text`` in one UDF, using one Python worker per task instead of two.

    If ``as_bytes`` is set, each row's ``token_ids`` are packed into one binary value of little-endian 32-bit integers.
    """
    broadcast_encoder = _broadcast_encoder(docs_df, vocabulary, lexicon)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_encoder.value.encode(texts)
        decoded = _decode(ids, broadcast_encoder.value.vocabulary)
        return make_struct_array(
            token_ids=ids.to_binary() if as_bytes else ids.to_lists(), decoded=decoded
        )

    result_type = f"token_ids {'binary' if as_bytes else 'array<int>'}, decoded string"
    return with_struct_fields(
        docs_df,
        make_batched_udf(docs_df.sparkSession, encode_and_decode, result_type)(
            sanitized_text()
        ),
    )
