"""Detect benchmark contamination in training documents using one FM-index per corpus shard."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillwatch.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tillwatch.llm.batches import make_batched_udf
from tillwatch.llm.fm_index import FMIndex
from tillwatch.llm.frames import sanitized_text, with_struct_fields
from tillwatch.llm.spans import SPANS_TYPE, Spans
from tillwatch.llm.words import split_on_separators
from tillwatch.sources.scratch import materialize_with_metric, drop_scratch_tables
from tillwatch.sources.shipping import stage_shared_file

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_OVERLAP_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """Word n-grams of benchmark items. Each is a slice of ``sequence``, which holds indices into ``words``."""

    item_ids: pa.Array
    words: pa.Array
    sequence: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkNgrams:
        item_ids, texts = (column.combine_chunks() for column in items.columns)
        words, sequence = split_on_separators(texts, _SEPARATORS).distinct()
        lengths = np.minimum(sequence.lengths, window_words)
        ngram_counts = np.where(lengths > 0, sequence.lengths - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(sequence)), ngram_counts)
        return cls(
            item_ids,
            words,
            sequence.values,
            item_indices,
            concat_ranges(sequence.offsets[:-1], ngram_counts),
            lengths[item_indices],
        )

    def to_bytes(self) -> bytes:
        """Serialize to a single-row Arrow IPC file with one list column per field."""
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in vars(self).items()
            }
        )
        with pa.ipc.new_file(sink := pa.BufferOutputStream(), batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def mapped(cls, path: str) -> _BenchmarkNgrams:
        """Memory-map the output of ``to_bytes`` without copying, so all workers on a host share its pages."""
        item_ids, words, *numeric_arrays = (
            column.flatten()
            for column in pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        )
        return cls(item_ids, words, *(array.to_numpy() for array in numeric_arrays))


def _find_occurrences(
    index: FMIndex, words: pa.Array, shard: Ragged, ngrams: _BenchmarkNgrams
) -> tuple[Spans, Ragged]:
    """Return the spans of n-gram matches, as word offsets into the shard, and the matched items for each document."""
    benchmark_word_ids = (
        pc.index_in(words, ngrams.words).fill_null(len(ngrams.words)).to_numpy()
    )
    word_to_symbol = np.zeros(len(ngrams.words) + 1, np.int64)
    word_to_symbol[benchmark_word_ids] = _FIRST_WORD + np.arange(len(words))
    symbols = word_to_symbol[ngrams.sequence]
    cumulative_missing = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        cumulative_missing[ngrams.starts]
        == cumulative_missing[ngrams.starts + ngrams.lengths]
    )
    items = ngrams.items[candidates]
    lengths = ngrams.lengths[candidates]
    rows, counts = index.search(symbols, ngrams.starts[candidates], lengths)

    # Deduplicate matches so an n-gram shared by many items is located only once.
    matched = np.flatnonzero(counts)
    _, first_indices, ngram_ids = np.unique(
        rows[matched] << 32 | lengths[matched], return_index=True, return_inverse=True
    )
    rows = rows[matched[first_indices]]
    counts = counts[matched[first_indices]]
    lengths = lengths[matched[first_indices]]
    positions = Ragged.of_lengths(index.locate(concat_ranges(rows, counts)), counts)
    doc_indices = (
        np.searchsorted(
            shard.offsets + np.arange(len(shard) + 1), positions.values, "right"
        )
        - 1
    )
    word_starts = positions.values - doc_indices

    ngrams_by_doc = Ragged.of_distinct(positions.owners, doc_indices, len(shard))
    items_by_match = Ragged.of_distinct(
        items[matched], ngram_ids, len(first_indices)
    ).take(ngrams_by_doc.values)
    items_by_doc = Ragged.of_distinct(
        items_by_match.values, ngrams_by_doc.owners[items_by_match.owners], len(shard)
    )
    return (
        Spans(doc_indices, word_starts, word_starts + lengths[positions.owners]),
        items_by_doc,
    )


def _search_shard(
    texts: pa.Array, blocks: Iterable[_BenchmarkNgrams]
) -> pa.StructArray:
    words = split_on_separators(texts, _SEPARATORS)
    distinct_words, shard = words.distinct()
    index = FMIndex(
        np.insert(shard.values + _FIRST_WORD, shard.offsets[1:], _BETWEEN_DOCUMENTS)
    )
    spans = Spans(*np.zeros((3, 0), np.int64))
    item_ids = []
    doc_indices = []
    for ngrams in blocks:
        hits, items = _find_occurrences(index, distinct_words, shard, ngrams)
        doc_offsets = words.texts.offsets[hits.owners]
        byte_spans = Spans(
            hits.owners,
            words.starts[hits.starts] - doc_offsets,
            words.ends[hits.ends - 1] - doc_offsets,
        )
        spans = (spans + byte_spans).merged()
        item_ids.append(ngrams.item_ids.take(items.values))
        doc_indices.append(items.owners)
    item_ids = pa.concat_arrays(item_ids)
    items = Ragged.of_owners(
        np.arange(len(item_ids)), np.concatenate(doc_indices), len(texts)
    )
    doc_offsets = words.texts.offsets[spans.owners]
    words_per_span = np.searchsorted(
        words.starts, doc_offsets + spans.ends
    ) - np.searchsorted(words.starts, doc_offsets + spans.starts)
    n_hit = spans.per_text(words_per_span, len(texts)).sums()
    clean_texts = (
        spans.cut_from(Ragged.from_strings(texts)).to_binary().view(pa.string())
    )
    return make_struct_array(
        n_words=shard.lengths,
        n_hit=n_hit,
        item_ids=pa.ListArray.from_arrays(
            pa.array(items.offsets, pa.int32()), item_ids.take(items.values)
        ),
        spans=spans.to_lists(len(texts)),
        clean_text=pc.if_else(n_hit > 0, clean_texts, None),
    )


def _distribute_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> list[str]:
    """Ship benchmark n-grams to executors as files, collecting one block at a time, and return the file names."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitized_text()
    ).distinct()
    items_df, total_bytes = materialize_with_metric(
        items_df, "benchmark", F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    file_names = []
    for block_id in range(num_blocks):
        block_items = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        path = stage_shared_file(
            spark,
            "phrases.arrow",
            _BenchmarkNgrams.of(block_items, window_words).to_bytes(),
        )
        spark.sparkContext.addFile(path)
        file_names.append(basename(path))
    drop_scratch_tables(items_df)
    return file_names


def _build_overlap_column(
    benchmark: DataFrame, window_words: int, shard_bytes: int, block_bytes: int
) -> Column:
    """Build a struct column describing the overlap between each row's ``text`` and the benchmark."""
    file_names = _distribute_benchmark_blocks(benchmark, window_words, block_bytes)

    def search_shard(texts: pa.Array) -> pa.Array:
        return _search_shard(
            texts,
            (_BenchmarkNgrams.mapped(SparkFiles.get(name)) for name in file_names),
        )

    return make_batched_udf(
        benchmark.sparkSession, search_shard, _OVERLAP_SCHEMA, shard_bytes
    )(sanitized_text())


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every ``window_words``
    consecutive words of an item form an n-gram, and a shorter item forms a single n-gram. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by any match; ``item_ids``, the matched ids as sorted strings;
    ``spans``, the merged byte ranges of the matches; and ``clean_text``, the text with those ranges removed. Existing
    columns with these names are overwritten.

    Each task indexes its documents in shards of about ``shard_bytes``, so the corpus is not shuffled and is read and
    indexed only once. Each index is queried with memory-mapped benchmark blocks of about ``block_bytes``.

    Every row is searched independently and in full, regardless of its id or length. Null and empty texts have no words
    and are left unchanged. Items without words never match. Duplicate item ids are listed once; items with a null id
    still match but are not listed. An empty benchmark produces no matches, and empty input produces empty output.
    """
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    normalized_columns = {
        "item_ids": item_ids,
        "clean_text": coalesce("clean_text", "text"),
    }
    return with_struct_fields(
        docs, _build_overlap_column(benchmark, window_words, shard_bytes, block_bytes)
    ).withColumns(normalized_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by ``with_benchmark_overlap``, leaving the columns unchanged."""
    return docs.where(
        _build_overlap_column(benchmark, window_words, SHARD_BYTES, BLOCK_BYTES)[
            "n_hit"
        ]
        == 0
    )
