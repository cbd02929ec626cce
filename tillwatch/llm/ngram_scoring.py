"""Text likelihood scoring with an n-gram model of the corpus. Garbled text scores low and boilerplate scores high.

The model is unpruned, so it grows with the corpus and is never loaded onto a single machine:

1. Texts are stored as blocks of token ids.
2. Each block sends its distinct n-grams, with their counts in its training texts, to shards partitioned by n-gram
   hash. An n-gram is sent once per block regardless of its frequency.
3. Each shard sums the counts and returns the totals to each block in request order.
4. Each block uses the responses to build and traverse the part of the backoff automaton reachable from its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillwatch.functions.numbers import total
from tillwatch.llm.arrays import Ragged, changes, splitmix64, concat_ranges, run_offsets
from tillwatch.llm.backoff_automaton import (
    BOUNDARY_TOKEN,
    BackoffAutomaton,
    NgramCounts,
    Smoothing,
)
from tillwatch.llm.batches import coalesce_batches, map_groups, map_partitions
from tillwatch.llm.frames import (
    get_shuffle_partitions,
    shuffles_released,
    sanitized_text,
)
from tillwatch.llm.words import hash_strings, split_on_separators
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import materialize_with_metric

BLOCK_BYTES = 6 << 20

_ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
# A block id encodes the source partition and the block's sequence number within that partition.
_SOURCE = f"block div {1 << 33}"
_SERIAL = f"block % {1 << 33}"
_BLOCK_SCHEMA = "doc_ids array<long>, teaches array<boolean>, words binary, tokens array<binary>, size long, taught long"
_REQUEST_SCHEMA = "shard int, block long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block long, counts binary, known long"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class _TokenBlock:
    """A block of ``texts`` encoded as indices into ``words``, a vocabulary of 64-bit hashes.

    Each text ends with ``BOUNDARY_TOKEN``, the empty word. ``teaches`` flags the training texts.
    """

    doc_ids: pa.Array
    teaches: np.ndarray
    words: np.ndarray
    texts: Ragged

    @classmethod
    def of_documents(cls, docs: pa.Table) -> _TokenBlock:
        hashes = Ragged.stack(
            *(
                split_on_separators(texts, _ASCII_WHITESPACE).hashes()
                for texts in docs["text"].chunks
            )
        )
        token_ids, words = pd.factorize(
            np.append(hash_strings(pa.array([""])), hashes.values)
        )
        texts = Ragged.of_lengths(
            np.insert(token_ids[1:], hashes.offsets[1:], BOUNDARY_TOKEN),
            hashes.lengths + 1,
        )
        return cls(
            docs["doc_id"].combine_chunks(), docs["teaches"].to_numpy(), words, texts
        )

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> _TokenBlock:
        doc_ids, is_training, tokens = (
            row[name].flatten() for name in ("doc_ids", "teaches", "tokens")
        )
        words = np.frombuffer(row["words"][0].as_py(), "<u8")
        return cls(
            doc_ids,
            is_training.to_numpy(zero_copy_only=False),
            words,
            Ragged.from_varints(tokens),
        )

    def to_row(self) -> pa.RecordBatch:
        def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays([0, len(values)], values)

        return pa.record_batch(
            {
                "doc_ids": wrap_in_list(self.doc_ids),
                "teaches": wrap_in_list(self.teaches),
                "words": [self.words.astype("<u8").tobytes()],
                "tokens": wrap_in_list(self.texts.to_varints()),
                "size": [len(self.texts.values)],
                "taught": [self.texts.lengths[self.teaches].sum()],
            }
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct hashes of ``length``-grams, and the index of the one ending at each token (or -1).

        An n-gram may start at the ``BOUNDARY_TOKEN`` preceding its text, but no earlier.
        """
        hashes = token_hashes = self.words[self.texts.values]
        for _ in range(length - 1):
            hashes = splitmix64(np.roll(hashes, 1)) + token_hashes
        has_context = concat_ranges(0, self.texts.lengths) >= length - 2
        ngram_ids = np.full(len(token_hashes), -1, np.int32)
        hashes, ngram_ids[has_context] = np.unique(
            hashes[has_context], return_inverse=True
        )
        return hashes, ngram_ids


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        _TokenBlock.of_documents(docs).to_row()
        for docs in coalesce_batches(batches, block_bytes)
    )


def _build_shard_requests(
    row: pa.RecordBatch, length: int, num_shards: int
) -> pa.RecordBatch:
    """Partition a block's ``length``-grams and their training counts into one request row per non-empty shard."""
    block = _TokenBlock.of_row(row)
    hashes, ngram_ids = block.ngrams(length)
    counts = np.bincount(
        ngram_ids[np.repeat(block.teaches, block.texts.lengths) & (ngram_ids >= 0)],
        minlength=len(hashes),
    )
    shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
    offsets = run_offsets(changes(shard_ids))
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "block": pa.repeat(row["block"][0], len(offsets) - 1),
            "hashes": Ragged(hashes, offsets).to_binary(),
            "counts": Ragged(counts, offsets).to_varints(),
        }
    )


def _aggregate_shard_requests(requests: pa.RecordBatch) -> pa.Table:
    """Return total counts for each request to a shard. ``known`` sums to the number of n-grams with nonzero counts."""
    counts = Ragged.from_varints(requests["counts"])
    ngram_ids, _ = pd.factorize(
        Ragged.from_strings(requests["hashes"]).values.view("<u8")
    )
    totals = np.bincount(ngram_ids, counts.values).astype(np.int64)
    num_known = np.zeros(len(requests), np.int64)
    num_known[0] = np.count_nonzero(totals)
    responses = Ragged(totals[ngram_ids], counts.offsets).to_varints()
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": responses,
            "known": num_known,
        }
    )


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, num_shards: int
) -> tuple[DataFrame, int]:
    """Return materialized corpus counts for each block's ``length``-grams, and the distinct count seen in training."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_requests(batch.slice(row, 1), length, num_shards)
            for batch in batches
            for row in range(len(batch))
        )

    responses = map_groups(
        map_partitions(blocks, build_requests, _REQUEST_SCHEMA),
        "shard",
        _aggregate_shard_requests,
        _RESPONSE_SCHEMA,
    )
    with shuffles_released(blocks.sparkSession):
        responses, num_known = materialize_with_metric(
            responses, "ngram-counts", F.sum("known")
        )
    return responses.drop("known").withColumn("length", lit(length)), num_known or 0


def _score_block(
    rows: pa.RecordBatch,
    order: int,
    num_train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    """Score the block in the first row using the responses in the remaining rows, which must be sorted by shard."""
    block = _TokenBlock.of_row(rows.slice(0, 1))
    ngrams = []
    for length in range(1, order + 1):
        counts = Ragged.from_varints(
            rows["counts"].filter(pc.equal(rows["length"], length))
        )
        ngrams.append(NgramCounts(block.ngrams(length)[1], counts.values))
    tokens = block.texts.values
    automaton = BackoffAutomaton.covering(
        tokens, ngrams, num_train_tokens, vocab_size, smoothing
    )
    token_metrics = {
        "n_known": np.minimum(ngrams[0].counts, 1)[ngrams[0].numbers],
        "base_score": automaton.without_history(np.arange(len(block.words)))[tokens],
        "score": automaton.walk(tokens),
    }
    doc_metrics = {
        name: Ragged(values, block.texts.offsets).sums()
        for name, values in token_metrics.items()
    }
    return pa.table(
        {"doc_id": block.doc_ids, "n_tokens": block.texts.lengths, **doc_metrics}
    )


def score_texts(
    docs: DataFrame,
    learn_from: Column | bool = True,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each ``text`` with an n-gram model of the given ``order``, trained on the rows matching ``learn_from``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. To score one corpus
    against another, union them and select the reference corpus with ``learn_from``. Each output row has ``doc_id``;
    ``n_tokens``; ``n_known``, the number of its tokens seen in training; ``train_tokens``, the total training token
    count; ``base_score``, the unigram log10 probability; ``score``, the log10 probability under the full model; and
    ``perplexity``, which unlike the scores is comparable across texts of different lengths.

    Each task holds about ``block_bytes`` of text at a time, and roughly 30 times that in arrays. Words and n-grams are
    identified by 64-bit hashes.

    Texts are never truncated. Null and empty texts consist of only the end token. Every row is scored, and is used for
    training if ``learn_from`` is neither false nor null, including duplicates and rows with a null id. Identical texts
    get identical scores. With no training texts, every token maps to the unknown word and all scores are 0. Empty
    input returns no rows. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be positive")
    is_training = lit(learn_from).eqNullSafe(True).alias("teaches")
    texts = docs.select(col("doc_id").cast("long"), is_training, sanitized_text())
    blocks = map_partitions(
        texts, lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    block_metrics = struct(
        total("size"), total("taught"), coalesce(F.max(expr(_SOURCE)), lit(0)) + 1
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks, (num_tokens, num_train_tokens, num_source_partitions) = (
        materialize_with_metric(blocks, "token-blocks", block_metrics)
    )

    # Limit each shard to about block_bytes of hashes, and give every partition the same number of shards.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = num_partitions * max(
        1, math.ceil(8 * num_tokens / block_bytes / num_partitions)
    )
    # Process one n-gram length at a time, so that only one set of requests is on disk at once.
    responses, distinct_counts = zip(
        *(
            _count_corpus_ngrams(blocks, length, num_shards)
            for length in range(1, order + 1)
        )
    )

    def score_blocks(rows: pa.RecordBatch) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("shard", "ascending")])
        rows_by_block = (
            rows[start:stop]
            for start, stop in pairwise(run_offsets(changes(rows["block"].to_numpy())))
        )
        return pa.concat_tables(
            _score_block(
                block_rows, order, num_train_tokens, distinct_counts[0], smoothing
            )
            for block_rows in rows_by_block
        )

    # Blocks are few and large, so distribute them round-robin instead of by hash to avoid skew.
    round_robin_key = expr(
        f"int(({_SERIAL} * {num_source_partitions} + {_SOURCE}) % {1 << 31})"
    )
    blocks_and_responses = union_all(
        [blocks.withColumn("shard", lit(-1)), *responses]
    ).withColumn("group", round_robin_key)
    return map_groups(
        blocks_and_responses, "group", score_blocks, _SCORE_SCHEMA
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
