"""Top-k document retrieval for a set of query texts (items), using integer BM25 and dense matrix products.

A score is the sum, over an item's terms, of the term's *weight* for the item times its *impact* in the document. So the
scores of a tile of items against a tile of documents are one matrix product. An item tile has a column only for the
terms that its own items use, which keeps the matrices small enough to be dense.

The products run in BLAS on doubles but are exact: the factors are integers small enough that no partial sum reaches
2^53, regardless of summation order. Scores therefore don't depend on tiles, partitions or machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillwatch.llm.arrays import Ragged
from tillwatch.llm.batches import coalesce_batches, map_batches, map_partitions
from tillwatch.llm.frames import sanitized_text
from tillwatch.llm.words import split_on_separators
from tillwatch.operators.unions import union_all
from tillwatch.operators.versions import top_n_per_group
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)

BLOCK_BYTES, VOCABULARY_BYTES = 8 << 20, 16 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WEIGHT_SCALE, _FULL_IMPACT = 1000, 1_000_000
_EXACT_BITS = 53
_GATHERED_BYTES = 4 << 20


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as integers: k1 in tenths, and b in percent."""

    saturation_tenths: int = 8
    length_percent: int = 75

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "saturation_tenths must not be negative, and length_percent must be from 0 to 100"
            )


@dataclass(frozen=True)
class TileShape:
    """The maximum number of items, terms and documents in one matrix product."""

    items: int = 64
    terms: int = 4096
    documents: int = 512


def exact_matmul(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Return the exact matrix product of int64 weights and integer-valued float64 impacts. Both must be non-negative.

    Weights too large for an exact sum, such as for a term that an item repeats very often, are multiplied digit by digit.
    """
    digit_bits = _EXACT_BITS - (len(impacts) * _FULL_IMPACT).bit_length()
    product = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for shift in range(0, int(weights.max(initial=0)).bit_length(), digit_bits):
        digits = weights >> shift & (1 << digit_bits) - 1
        product += (digits.astype(np.float64) @ impacts).astype(np.int64) << shift
    return product


def _count_term_frequencies(tokens: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct terms of each text and their term frequencies."""
    pairs, freqs = np.unique(tokens.owners << 32 | tokens.values, return_counts=True)
    return (
        Ragged.of_lengths(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(tokens))
        ),
        freqs,
    )


@dataclass(frozen=True)
class _ItemTile:
    """The weights of a slice of ``items`` for ``terms``, stored sparsely until a product needs the dense matrix."""

    items: slice
    terms: np.ndarray
    cells: np.ndarray
    weights: np.ndarray

    def matrix(self) -> np.ndarray:
        matrix = np.zeros(
            (self.items.stop - self.items.start, len(self.terms)), np.int64
        )
        matrix.flat[self.cells] = self.weights
        return matrix


def _iter_item_tiles(
    terms: Ragged, weights: np.ndarray, shape: TileShape
) -> Iterator[list[_ItemTile]]:
    """Yield the tiles covering the terms of each slice of items, skipping slices with no terms."""
    for item_start in range(0, len(terms), shape.items):
        items = slice(item_start, min(item_start + shape.items, len(terms)))
        entries = slice(terms.offsets[items.start], terms.offsets[items.stop])
        rows = Ragged(
            terms.values[entries], terms.offsets[items.start : items.stop + 1]
        ).owners
        vocabulary, columns = np.unique(terms.values[entries], return_inverse=True)
        tiles = []
        for start in range(0, len(vocabulary), shape.terms):
            tile_terms = vocabulary[start : start + shape.terms]
            mask = (start <= columns) & (columns < start + shape.terms)
            cells = rows[mask] * len(tile_terms) + columns[mask] - start
            tiles.append(
                _ItemTile(
                    items,
                    tile_terms.astype(np.int32),
                    cells.astype(np.int32),
                    weights[entries][mask],
                )
            )
        if tiles:
            yield tiles


class _DocumentTile:
    """An inverted index of term impacts for a batch of documents."""

    def __init__(
        self, postings: pa.RecordBatch, vocabulary_size: int, bm25: Bm25Params
    ) -> None:
        terms = Ragged.from_lists(postings["terms"])
        freqs = postings["uses"].flatten().to_numpy().astype(np.int64)
        self.doc_ids = postings["doc_id"].to_numpy()
        self._columns = terms.owners
        length_norm = (
            bm25.saturation_tenths
            * postings["relative_length"].to_numpy()[self._columns]
        )
        self._impacts = 1000 * _FULL_IMPACT * freqs // (1000 * freqs + length_norm)
        self._entries = Ragged.of_owners(
            np.arange(len(freqs)), terms.values, vocabulary_size
        )

    def matrix(self, terms: np.ndarray) -> np.ndarray:
        entries = self._entries.take(terms)
        matrix = np.zeros((len(terms), len(self.doc_ids)))
        matrix[entries.owners, self._columns[entries.values]] = self._impacts[
            entries.values
        ]
        return matrix


class _TopKDocuments:
    """The running top-k documents for each item, in rank order. A score of 0 marks an empty slot."""

    def __init__(self, items: int, count: int) -> None:
        self.scores, self.doc_ids = np.zeros((2, items, count), np.int64)

    def admit(self, items: slice, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile's scores into the top k. Ties, including those at the cutoff, are broken by smallest id."""
        top_scores = self.scores[items]
        count = self.scores.shape[1]
        threshold = np.maximum(top_scores[:, -1], 1)
        if len(doc_ids) > count:
            threshold = np.maximum(
                threshold, np.partition(scores, -count, axis=1)[:, -count]
            )
        rows, columns = np.nonzero(scores >= threshold[:, None])
        item_indices = np.append(np.repeat(np.arange(len(top_scores)), count), rows)
        scores = np.append(top_scores, scores[rows, columns])
        doc_ids = np.append(self.doc_ids[items], doc_ids[columns])
        order = np.lexsort((doc_ids, -scores, item_indices))
        top_k = order[
            np.searchsorted(item_indices[order], np.arange(len(top_scores)))[:, None]
            + np.arange(count)
        ]
        self.scores[items], self.doc_ids[items] = scores[top_k], doc_ids[top_k]


def _partition_vocabulary(
    items: DataFrame, blocks: range, vocabulary_bytes: int
) -> Iterator[tuple[range, pa.Array]]:
    """Yield ranges of item blocks with their vocabularies, bisecting until a vocabulary fits or one block remains."""

    def extract_terms(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"term": split_on_separators(texts, _SEPARATORS).distinct()[0]}
        )

    texts_df = items.where(col("block").between(blocks[0], blocks[-1])).select("text")
    terms_df = map_batches(texts_df, extract_terms, "term string").distinct()
    terms_df, n_bytes = materialize_with_metric(
        terms_df, "search-terms", expr("coalesce(sum(octet_length(term) + 4), 0)")
    )
    if n_bytes <= vocabulary_bytes or len(blocks) == 1:
        yield blocks, terms_df.toArrow()["term"].combine_chunks()
    else:
        yield from _partition_vocabulary(
            items, blocks[: len(blocks) // 2], vocabulary_bytes
        )
        yield from _partition_vocabulary(
            items, blocks[len(blocks) // 2 :], vocabulary_bytes
        )
    drop_scratch_tables(terms_df)


def _lookup_term_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each distinct word's vocabulary index, or -1. Hashes the words, as they may be the much smaller side."""
    indices = np.full(len(words) + 1, -1)
    indices[pc.index_in(vocabulary, words).fill_null(-1).to_numpy()] = np.arange(
        len(vocabulary)
    )
    return indices[:-1]


def _build_postings(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the token ``length``, in-vocabulary ``terms`` and frequencies (``uses``) of each document with tokens."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def match_terms(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, tokens = split_on_separators(texts, _SEPARATORS).distinct()
        term_ids = _lookup_term_indices(words, vocabulary_bc.value)[tokens.values]
        terms, freqs = _count_term_frequencies(
            Ragged(term_ids, tokens.offsets).where(term_ids >= 0)
        )
        lists = (
            Ragged(values.astype(np.int32), terms.offsets).to_lists()
            for values in (terms.values, freqs)
        )
        yield pa.record_batch(
            [doc_ids, tokens.lengths, *lists],
            names=["doc_id", "length", "terms", "uses"],
        )

    schema = "doc_id long, length long, terms array<int>, uses array<int>"
    return map_batches(docs, match_terms, schema).where("length > 0")


def _compute_idf_weights(
    postings_df: DataFrame, vocabulary_size: int, n_docs: int
) -> np.ndarray:
    """Compute each term's inverse document frequency, in thousandths."""
    term_counts = (
        postings_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        term_counts["term"].to_numpy(), term_counts["count"].to_numpy(), vocabulary_size
    )
    return np.floor(
        _WEIGHT_SCALE * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))
    ).astype(np.int64)


class _CorpusIndex:
    """The corpus index for one ``vocabulary``: its IDF ``weights`` and materialized ``postings``."""

    def __init__(self, docs: DataFrame, vocabulary: pa.Array, bm25: Bm25Params) -> None:
        postings_df = _build_postings(docs, vocabulary)
        totals = expr("struct(count(*), coalesce(sum(length), 1))")
        self.stored, (n_docs, n_tokens) = materialize_with_metric(
            postings_df, "postings", totals
        )
        self.vocabulary, self.weights = vocabulary, _compute_idf_weights(
            self.stored, len(vocabulary), n_docs
        )
        # b * length / mean length, in percent. Use decimals because the product can overflow 64 bits in a large corpus.
        scaled_length = (
            f"decimal(length) * {bm25.length_percent * n_docs}BD div {n_tokens}BD"
        )
        self.postings = self.stored.where(
            "doc_id IS NOT NULL AND size(terms) > 0"
        ).selectExpr(
            "doc_id",
            "terms",
            "uses",
            f"{100 - bm25.length_percent} + {scaled_length} AS relative_length",
        )


def _search_block(
    corpus: _CorpusIndex,
    items: DataFrame,
    count: int,
    bm25: Bm25Params,
    shape: TileShape,
) -> DataFrame:
    """Return the materialized top matches for a block of items small enough to broadcast."""
    item_ids, texts = (
        column.combine_chunks()
        for column in items.select("item_id", "text").toArrow().columns
    )
    words, tokens = split_on_separators(texts, _SEPARATORS).distinct()
    terms, freqs = _count_term_frequencies(
        Ragged(
            _lookup_term_indices(words, corpus.vocabulary)[tokens.values],
            tokens.offsets,
        )
    )
    vocabulary_size = len(corpus.vocabulary)
    weights = freqs * corpus.weights[terms.values]
    items_bc = items.sparkSession.sparkContext.broadcast(
        (item_ids, list(_iter_item_tiles(terms, weights, shape)))
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tiled_items = items_bc.value
        top_k = _TopKDocuments(len(ids), count)
        for coalesced in coalesce_batches(batches, _GATHERED_BYTES):
            for batch in coalesced.combine_chunks().to_batches(shape.documents):
                doc_tile = _DocumentTile(batch, vocabulary_size, bm25)
                for tiles in tiled_items:
                    scores = sum(
                        exact_matmul(tile.matrix(), doc_tile.matrix(tile.terms))
                        for tile in tiles
                    )
                    top_k.admit(tiles[0].items, scores, doc_tile.doc_ids)
        hits = np.nonzero(top_k.scores)
        yield pa.record_batch(
            {
                "item_id": ids.take(hits[0]),
                "doc_id": top_k.doc_ids[hits],
                "score": top_k.scores[hits],
            }
        )

    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    candidates_df = map_partitions(corpus.postings, rank_partition, schema)
    top_df = top_n_per_group(
        candidates_df, ["item_id"], [desc("score"), "doc_id"], count, "rank"
    )
    top_df = materialize(
        top_df.select("item_id", "rank", "doc_id", "score"), "search-results"
    )
    items_bc.destroy()
    return top_df


def find_top_matches(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    bm25: Bm25Params = Bm25Params(),
    shape: TileShape = TileShape(),
    block_bytes: int = BLOCK_BYTES,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """For each ``item_id``, return the top ``count`` matches for its ``text`` as ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item's repeated
    terms count each time. A score is BM25 times 10^9, with weights, impacts and relative lengths rounded down. Only
    positive scores are returned, and ties are broken by ascending id.

    Every item is scored against every document, and document text is never shuffled. Items are broadcast in blocks of
    about ``block_bytes``. The corpus is scanned and its terms are counted once for all blocks if the items' distinct
    terms fit in ``vocabulary_bytes``, and otherwise once for each range of blocks whose terms do.

    Texts are never truncated. Null texts have no terms; such documents are ignored, and such items produce no rows.
    Each row of ``docs`` is a document, including duplicates. A document with a null id counts in the statistics but
    is never returned. Items are deduplicated by id, null included, keeping the lexicographically greatest text. If
    either input is empty, so is the result. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("count must be positive")
    docs = docs.select(col("doc_id").cast("long"), sanitized_text())
    items = (
        items.select("item_id", sanitized_text())
        .groupBy("item_id")
        .agg(F.max("text").alias("text"))
    )
    # An item's memory footprint includes its top-k buffer as well as its text.
    size_expr = F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 16 * count)
    items, n_bytes = materialize_with_metric(items, "search-items", size_expr)
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    bucketed_df = items.withColumn("block", pmod(xxhash64("item_id"), lit(n_blocks)))
    results = []
    for blocks, vocabulary in _partition_vocabulary(
        bucketed_df, range(n_blocks), vocabulary_bytes
    ):
        corpus = _CorpusIndex(docs, vocabulary, bm25)
        results += [
            _search_block(
                corpus, bucketed_df.where(f"block = {block}"), count, bm25, shape
            )
            for block in blocks
        ]
        drop_scratch_tables(corpus.stored)
    drop_scratch_tables(items)
    return union_all(results)
