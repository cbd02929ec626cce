"""Exact substring deduplication against earlier documents, using a distributed sparse suffix array.

Shuffling every suffix would multiply the corpus size by the passage length. Instead, each window of that length selects
an *anchor* (a minimizer): the position whose *prefix*, a third of the window length, has the smallest hash. Identical
windows have identical anchors, and adjacent windows usually share one. Only suffixes that start at anchors are
shuffled, each with its *context*: the bytes of the windows that selected it. Every window is therefore compared byte
for byte, so hash collisions cannot cause false matches.

1. Sample the suffixes to get splitters that range-partition them by prefix into equal-sized buckets. Salting the prefix
   lets a hot prefix span several buckets. If there are too many splitters to broadcast, suffixes are first shuffled to
   bucket ranges, and each range is then partitioned by its own splitters in a streaming pass.
2. Sort each bucket's suffixes with multikey quicksort and compare adjacent ones.
3. Where a prefix spans a bucket boundary, compare the first occurrences from each bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnull, octet_length, struct

from tillwatch.llm.arrays import (
    Ragged,
    changes,
    chunks,
    sliding_uint64,
    splitmix64,
    concat_ranges,
    rows_as_binary,
    run_offsets,
    make_struct_array,
)
from tillwatch.llm.batches import (
    make_batched_udf,
    coalesce_batches,
    map_batches,
    map_groups,
    map_partitions,
    split_batches,
)
from tillwatch.llm.frames import (
    deduplicate_by_id,
    shuffles_released,
    sanitized_text,
    with_struct_fields,
)
from tillwatch.llm.multikey import multikey_quicksort
from tillwatch.llm.spans import SPANS_TYPE, Spans
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_rank
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)

MAX_BUCKETS = 1 << 20

_SAMPLES_PER_BUCKET = 64
# Bytes of text and anchors a task buffers before flushing, and the number of contexts it extracts at a time.
_GATHERED_BYTES, _CUT_SUFFIXES = 64 << 20, 50_000
# Pads a context outside its windows. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Bytes of compressed suffixes a task decompresses at a time when repartitioning.
_REPARTITION_BYTES = 8 << 20
_BLOCK_SCHEMA = "bucket int, contexts binary, places binary"
_MATCH_SCHEMA = "doc_id long, start long, end long, undecided binary"


@dataclass(frozen=True)
class _ContextLayout:
    """Byte layout of a context: ``reach`` bytes before the anchor, then ``window`` bytes starting at the anchor.

    The first ``lead`` bytes from the anchor are the prefix.
    """

    window: int

    @property
    def lead(self) -> int:
        return max(1, self.window // 3)

    @property
    def reach(self) -> int:
        return self.window - self.lead


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _compute_salts(places: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(places[:, 0]) + places[:, 1].astype(np.uint64))


def _build_sort_keys(prefixes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Build the range-partitioning keys: the prefix followed by the salt."""
    return np.hstack([prefixes, salts.astype(">u8").view(np.uint8).reshape(-1, 8)])


class _Anchors:
    """Anchors (minimizer positions) for a batch of documents."""

    def __init__(
        self, doc_ids: pa.Array, texts: pa.Array, layout: _ContextLayout
    ) -> None:
        text_bytes = Ragged.from_strings(texts)
        self._shape = layout
        self._padded = np.pad(text_bytes.values, (layout.reach, layout.window))
        minimizers = self._choices(len(text_bytes.values))
        tail_lengths = np.minimum(text_bytes.lengths, layout.window - 1)
        minimizers[
            concat_ranges(text_bytes.offsets[1:] - tail_lengths, tail_lengths)
        ] = -1
        runs = run_offsets(changes(minimizers)).astype(np.int32)
        valid = np.flatnonzero(minimizers[runs[:-1]] >= 0)
        self._first_windows = runs[valid]
        self._last_windows = runs[valid + 1] - 1
        self._at = minimizers[runs[valid]]
        self._owners = Ragged(
            self._at, np.searchsorted(self._at, text_bytes.offsets)
        ).owners.astype(np.int32)
        # Copy the ids, since a view would keep the whole Arrow batch in memory.
        self._doc_ids = doc_ids.to_numpy().copy()
        self._offsets = text_bytes.offsets
        self.nbytes = (
            self._padded.nbytes + 4 * self._at.nbytes + 2 * self._offsets.nbytes
        )

    def _choices(self, size: int) -> np.ndarray:
        """Return each window's minimizer position: the start of its leftmost prefix with the smallest hash."""
        prefix_len = self._shape.lead
        lookback = self._shape.reach
        packed = sliding_uint64(self._padded[lookback:])
        keys = np.zeros(size + lookback, np.uint64)
        for offset in range(0, prefix_len, 8):
            # Shift the multiplier so that bytes beyond the prefix overflow out of the 64-bit product.
            multiplier = (splitmix64(np.array([offset])) | 1) << 8 * max(
                0, offset + 8 - prefix_len
            )
            keys += packed[offset : offset + len(keys)] * multiplier
        keys.view(np.int32)[::2] = np.arange(len(keys), dtype=np.int32)
        while step := min(len(keys) - size, size + lookback + 1 - len(keys)):
            keys = np.minimum(keys[:-step], keys[step:])
        return keys.astype(np.int32)

    def places(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return each selected anchor's document id and byte offset within that document."""
        doc_indices = self._owners[rows]
        return np.column_stack(
            [self._doc_ids[doc_indices], self._at[rows] - self._offsets[doc_indices]]
        )

    def keys(self, stride: int = 1) -> np.ndarray:
        """Return the sort keys for a sample of about one in ``stride`` anchors."""
        salts = _compute_salts(self.places(slice(None)))
        rows = np.flatnonzero(salts % stride == 0)
        prefixes = sliding_window_view(self._padded, self._shape.lead)[
            self._at[rows] + self._shape.reach
        ]
        return _build_sort_keys(prefixes, salts[rows])

    def by_bucket(self, splitters: np.ndarray) -> np.ndarray:
        """Return sorted integers that pack each anchor's bucket (upper 32 bits) and row index (lower 32 bits)."""
        buckets = np.searchsorted(_as_strings(splitters), _as_strings(self.keys()))
        return np.sort(buckets << 32 | np.arange(len(buckets)))

    def contexts(self, rows: np.ndarray) -> np.ndarray:
        lookback = self._shape.reach
        window = self._shape.window
        positions = self._at[rows]
        offsets = np.arange(lookback + window) - np.arange(lookback + 1)[:, None]
        contexts = sliding_window_view(self._padded, lookback + window)[positions]
        contexts |= ((offsets < 0) * np.uint8(_PAD_BYTE)).take(
            self._first_windows[rows] - positions + lookback, axis=0
        )
        contexts |= ((offsets >= window) * np.uint8(_PAD_BYTE)).take(
            self._last_windows[rows] - positions + lookback, axis=0
        )
        return contexts


def _sample_splitters(
    docs: DataFrame, layout: _ContextLayout, bucket_suffixes: int
) -> tuple[DataFrame, int]:
    """Return evenly spaced keys from a suffix sample, each the upper bound of its ``bucket``, and their count."""
    stride = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)

    def sample_keys(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"key": rows_as_binary(_Anchors(doc_ids, texts, layout).keys(stride))}
        )

    sample = materialize(map_batches(docs, sample_keys, "key binary"), "suffix-sample")
    spacing = bucket_suffixes // stride
    boundaries = with_rank(sample, ["key"]).where(col("rank") % spacing == 0)
    boundaries = boundaries.selectExpr(f"int(rank div {spacing} - 1) AS bucket", "key")
    splitters = materialize_with_metric(boundaries, "splitters", count("*"))
    drop_scratch_tables(sample)
    return splitters


def _to_sorted_key_matrix(keys: list[bytes], layout: _ContextLayout) -> np.ndarray:
    return np.frombuffer(b"".join(sorted(keys)), np.uint8).reshape(-1, layout.lead + 8)


def _compress_by_bucket(
    buckets: np.ndarray, contexts: np.ndarray, places: np.ndarray
) -> pa.RecordBatch:
    """Compress suffixes into one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, contexts, places = (
        buckets[order],
        contexts.take(order, axis=0),
        places.take(order, axis=0).view(np.uint8),
    )
    bounds = run_offsets(changes(buckets))
    compress = zstandard.ZstdCompressor(level=1).compress
    bucket_slices = [slice(start, stop) for start, stop in pairwise(bounds)]
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "contexts": pa.array(
                [compress(contexts[rows].tobytes()) for rows in bucket_slices],
                pa.binary(),
            ),
            "places": pa.array(
                [compress(places[rows].T.tobytes()) for rows in bucket_slices],
                pa.binary(),
            ),
        }
    )


def _build_blocks(
    batches: list[_Anchors], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Build one compressed row per bucket. Contexts are larger than the texts, so they are extracted in chunks."""
    assignments = [anchors.by_bucket(splitters) for anchors in batches]
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for packed in assignments:
        sizes += np.bincount(packed >> 32, minlength=len(sizes))
    for buckets in chunks(sizes, _CUT_SUFFIXES) if sizes.any() else ():
        parts = []
        for anchors, packed in zip(batches, assignments):
            start, stop = np.searchsorted(
                packed, [buckets.start << 32, buckets.stop << 32]
            )
            rows = packed[start:stop] & 0xFFFFFFFF
            parts.append(
                (packed[start:stop] >> 32, anchors.contexts(rows), anchors.places(rows))
            )
        yield _compress_by_bucket(*map(np.concatenate, zip(*parts)))


def _build_coalesced_blocks(
    batches: Iterable[_Anchors], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Buffer batches before building blocks, since one batch has too few suffixes per bucket to compress well."""
    buffer, buffered_bytes = [], 0
    for anchors in batches:
        buffer.append(anchors)
        if (buffered_bytes := buffered_bytes + anchors.nbytes) >= _GATHERED_BYTES:
            yield from _build_blocks(buffer, splitters)
            buffer, buffered_bytes = [], 0
    yield from _build_blocks(buffer, splitters)


def _decompress_blocks(
    blocks: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    contexts, places = (
        [
            np.frombuffer(decompress(block), np.uint8)
            for block in blocks[name].to_pylist()
        ]
        for name in ("contexts", "places")
    )
    places = np.ascontiguousarray(
        np.hstack([block.reshape(16, -1) for block in places]).T
    ).view(np.int64)
    return np.concatenate(contexts).reshape(len(places), -1), places


def _reduce_per_run(
    reducer: np.ufunc, doc_ids: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    bounds = run_offsets(is_run_start)
    return np.repeat(reducer.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))


def _in_multiple_documents(doc_ids: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return _reduce_per_run(np.minimum, doc_ids, is_run_start) < _reduce_per_run(
        np.maximum, doc_ids, is_run_start
    )


def _find_partial_match_candidates(
    contexts: np.ndarray, doc_ids: np.ndarray, layout: _ContextLayout
) -> np.ndarray:
    """Flag sorted suffixes that match another document on the prefix plus half of ``reach`` before or after it.

    Every window has at least that many bytes on one side of its prefix, so no match is missed.
    """
    half_reach = (layout.reach + 1) // 2
    prefix_end = layout.window
    rows = np.flatnonzero(
        _in_multiple_documents(
            doc_ids, changes(_as_strings(contexts[:, layout.reach : prefix_end]))
        )
    )
    is_candidate = np.zeros(len(contexts), bool)
    is_right_run_start = changes(
        _as_strings(contexts[rows, layout.reach : prefix_end + half_reach])
    )
    is_candidate[rows] = _in_multiple_documents(doc_ids[rows], is_right_run_start)
    order, is_left_run_start = multikey_quicksort(
        contexts[rows, layout.reach - half_reach : prefix_end]
    )
    is_candidate[rows[order]] |= _in_multiple_documents(
        doc_ids[rows[order]], is_left_run_start
    )
    return is_candidate


def _find_bucket_matches(
    contexts: np.ndarray,
    places: np.ndarray,
    boundary_prefixes: np.ndarray,
    layout: _ContextLayout,
) -> Iterator[pa.RecordBatch]:
    """Yield spans that match an earlier document in this bucket, and ``undecided`` windows to check across buckets."""
    order, is_run_start = multikey_quicksort(np.roll(contexts, -layout.reach, axis=1))
    doc_ids, context_starts = places[order, 0], places[order, 1] - layout.reach

    def build_match_batch(
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        undecided: pa.Array | None = None,
    ):
        undecided = pa.nulls(len(rows), pa.binary()) if undecided is None else undecided
        columns = [
            doc_ids[rows],
            context_starts[rows] + starts,
            context_starts[rows] + ends,
            undecided,
        ]
        return pa.record_batch(columns, names=_MATCH_SCHEMA.split()[::2])

    is_duplicate = doc_ids > _reduce_per_run(np.minimum, doc_ids, is_run_start)
    is_text = contexts[order[is_duplicate]] != _PAD_BYTE
    yield build_match_batch(
        np.flatnonzero(is_duplicate),
        is_text.argmax(axis=1),
        is_text.argmax(axis=1) + is_text.sum(axis=1),
    )

    # Suffixes with different contexts can still share windows, always at the same offset from the anchor.
    contexts, doc_ids, context_starts = (
        contexts.take(order[~is_duplicate], axis=0),
        doc_ids[~is_duplicate],
        context_starts[~is_duplicate],
    )
    on_boundary = np.isin(
        _as_strings(contexts[:, layout.reach : layout.window]),
        _as_strings(boundary_prefixes),
    )
    candidates = np.flatnonzero(
        on_boundary | _find_partial_match_candidates(contexts, doc_ids, layout)
    )
    windows = sliding_window_view(contexts, layout.window, axis=1)
    is_complete = (windows[candidates, :, 0] != _PAD_BYTE) & (
        windows[candidates, :, -1] != _PAD_BYTE
    )
    for offset_chunk in chunks(is_complete.sum(axis=0), len(order)):
        rows, offsets = np.nonzero(is_complete[:, offset_chunk])
        rows, offsets = candidates[rows], offsets + offset_chunk.start
        window_order, is_run_start = multikey_quicksort(windows[rows, offsets])
        rows, offsets = rows[window_order], offsets[window_order]
        is_duplicate = doc_ids[rows] > _reduce_per_run(
            np.minimum, doc_ids[rows], is_run_start
        )
        spans = Spans(
            rows[is_duplicate],
            offsets[is_duplicate],
            offsets[is_duplicate] + layout.window,
        ).merged()
        yield build_match_batch(spans.owners, spans.starts, spans.ends)
        is_undecided = on_boundary[rows] & ~is_duplicate
        rows, offsets = rows[is_undecided], offsets[is_undecided]
        yield build_match_batch(
            rows,
            offsets,
            offsets + layout.window,
            rows_as_binary(windows[rows, offsets]),
        )


def _repartition_suffixes(
    batches: Iterator[pa.RecordBatch], fan_out: int, layout: _ContextLayout
) -> Iterator[pa.RecordBatch]:
    """Repartition a bucket range's suffixes into per-bucket blocks with their ``bounds``.

    The range's splitters must precede its suffixes in the input.
    """
    keys = []
    for rows in coalesce_batches(batches, _REPARTITION_BYTES):
        keys += rows["key"].drop_null().to_pylist()
        if len(blocks := rows.filter(rows["key"].is_null())):
            (contexts, places), splitters = _decompress_blocks(
                blocks
            ), _to_sorted_key_matrix(keys, layout)
            suffix_keys = _build_sort_keys(
                contexts[:, layout.reach : layout.window], _compute_salts(places)
            )
            bucketed = _compress_by_bucket(
                np.searchsorted(_as_strings(splitters), _as_strings(suffix_keys)),
                contexts,
                places,
            )
            # Every range except the first also includes the previous range's last splitter.
            local_buckets, base_bucket = bucketed["bucket"].to_numpy(), max(
                0, blocks["bucket"][0].as_py() * fan_out - 1
            )
            bounds = pa.array(
                [splitters[max(0, i - 1) : i + 1].tobytes() for i in local_buckets],
                pa.binary(),
            )
            yield bucketed.set_column(
                0, "bucket", pa.array(base_bucket + local_buckets)
            ).append_column("bounds", bounds)


def _find_matches_in_bucket_ranges(
    blocks: DataFrame,
    splitters: DataFrame,
    num_ranges: int,
    fan_out: int,
    layout: _ContextLayout,
) -> DataFrame:
    """Find matches in blocks partitioned into ranges of ``fan_out`` buckets. No task holds more than one bucket."""

    def compare_bucket(bucket_blocks: pa.RecordBatch) -> pa.Table:
        boundary_prefixes = _to_sorted_key_matrix(
            [bucket_blocks["bounds"][0].as_py()], layout
        )[:, : layout.lead]
        return pa.Table.from_batches(
            _find_bucket_matches(
                *_decompress_blocks(bucket_blocks), boundary_prefixes, layout
            )
        )

    range_ids_sql = f"explode(sequence(int(bucket div {fan_out}), int((bucket + 1) div {fan_out}))) AS bucket"
    rows = blocks.unionByName(
        splitters.selectExpr(range_ids_sql, "key"), allowMissingColumns=True
    )
    rows = rows.repartitionById(num_ranges, "bucket").sortWithinPartitions(
        isnull("key")
    )
    bucketed = map_partitions(
        rows,
        lambda batches: _repartition_suffixes(batches, fan_out, layout),
        f"{_BLOCK_SCHEMA}, bounds binary",
    )
    return map_groups(bucketed, "bucket", compare_bucket, _MATCH_SCHEMA)


def _find_repeated_spans(
    docs: DataFrame, layout: _ContextLayout, bucket_suffixes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of possibly overlapping spans that cover all repeated windows."""
    splitters, num_splitters = _sample_splitters(docs, layout, bucket_suffixes)
    fan_out = num_splitters // MAX_BUCKETS + 1
    range_keys = (
        splitters.where((col("bucket") + 1) % fan_out == 0).toArrow()["key"].to_pylist()
    )
    splitters_bc = docs.sparkSession.sparkContext.broadcast(
        _to_sorted_key_matrix(range_keys, layout)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_coalesced_blocks(
            (_Anchors(*batch.columns, layout) for batch in split_batches(batches)),
            splitters_bc.value,
        )

    def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := list(batches):
            bucket = blocks[0]["bucket"][0].as_py()
            boundary_prefixes = splitters_bc.value[
                max(0, bucket - 1) : bucket + 1, : layout.lead
            ]
            yield from _find_bucket_matches(
                *_decompress_blocks(pa.Table.from_batches(blocks)),
                boundary_prefixes,
                layout,
            )

    blocks = map_partitions(docs, partition_suffixes, _BLOCK_SCHEMA)
    if fan_out > 1:
        matches = _find_matches_in_bucket_ranges(
            blocks, splitters, len(range_keys) + 1, fan_out, layout
        )
    else:
        matches = map_partitions(
            blocks.repartitionById(len(range_keys) + 1, "bucket"),
            compare_bucket,
            _MATCH_SCHEMA,
        )
    with shuffles_released(docs.sparkSession):
        matches = materialize(matches, "repeats")
    drop_scratch_tables(splitters)
    undecided = matches.where("undecided IS NOT NULL")
    first_occurrences = undecided.groupBy("undecided").agg(
        F.min("doc_id").alias("first")
    )
    cross_bucket_matches = (
        lookup(undecided, first_occurrences, "undecided")
        .where("doc_id > first")
        .drop("first")
    )
    return (
        matches.where("undecided IS NULL").union(cross_bucket_matches).drop("undecided")
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 200_000
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal byte ranges, and the ``kept`` bytes, which are
    binary because a span boundary can split a character. Matches are computed on the original input and never cross
    document boundaries; repeats within a single document are kept. Each task sorts about ``bucket_suffixes`` suffixes,
    at roughly 600 bytes each for the default length. Beyond ``MAX_BUCKETS`` tasks, suffixes are shuffled twice to
    maintain that task size.

    Texts are never truncated, and null is treated as empty. Rows that share an id are deduplicated by keeping the
    greatest text. Rows with a null id are excluded from matching and returned intact. Empty input returns no rows.
    Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitized_text()), "doc_id", "text"
    )
    docs_with_id = docs.where("doc_id IS NOT NULL")
    matches = _find_repeated_spans(
        docs_with_id, _ContextLayout(min_bytes), bucket_suffixes
    )
    # A document has at most one match per byte. Matches are spread over many buckets, so map-side aggregation won't help.
    spans = (
        matches.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    docs_with_spans = docs_with_id.join(spans, "doc_id", "left").unionByName(
        docs.where("doc_id IS NULL"), allowMissingColumns=True
    )

    def remove_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        merged = Spans.from_lists(span_lists).merged()
        kept_bytes = merged.cut_from(Ragged.from_strings(texts))
        return make_struct_array(
            spans=merged.to_lists(len(texts)), kept=kept_bytes.to_binary()
        )

    remove_spans_udf = make_batched_udf(
        docs.sparkSession, remove_spans, f"spans {SPANS_TYPE}, kept binary"
    )
    result = with_struct_fields(docs_with_spans, remove_spans_udf("text", "spans"))
    return result.select(
        "doc_id", octet_length("text").cast("long").alias("n_bytes"), "spans", "kept"
    )
