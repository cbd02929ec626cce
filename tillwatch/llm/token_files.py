"""Read and write token ids as bit-packed binary files with random access.

A dataset is a directory containing ``shards`` and a Parquet ``index``. A shard's header is the seven magic bytes
``TOKPACK`` and one byte for the number of bits per id. It is followed by 8-byte-aligned blocks of whole documents, in
which ids are packed contiguously, least significant bit first. For each document, the index stores its ``shard``, the
``block_offset`` in bytes, its token ``position`` within the block, ``n_tokens``, and ``start``: the total number of
tokens in all preceding documents.

Each task attempt writes a uniquely named shard, and a shard belongs to the dataset only if the index, which Spark
commits, references it. A failed or retried task therefore can't leave a partial file in the dataset.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer, models

from tillwatch.llm.arrays import (
    Ragged,
    changes,
    chunks,
    sliding_uint64,
    concat_ranges,
    run_offsets,
)
from tillwatch.llm.batches import BATCH_BYTES, map_batches, map_partitions
from tillwatch.llm.bpe import Vocabulary, build_byte_alphabet
from tillwatch.llm.frames import (
    get_shuffle_partitions,
    shuffles_released,
    sanitized_text,
)
from tillwatch.sources.files import exists, to_absolute_uri
from tillwatch.sources.scratch import materialize, drop_scratch_tables

_MAGIC = b"TOKPACK"
_INDEX_SCHEMA = "doc_id long, shard string, block_offset long, position long, n_tokens long, start long"
_WORD_CACHE_SIZE = 200_000


def bits_per_id(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into ``bit_width`` bits each, zero-padded to a whole number of 64-bit words."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bit_width:
        raise ValueError(f"ids must fit in {bit_width} bits")
    # 64 ids fill exactly ``bit_width`` words, so the n-th id has the same bit offset in every group of 64.
    groups = np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64)
    words = np.zeros((bit_width, len(groups)), "<u8")
    for lane in range(64):
        (word_index, shift), values = divmod(lane * bit_width, 64), groups[
            :, lane
        ].astype(np.uint64)
        words[word_index] |= values << shift
        if shift + bit_width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.ravel()[: -(-len(ids) * bit_width // 64)].tobytes()


def unpack_ids(packed: bytes, bit_width: int, positions: np.ndarray) -> np.ndarray:
    """Decode the ids at arbitrary ``positions`` in a bit-packed buffer."""
    bit_offsets = positions * bit_width
    words = sliding_uint64(np.frombuffer(packed, np.uint8))[bit_offsets >> 3].view(
        np.int64
    )
    return (words >> (bit_offsets & 7) & (1 << bit_width) - 1).astype(np.int32)


class _CachingEncoder:
    """Encoder that calls the tokenizers library's model once per distinct word and caches frequent words."""

    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary.from_file(path)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._uses = np.empty(0, np.int64)
        self._ids = Ragged.of_lengths(np.empty(0, np.int32), [])

    @cached_property
    def _model(self) -> models.Model:
        return Tokenizer.from_str(self._definition).model

    def _ask_library(self, words: list[str]) -> Ragged:
        tokenize = self._model.tokenize
        byte_alphabet = build_byte_alphabet()
        ids = []
        offsets = [0]
        for word in words:
            is_ascii_alnum = word.isascii() and word.isalnum()
            byte_level_word = (
                word
                if is_ascii_alnum
                else word.encode().decode("latin-1").translate(byte_alphabet)
            )
            ids += [token.id for token in tokenize(byte_level_word)]
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets))

    def _encode_words(self, words: pa.Array) -> Ragged:
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = Ragged.stack(self._ids, self._ask_library(misses.to_pylist()))
        counts = np.append(self._uses + (matches >= 0), np.ones(len(misses), np.int64))
        retained = np.sort(np.argsort(counts, kind="stable")[-_WORD_CACHE_SIZE:])
        retained = retained[ids.lengths[retained] <= 16]
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, misses]).take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> Ragged:
        return self.vocabulary.encode(texts, self._encode_words)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_token_files(
    docs: DataFrame, dataset_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write a new dataset in ascending order of ``doc_id``.

    Ids use the smallest bit width that fits the vocabulary and ``end_id``. ``dataset_dir`` is resolved like any Spark
    path. It must be on storage that executors can access through PyArrow, and must not already contain a dataset.

    Each row is one document, regardless of length. Null ids sort first, and duplicate ids are ordered by a hash of the
    text. A null or empty text encodes to just ``end_id``. Empty input gives an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, f"{dataset_dir}/index"):
        raise FileExistsError(f"{dataset_dir} already holds token files")
    encoder = _CachingEncoder(tokenizer_path)
    bit_width = bits_per_id(max(len(encoder.vocabulary.tokens), end_id + 1))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    shards_uri = to_absolute_uri(spark, f"{dataset_dir}/shards")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in chunks(pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES)
        )
        if (first_block := next(blocks, None)) is None:
            return
        file_system, shards_dir = _resolve_filesystem(shards_uri)
        file_system.create_dir(shards_dir)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
        tokens_written = 0
        with file_system.open_output_stream(f"{shards_dir}/{shard_name}") as shard:
            shard.write(_MAGIC + bytes([bit_width]))
            for block in chain([first_block], blocks):
                ids = broadcast_encoder.value.encode(block["text"])
                ids = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                location_columns = [
                    pa.repeat(shard_name, len(ids)),
                    np.full(len(ids), shard.tell()),
                    ids.offsets[:-1],
                ]
                shard.write(pack_ids(ids.values, bit_width))
                columns = [
                    block["doc_id"],
                    *location_columns,
                    ids.lengths,
                    tokens_written + ids.offsets[:-1],
                ]
                yield pa.record_batch(columns, names=_INDEX_SCHEMA.split()[::2])
                tokens_written += len(ids.values)

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    # Duplicate rows are interchangeable, so the source partition id can safely act as a salt to spread them over shards.
    sorted_docs = texts.withColumn("origin", spark_partition_id()).orderBy(
        "doc_id", xxhash64("text"), "origin"
    )
    with shuffles_released(spark):
        doc_locations = materialize(
            map_partitions(sorted_docs, write_shard, _INDEX_SCHEMA), "token-places"
        )
    # One row per sort partition, so this is small enough for an unpartitioned window and a broadcast join.
    shard_sizes = doc_locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS earlier"
    )
    index = doc_locations.join(broadcast(shard_offsets), "shard").withColumn(
        "start", expr("start + earlier")
    )
    index.select(*doc_locations.columns).write.parquet(f"{dataset_dir}/index")
    drop_scratch_tables(doc_locations)


def read_token_files(
    spark: SparkSession,
    dataset_dir: str,
    doc_filter: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``token_ids``, optionally only for the ids in ``doc_filter``.

    Within each block, only the byte range from the first to the last requested document is read. With ``as_bytes``,
    ``token_ids`` is a single binary value of little-endian 32-bit integers.
    """
    shards_uri = to_absolute_uri(spark, f"{dataset_dir}/shards")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{dataset_dir}/index")
    if doc_filter is not None:
        index = index.join(doc_filter.select("doc_id"), "doc_id", "left_semi")

    def read_blocks(
        doc_ids: pa.Array, shard_names: pa.Array, *numeric_columns: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        offsets, positions, lengths, starts = (
            column.to_numpy() for column in numeric_columns
        )
        file_system, shards_dir = _resolve_filesystem(shards_uri)
        for first, stop in pairwise(
            run_offsets(
                changes(shard_names.dictionary_encode().indices.to_numpy(), offsets)
            )
        ):
            rows = slice(first, stop)
            # Round down to a multiple of eight ids, which is byte-aligned for any bit width.
            aligned_start = positions[first] // 8 * 8
            relative_positions = concat_ranges(
                positions[rows] - aligned_start, lengths[rows]
            )
            with file_system.open_input_file(
                f"{shards_dir}/{shard_names[first]}"
            ) as shard:
                header = shard.read(len(_MAGIC) + 1)
                bit_width = header[-1] if header[:-1] == _MAGIC else 0
                n_bytes = -(-(relative_positions[-1] + 1) * bit_width // 8)
                packed = shard.read_at(
                    n_bytes, offsets[first] + aligned_start * bit_width // 8
                )
            if not bit_width or len(packed) < n_bytes:
                raise ValueError(
                    f"{shard_names[first]} is cut short or is no token file"
                )
            ids = Ragged.of_lengths(
                unpack_ids(packed, bit_width, relative_positions), lengths[rows]
            )
            ids = ids.to_binary() if as_bytes else ids.to_lists()
            yield pa.record_batch(
                {"doc_id": doc_ids[rows], "start": starts[rows], "token_ids": ids}
            )

    by_block = index.repartition(
        get_shuffle_partitions(spark), "shard", "block_offset"
    ).sortWithinPartitions("start")
    ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        by_block, read_blocks, f"doc_id long, start long, token_ids {ids_type}"
    )
