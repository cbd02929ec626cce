"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.arrays import Ragged, chunks
from tillwatch.llm.frames import get_shuffle_partitions
from tillwatch.sources.shipping import ship_package

BATCH_BYTES = 2 << 20


def _row_bytes(column: pa.Array) -> np.ndarray:
    data_type = column.type
    if pa.types.is_struct(data_type):
        return sum(map(_row_bytes, column.flatten()))
    if pa.types.is_list(data_type):
        return Ragged.of_lengths(
            _row_bytes(column.flatten()), column.value_lengths().fill_null(0).to_numpy()
        ).sums()
    if pa.types.is_primitive(data_type):
        return np.full(len(column), data_type.bit_width // 8)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def _release_memory() -> None:
    """Release unused memory from the Arrow pools, since this worker may sit idle while others run."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_batched_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``compute`` on batches of about ``batch_bytes``.

    ``compute`` takes one Arrow array per input column and must return an array of the same length.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunks(sum(map(_row_bytes, columns)), batch_bytes):
                yield compute(*(column[row_slice] for column in columns))
        _release_memory()

    ship_package(spark)
    apply.__name__ = compute.__name__
    # Mark as nondeterministic so the optimizer doesn't duplicate the call in each filter and expression that uses it.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        _release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``batch_bytes``."""
    for batch in batches:
        for row_slice in chunks(sum(map(_row_bytes, batch.columns)), batch_bytes):
            yield batch[row_slice]


def map_batches(
    rows: DataFrame,
    compute: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to the columns of each batch of about ``batch_bytes`` and return the resulting rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield from compute(*batch.columns)

    return map_partitions(rows, apply, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``block_bytes``, each made up of small batches."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, min(block_bytes, BATCH_BYTES)):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``compute`` to one group at a time. The caller must bound the group size.

    The key column must be of type int. Consecutive keys are assigned to different partitions.
    """

    def apply(group: pa.Table) -> pa.Table:
        result = compute(group.combine_chunks().to_batches()[0])
        _release_memory()
        return result

    ship_package(rows.sparkSession)
    return (
        rows.repartitionById(get_shuffle_partitions(rows.sparkSession), key)
        .groupBy(key)
        .applyInArrow(apply, schema)
    )
