"""Intermediate tables in the cluster's shared checkpoint folder."""

import logging
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.sources.files import locate, qualify_path

SCRATCH_DIR_ENV_VAR = "TILLWATCH_SCRATCH_DIR"

# Parquet options for large tables. The v2 writer delta-encodes increasing ids and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_log = logging.getLogger(__name__)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which a cluster must set.

    A local session without it uses the folder that ``TILLWATCH_SCRATCH_DIR`` names, or else one in its warehouse.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        os.environ.get(SCRATCH_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tillwatch-scratch"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path on shared storage."""
    return f"{_scope.get() or get_shared_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write a block's scratch tables under one temporary folder, and delete that folder on exit.

    DataFrames built inside the block must also be consumed inside it.
    """
    folder = new_scratch_path(spark, "tillwatch")
    file_system, hadoop_path = locate(spark, folder)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system.delete(hadoop_path, True)


def _store(rows: DataFrame, path: str, label: str, **options: str) -> DataFrame:
    _log.info("computing %s", label)
    rows.write.options(**options).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _written[materialized_df] = path
    return materialized_df


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table with the given Parquet ``options``, and read it back.

    The table survives executor loss, truncates the lineage, allows column pruning for each reader and gives the
    optimizer an accurate size for choosing join strategies.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, label), label, **options)


def materialize_bucketed(rows: DataFrame, label: str, key: str) -> DataFrame:
    """``materialize`` with one bucket per shuffle partition, so joins on a unique ``key`` never shuffle this side."""
    _log.info("computing %s", label)
    spark = rows.sparkSession
    table_name = f"tillwatch_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = qualify_path(spark, new_scratch_path(spark, label))
    # Use placeholder column names, since the metastore rejects some names that a file header may contain.
    renamed_df = rows.toDF(
        *(
            column if column == key else f"column_{i}"
            for i, column in enumerate(rows.columns)
        )
    )
    writer = (
        renamed_df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=path, **COMPACT_PARQUET_OPTIONS)
    try:
        materialized_df = spark.table(table_name).toDF(*rows.columns)
    finally:
        # The catalog entry is needed only to load the bucket spec. The table is external, so its files are kept.
        spark.sql(f"DROP TABLE {table_name}")
    _written[materialized_df] = path
    return materialized_df


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """``materialize`` the result of ``build``, and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _store(build(), path, label)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """``materialize`` a DataFrame, and also return an aggregate ``metric`` observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not created by ``materialize`` are ignored."""
    for table in tables:
        if path := _written.pop(table, None):
            file_system, hadoop_path = locate(table.sparkSession, path)
            file_system.delete(hadoop_path, True)
