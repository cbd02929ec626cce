"""Writing and reading output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import exists
from tillwatch.sources.scratch import new_scratch_path

FileFormat = Literal["parquet", "csv"]

_log = logging.getLogger(__name__)


class Output:
    """An output folder with one subfolder per table. Defaults to a new folder under the checkpoint folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: FileFormat = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Output:
        """Return an ``Output`` for a subfolder, with the same file format."""
        return Output(self.spark, self.path(name), self.file_format)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back. ``partition_by`` applies only to Parquet tables."""
        _log.info("writing %s", self.path(name))
        if self.file_format == "csv":
            write_csv(rows, self.path(name))
            return read_csv(self.spark, self.path(name), rows.schema)
        writer = rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def publish_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and ``publish`` several independent tables concurrently."""

        def publish(name: str) -> DataFrame:
            return self.publish(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(publish, name) for name in builders)
                ),
            )
        )

    def has(self, name: str) -> bool:
        """Return whether a Parquet table was fully written, based on its ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table published by an earlier run."""
        return self.spark.read.parquet(self.path(name))
