"""Base class and shared helpers for streaming jobs.

Rows can arrive weeks late and must not be dropped, so state cannot be evicted with a watermark. The jobs therefore
keep their state in tables on shared storage instead of executor memory. Each micro-batch reads the state for the
affected keys, applies the same skew-safe operators as the batch jobs, and commits its changes under its batch ID.
Replay after a restart is idempotent: the batch reads the same prior state and skips any completed commits.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.sources.output import Output
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.upsert_table import UpsertTable


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet`` as a stream. The path can be a landing directory or a single file."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file when its path is a glob pattern.
    return reader.parquet(f"{source_dir}/{{{table_name}.parquet}}")


def open_state_table(
    output: Output, name: str, key_cols: Sequence[str], schema: StructType | str
) -> UpsertTable:
    """Open a state table with one commit per batch. History is disabled because only the latest batch is replayed."""
    return UpsertTable(output, name, key_cols, schema, keep_history=False)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``output`` and resumes from them on restart."""

    def __init__(self, output: Output) -> None:
        self.output = output

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, committing to each of the job's tables once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the latest processed batch."""

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime='1 minute'``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.output.spark):
                self.process(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.output.path("checkpoint")
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop the query and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
